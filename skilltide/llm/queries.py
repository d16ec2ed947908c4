"""Predefined corpus queries over a directory of tables, with digests for auditing the results."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm import bpe, chat, mixing, toxicity, url_filter, warc
from skilltide.llm.collocations import mine_collocations, top_collocations
from skilltide.llm.conversation_repair import REPAIR_METRICS, repair_conversations
from skilltide.llm.exact_dedup import exact_duplicates
from skilltide.llm.jaccard import near_duplicate_groups
from skilltide.llm.tasks import map_rows
from skilltide.llm.token_files import read_token_files, write_token_files
from skilltide.llm.vector_search import is_valid_vector, top_inner_products
from skilltide.llm.words import word_count
from skilltide.operators.joins import broadcast_if_small
from skilltide.sources.readers import repartition_if_small
from skilltide.workspace import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

_CONVERSATION_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_REPAIR_AUDITS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", *REPAIR_METRICS), pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``, repartitioning if needed to use all cores."""
    return repartition_if_small(
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    )


def default_tokenizer_path() -> str:
    """Return the default tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for documents in the 25% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    docs = read_corpus_table(spark, folder, "documents")
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        docs, tokenizer or default_tokenizer_path(), and_decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents with Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicate_groups(docs, width=4, threshold=0.85)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and reparse conversations; return digests of their turns and loss-masked text.

    Digests are order-sensitive. Short conversations are hashed in the task that formats them. Long
    ones are formatted and parsed in parallel, then shuffled so one task streams the parts in order.
    """
    formatted = map(chat.format_conversations, chat.split_by_conversation_length(turns))
    short_df, long_df = map(chat.parse_conversations, formatted)
    sort_keys = ("conv_id", F.asc_nulls_last("section"), "part")
    sorted_long_df = long_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    compute_digests = partial(
        map_rows, work=_digest_parts, schema=_CONVERSATION_DIGESTS_SCHEMA
    )
    return compute_digests(short_df).union(compute_digests(sorted_long_df))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, with supporting evidence and a holdout flag."""
    docs = read_corpus_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, training_labels(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "terms",
        "neighbours",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicate payloads, and read them back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, folder, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2 and 1; return the sampled word count per document.

    Duplicate input rows are reported separately.
    """
    docs = read_corpus_table(spark, folder, "documents")
    sampling_key = mixing.document_sampling_key().alias("identity")
    row_id = F.monotonically_increasing_id()
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        sampling_key,
        row_id.alias("row"),
    )
    doc_sizes = materialize(doc_sizes)
    rates = mixing.repetition_rates(
        doc_sizes, mixing.round_robin_weights(*SOURCE_WEIGHTS), F.col("size")
    )
    mixture = mixing.repeat_documents(doc_sizes, rates, identity=F.col("identity"))
    mixture = mixture.withColumn("taken", F.col("size"))
    word_counts = mixture.unionByName(doc_sizes.withColumn("taken", F.lit(0))).groupBy(
        *doc_sizes.columns
    )
    word_counts = word_counts.agg(F.sum("taken").alias("taken"))
    targets = broadcast_if_small(rates.withColumnRenamed("source", "rated"))
    return word_counts.join(targets, F.col("source").eqNullSafe(F.col("rated"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each ``vec_id`` divisible by 20.

    Components are scaled by 64 and floored so that scores are integers.
    """
    valid_df = read_corpus_table(spark, folder, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda component: F.floor(64 * component.cast("double"))
    )
    vectors = valid_df.select("vec_id", quantized.alias("embedding"))
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return top_inner_products(queries, vectors, k, exclude_own_id=True)


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Write documents to token files; return each document's offset, token count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, folder, "documents")
    write_token_files(docs, token_dir, tokenizer or default_tokenizer_path(), END_ID)
    return read_token_files(spark, token_dir, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    return exact_duplicates(
        read_corpus_table(spark, folder, "documents"), keep="largest"
    )


def repair_audits(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Repair conversations; return the errors, edits and digest for each ``conv_id`` in ``expected``.

    Conversations without turns report no edits. Long ones are repaired in parallel, then shuffled
    so one task streams the sections in order, because digests are order-sensitive.
    """
    short_df, sections = repair_conversations(turns)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    short_audits = short_df.select(
        "conv_id", *REPAIR_METRICS, "audit", F.sha2(F.array_join(lines, "\n"), 256)
    )
    sorted_sections = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    audits = map_rows(sorted_sections, _audit_sections, _REPAIR_AUDITS_SCHEMA).union(
        short_audits
    )
    expected_ids = expected.select(F.col("conv_id").alias("id")).distinct()
    joined = expected_ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    joined = joined.fillna(
        {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    )
    return (
        joined.fillna(0, REPAIR_METRICS).withColumn("conv_id", F.col("id")).drop("id")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL without normalizing its host. URLs matching no rule are allowed."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select(
        "page_id", "url"
    )
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_urls(pages, rules, bare_hosts=False).drop("url")


def leading_collocations(
    spark: SparkSession, folder: str, limit: int = 2000
) -> DataFrame:
    """Return the top-scoring collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the
    weakest split, and ``n`` is the total word count.
    """
    collocations = mine_collocations(read_corpus_table(spark, folder, "documents"))
    count_aliases = {"count": "a", "left_count": "l", "right_count": "r", "words": "n"}
    ranked = top_collocations(collocations, limit).withColumnsRenamed(count_aliases)
    return ranked.select("lang", "rank", "phrase", *count_aliases.values(), "score")


def _audit_sections(sections: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_sections in groupby(sections, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(REPAIR_METRICS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for section in conv_sections:
            totals = {name: total + section[name] for name, total in totals.items()}
            audits.append(section["audit"])
            for turn in section["turns"]:
                digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
                separator = "\n"
        audit_fields = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield {"conv_id": conv_id, **totals, **audit_fields}


def _digest_parts(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for part in conv_parts:
            for turn in part["turns"]:
                turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss_hash.update(part["loss_text"].encode())
            totals["n_turns"] += len(part["turns"])
            totals["loss_chars"] += len(part["loss_text"])
            totals["formatted_chars"] += part["formatted_chars"]
        yield {
            **totals,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
