"""Collocation mining with exact n-gram counts, using the stripes pattern.

Each prefix maps to a *stripe*, a counter of the words that follow it. Tasks build stripes locally
and merge them word by word after a shuffle. The entries of a merged stripe are the counts of the
extended phrases, their sum is the count of the prefix, and their maximum shows whether a longer
phrase subsumes the prefix.

Each pass over the texts extends the prefixes by one word, starting from the empty prefix, whose
stripe counts unigrams. A Bloom filter of the previous pass's frequent phrases prunes most rare ones
before the shuffle. The stripe of a hot prefix is split by next word to avoid skew.

A larger corpus has more frequent prefixes, so each text emits more stripes. To reduce shuffle size,
the most frequent words are dictionary-encoded as short codes after the unigram pass.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.abbreviations import MAX_CODES, NO_ABBREVIATIONS, Abbreviations
from skilltide.llm.stripes import (
    OTHER,
    PrefixFilter,
    Tokens,
    bloom_filter_entries,
    build_local_stripes,
    merge_stripes,
)
from skilltide.llm.tasks import Batches, iter_chunks, map_batches
from skilltide.llm.words import text_or_empty
from skilltide.operators.joins import join_dimension
from skilltide.sources.readers import estimated_bytes
from skilltide.workspace import materialize, scratch_tables

MAX_WORDS = 4
MIN_COUNT = 30
SUBSUMPTION = 0.8
FILTER_WORDS = 1 << 20
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# Bytes of text that a task combines map-side before emitting its stripes.
_COMBINED_BYTES = 4 * 1024 * 1024
# Stripes are merged one bucket at a time. Each chunk of text emits a row to every bucket, so the
# bucket count only grows when a bucket would otherwise exceed a worker's memory.
_MIN_BUCKETS = 2048
_BYTES_PER_BUCKET = 8 * 1024 * 1024
_RANKING_GROUPS = (1024, 32)


def mine_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption: float = SUBSUMPTION,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return ``(lang, phrase, count, left_count, right_count, words, score)`` per collocation.

    ASCII letters are lower-cased, and phrases never span a line break or any of ``.,;:!?``. Counts
    are per ``lang``, and ``words`` is the language's total word count. A phrase of 2 to
    ``max_words`` words is a candidate if it occurs at least ``min_count`` times, including
    overlaps. Its score is the minimum Dice coefficient over all two-way splits, in integer
    millionths; ties go to the first split. A candidate is dropped if a longer candidate containing
    it has at least ``subsumption`` times its count.

    ``filter_words`` is the Bloom filter size in 64-bit words and never affects the result. Above
    about eight frequent phrases of one length per filter word, increasingly many rare phrases are
    shuffled too. Each filter word uses 12 bytes in every Python worker.

    A null language becomes ``und``, a null text is treated as empty, and texts are never truncated.
    Ids are not used, so duplicate rows are counted again. Extra columns are ignored, and empty
    input yields empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a collocation has two words, and occurs once, at least")
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    with scratch_tables(docs.sparkSession) as write_scratch:
        texts = docs.select(lang, text_or_empty())
        entries = _all_stripes(texts, max_words, min_count, filter_words, write_scratch)
        phrases = materialize(_summarize_phrases(entries))

    count = _to_decimal(F.col("count"))
    extension_count = _to_decimal(F.zeroifnull("longer"))
    numerator, denominator = (
        Fraction(subsumption).limit_denominator(10**6).as_integer_ratio()
    )
    candidates = phrases.filter(
        (_length() > 1) & (extension_count * denominator < count * numerator)
    )

    def score_split(position: Column) -> Column:
        left, right = (
            F.col("totals")[subphrase] for subphrase in _split_phrase(position)
        )
        score = F.call_function(
            "div", count * 2 * SCORE_SCALE, _to_decimal(left) + right
        )
        return F.struct(
            score.alias("score"), position, left.alias("left"), right.alias("right")
        )

    weakest_split = F.array_min(F.transform(_split_positions(), score_split))
    scored = (
        _with_subphrase_counts(candidates, phrases)
        .withColumn("weakest", weakest_split)
        .drop("totals")
    )
    word_totals = phrases.filter(F.col("phrase") == "").select(
        "lang", F.col("total").alias("words")
    )
    return join_dimension(scored, word_totals, "lang").select(
        "lang",
        "phrase",
        "count",
        F.col("weakest.left").alias("left_count"),
        F.col("weakest.right").alias("right_count"),
        "words",
        "weakest.score",
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language by score, with their ``rank``.

    Ties are broken by count, then by UTF-8 order. Rows are first ranked within hash buckets, so
    that no task has to rank an entire language.
    """

    def select_top(df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *partition_cols)
        rank_window = window.orderBy(F.desc("score"), F.desc("count"), "phrase")
        ranked = df.withColumn("rank", F.row_number().over(rank_window).cast("long"))
        return ranked.filter(F.col("rank") <= limit)

    for num_groups in _RANKING_GROUPS:
        collocations = select_top(
            collocations, F.pmod(F.xxhash64("phrase"), num_groups)
        )
    return select_top(collocations)


def _all_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    filter_words: int,
    write_scratch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the stripe entries ``(lang, prefix, word, count)`` of all frequent prefixes."""
    shares = min(
        max(estimated_bytes(texts) // _BYTES_PER_BUCKET, _MIN_BUCKETS), 1 << 30
    )
    prefix_filter = PrefixFilter(0, np.array([-1]), np.array([shares]), shares)
    passes = []
    sc = texts.sparkSession.sparkContext
    abbreviations_bc = sc.broadcast(NO_ABBREVIATIONS)
    for length in range(max_words):
        if length == 1:
            abbreviations_bc = sc.broadcast(
                _build_abbreviations(_extend_phrases(passes[0]))
            )
        if passes:
            prefix_filter = _build_prefix_filter(
                _extend_phrases(passes[-1]), length, filter_words, shares
            )
        passes.append(
            write_scratch(
                _aggregate_stripes(texts, prefix_filter, abbreviations_bc, min_count)
            )
        )
    return reduce(DataFrame.union, passes)


def _aggregate_stripes(
    texts: DataFrame,
    prefix_filter: PrefixFilter,
    abbreviations_bc: Broadcast,
    min_count: int,
) -> DataFrame:
    filter_bc = texts.sparkSession.sparkContext.broadcast(prefix_filter)

    def emit_stripes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _COMBINED_BYTES):
            yield build_local_stripes(
                chunk["lang"], chunk["text"], filter_bc.value, abbreviations_bc.value
            )

    def merge_and_decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entries in merge_stripes(batches, min_count):
            words = map(
                abbreviations_bc.value.spelled_out, (entries["prefix"], entries["word"])
            )
            yield pa.record_batch(
                [entries["lang"], *words, entries["count"]], entries.schema.names
            )

    local_stripes = map_batches(
        texts, emit_stripes, "lang string, share long, stripes string"
    )
    shuffled = local_stripes.repartition("share").sortWithinPartitions("share")
    return map_batches(
        shuffled,
        merge_and_decode,
        "lang string, prefix string, word string, count long",
    )


def _build_abbreviations(words: DataFrame) -> Abbreviations:
    """Assign codes to the most frequent words. Collects at most one row per code to the driver."""
    top_words = (
        words.orderBy(F.desc("count"), "phrase").limit(MAX_CODES).select("phrase")
    )
    return Abbreviations(top_words.toArrow()["phrase"].combine_chunks())


def _extend_phrases(entries: DataFrame) -> DataFrame:
    phrase = F.ltrim(F.concat_ws(" ", "prefix", "word")).alias("phrase")
    return entries.filter(F.col("word") != OTHER).select("lang", phrase, "count")


def _build_prefix_filter(
    phrases: DataFrame, length: int, filter_words: int, shares: int
) -> PrefixFilter:
    """Build the prefix Bloom filter. Collects at most one row per filter word to the driver."""

    def to_filter_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = Tokens(batch["lang"], batch["phrase"]).phrase_hashes(length)[
                ::length
            ]
            columns = [*bloom_filter_entries(hashes, filter_words), batch["count"]]
            yield pa.record_batch(columns, ["place", "bits", "count"])

    grouped = map_batches(
        phrases, to_filter_entries, "place long, bits long, count long"
    ).groupBy("place")
    indices, bits, count = map(
        np.asarray, grouped.agg(F.bit_or("bits"), F.sum("count")).toArrow()
    )
    words = np.zeros(filter_words, np.int64)
    spans = np.ones(filter_words, np.int32)
    words[indices], spans[indices] = bits, np.ceil(count / max(count.sum(), 1) * shares)
    return PrefixFilter(length, words, spans, shares)


def _summarize_phrases(entries: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, count, total, longer)`` for frequent phrases and the empty phrase.

    ``count`` is a phrase's entry in its prefix's stripe, and ``total`` is the sum of its own stripe.
    ``longer`` is the count of its most frequent one-word extension on either side, which is an
    upper bound on the count of any longer extension.
    """
    extensions = _extend_phrases(entries)
    null = F.lit(None)
    phrase_counts = extensions.withColumns({"total": null, "longer": null})
    right_extension_count = F.when(F.col("word") != OTHER, F.col("count"))
    prefix_counts = entries.select(
        "lang", "prefix", null, "count", right_extension_count
    )
    suffix = _split_phrase(F.lit(1))[1]
    left_extensions = extensions.filter(_length() > 2).select(
        "lang", suffix, null, null, "count"
    )
    phrases = (
        phrase_counts.union(prefix_counts)
        .union(left_extensions)
        .groupBy("lang", "phrase")
    )
    phrases = phrases.agg(F.max("count"), F.sum("total"), F.max("longer")).toDF(
        *phrase_counts.columns
    )
    return phrases.filter(F.isnotnull("count") | (F.col("phrase") == ""))


def _with_subphrase_counts(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, count, totals)``; ``totals`` maps prefixes and suffixes to counts."""
    subphrases = F.flatten(
        F.transform(_split_positions(), lambda words: F.array(*_split_phrase(words)))
    )
    group_cols = ("lang", "phrase", "count")
    subphrase = F.explode(F.array_distinct(subphrases)).alias("side")
    totals = phrases.select("lang", F.col("phrase").alias("side"), "total").dropna()
    joined = join_dimension(
        candidates.select(*group_cols, subphrase),
        totals,
        "lang",
        "side",
        is_small=False,
    )
    map_entries = F.collect_list(F.struct("side", "total"))
    return joined.groupBy(*group_cols).agg(
        F.map_from_entries(map_entries).alias("totals")
    )


def _split_positions() -> Column:
    return F.sequence(F.lit(1), _length() - 1)


def _length() -> Column:
    return F.size(F.split("phrase", " "))


def _split_phrase(words: Column) -> list[Column]:
    """Split the phrase into a prefix of ``words`` words and the remaining suffix."""
    phrase = F.col("phrase")
    space = F.lit(" ")
    ends = (words, words - _length())
    return [F.call_function("substring_index", phrase, space, end) for end in ends]


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")
