"""Tests that Python tasks receive all rows in size-limited Arrow batches. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skilltide.llm import bpe
from skilltide.llm.jaccard import drop_near_duplicates
from skilltide.llm.tasks import make_arrow_udf, iter_chunks, map_batches, map_groups
from skilltide.session import overriding
from tests.llm.corpus import random_words, table, tokenizer_path
from tests.llm.test_bpe import ids_of
from tests.support import collect_tuples

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"
ROWS, ROW_BYTES = 2400, 10_000
MAX_EXPECTED_BATCH_BYTES = 4 * 1024 * 1024 + 2 * ROW_BYTES
BATCH_SIZE_SCHEMA = "rows long, bytes long"


@pytest.fixture
def long_texts(spark):
    """Return 24 MB of text in one partition, in a new session that no operator has configured."""
    ids = spark.newSession().range(ROWS, numPartitions=1)
    return ids.select(F.lpad(F.col("id").cast("string"), ROW_BYTES, "x").alias("text"))


def test_map_batches_limits_batch_size(long_texts):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    row_counts, sizes = zip(
        *map_batches(long_texts, measure_batches, BATCH_SIZE_SCHEMA).collect()
    )
    assert sum(row_counts) == ROWS
    assert max(sizes) <= MAX_EXPECTED_BATCH_BYTES


def test_map_groups_passes_complete_group_in_small_batches(long_texts):
    def measure_group(group):
        max_batch_bytes = max(batch.nbytes for batch in group.to_batches())
        return pa.table({"rows": [len(group)], "bytes": [max_batch_bytes]})

    keyed_df = long_texts.withColumn("key", F.length("text"))
    [(row_count, size)] = map_groups(
        keyed_df, ["key"], measure_group, BATCH_SIZE_SCHEMA
    ).collect()
    assert row_count == ROWS
    assert size <= MAX_EXPECTED_BATCH_BYTES


def test_arrow_udf_limits_batch_size(long_texts):
    def measure_batch(texts):
        return pa.array([texts.nbytes] * len(texts))

    batch_size_udf = make_arrow_udf(long_texts.sparkSession, measure_batch, pa.int64())
    assert (
        long_texts.select(F.max(batch_size_udf("text"))).first()[0]
        <= MAX_EXPECTED_BATCH_BYTES
    )


def test_preserves_user_configured_batch_limit(long_texts):
    long_texts.sparkSession.conf.set(ARROW_BATCH_BYTES_SETTING, "16m")
    map_batches(long_texts, lambda batches: batches, "text string")
    assert long_texts.sparkSession.conf.get(ARROW_BATCH_BYTES_SETTING) == "16m"


def test_disables_vectored_reads_on_local_filesystem(long_texts):
    map_batches(long_texts, lambda batches: batches, "text string")
    hadoop_conf = long_texts.sparkSession._jsparkSession.sessionState().newHadoopConf()
    assert hadoop_conf.get(VECTORED_READS_SETTING) == "false"


@pytest.mark.parametrize(
    "name", [VECTORED_READS_SETTING, f"spark.hadoop.{VECTORED_READS_SETTING}"]
)
def test_preserves_user_configured_vectored_reads(long_texts, name):
    long_texts.sparkSession.conf.set(name, "true")
    map_batches(long_texts, lambda batches: batches, "text string")
    assert long_texts.sparkSession.conf.get(VECTORED_READS_SETTING, "true") == "true"


def test_iter_chunks_keeps_overflow_row_in_current_chunk():
    batch = pa.record_batch(
        {"text": ["aaaa", None, "bbbb", "cccc", "dddd", "eeeeeeee"]}
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch[:0], batch], "text", 10)
    ]
    assert chunks == [["aaaa", None, "bbbb", "cccc"], ["dddd", "eeeeeeee"]]


def test_deduplicates_and_encodes_with_single_row_batches(spark):
    words, other_words = (random_words(random.Random(seed), 600) for seed in (1, 2))
    rows = list(enumerate(map(" ".join, [words, words[10:], other_words, words[20:]])))
    with overriding(spark, {ARROW_BATCH_BYTES_SETTING: "1k"}):
        deduped_df = drop_near_duplicates(table(spark, rows).coalesce(1))
        encoded = collect_tuples(
            bpe.encode(deduped_df, tokenizer_path(), 1024), "doc_id", "token_ids"
        )
    assert sorted(encoded) == [(doc_id, ids_of(text)) for doc_id, text in rows[::2]]
