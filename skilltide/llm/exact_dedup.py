"""Exact deduplication by a tree-merge of sorted digest runs.

Each partition sorts the digests of its texts into a run. Partitions then exchange runs in binomial
rounds: in each round, those whose ids differ in one digit merge their runs and keep one entry per
text. A single merge tree would collect every digest in one task, so each peer receives only its own
digest range, which gives every range a tree with a different root. After the last round, partition
``n`` holds the fully merged ``n``-th range, and no task ever holds much more than one partition of
data. Duplicates are combined within each run before the shuffle, and no text is shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.tasks import Batches, map_batches, map_groups, run_starts
from skilltide.llm.words import text_or_empty
from skilltide.operators.joins import join_dimension, semi_join, unique_column_name
from skilltide.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]

FAN_IN = 8

# A fingerprint is a text's SHA-256 followed by an independent 64-bit hash as a collision check:
# entries with equal digests are merged only if the second hash also matches.
_DIGEST_BYTES = 32
_FINGERPRINT_BYTES = _DIGEST_BYTES + 8
# Merging keeps the smallest ``rank``: the id, or its bitwise complement to keep the largest id.
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{_FINGERPRINT_BYTES}"),
        ("rank", "<i8"),
        ("has_id", "?"),
        ("size", "<i8"),
    ]
)
_RANK_MASKS = {"smallest": 0, "largest": -1}
_RUNS_SCHEMA = "node int, run binary"


def exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    text: Column | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Among rows with identical text, the one with the smallest or largest id is marked as kept.
    ``text`` is an optional normalised expression to compare instead of the raw text column.
    ``fan_in`` is the maximum number of runs per merge.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    rank last. Duplicate rows are all counted and get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    hashes = _compute_fingerprints(docs, text)
    grouped = join_dimension(
        hashes, _find_duplicate_groups(hashes, keep, fan_in), "fingerprint"
    )
    keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex(F.substring("fingerprint", 1, _DIGEST_BYTES))).alias(
            "text_sha256"
        ),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    text: Column | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Deduplicate ``docs`` by text following :func:`exact_duplicates`, preserving all columns.

    If the retained row is itself duplicated, one copy is kept. Group representatives are looked up
    by id, so no other text is hashed or shuffled to find them.
    """
    duplicates = _find_duplicate_groups(_compute_fingerprints(docs, text), keep, fan_in)
    hash_col, keep_col, size_col = (
        unique_column_name(name, docs) for name in duplicates.columns
    )
    groups = duplicates.toDF(hash_col, keep_col, size_col)

    def join_groups(df: DataFrame) -> DataFrame:
        return join_dimension(
            df.withColumn(hash_col, _fingerprint(text)), groups, hash_col
        )

    # Wrap the id in a struct to make the join key null-safe.
    keep_ids = duplicates.select(F.struct("keep_id").alias(keep_col)).distinct()
    keyed = docs.withColumn(
        keep_col, F.struct(F.col("doc_id").cast("long").alias("keep_id"))
    )
    candidates = join_groups(semi_join(keyed, keep_ids).drop(keep_col))
    retained = candidates.filter(
        F.isnotnull(size_col) & F.col(keep_col).eqNullSafe(F.col("doc_id"))
    )
    deduped = (
        join_groups(docs)
        .filter(F.isnull(size_col))
        .unionByName(retained.dropDuplicates([hash_col]))
    )
    return deduped.drop(hash_col, keep_col, size_col)


def _fingerprint(text: Column | None) -> Column:
    text = text_or_empty() if text is None else F.coalesce(text, F.lit(""))
    return F.unhex(F.concat(_digest(text), F.lpad(F.hex(F.xxhash64(text)), 16, "0")))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _compute_fingerprints(docs: DataFrame, text: Column | None) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return materialize(docs.select(doc_id, _fingerprint(text).alias("fingerprint")))


def _find_duplicate_groups(
    fingerprints: DataFrame, keep: KeepStrategy, fan_in: int
) -> DataFrame:
    """Return ``(fingerprint, keep_id, group_size)`` for each text that occurs more than once."""
    if keep not in _RANK_MASKS or fan_in < 2:
        raise ValueError(
            "keep the 'smallest' or 'largest' id, and merge at least two runs"
        )
    mask = _RANK_MASKS[keep]
    num_partitions = max(fingerprints.rdd.getNumPartitions(), 2)
    num_rounds = math.ceil(math.log2(num_partitions) / math.log2(fan_in))
    radix = next(
        base for base in range(2, fan_in + 2) if base**num_rounds >= num_partitions
    )
    nodes = radix**num_rounds

    def build_initial_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        run = _merge_runs(_build_entries(batch, mask) for batch in batches)
        yield _partition_run(
            run, TaskContext.get().partitionId(), nodes, nodes // radix
        )

    def exchange(received: pa.Table, stride: int) -> pa.Table:
        node = received["node"][0].as_py()
        return pa.table(_partition_run(_merge_received(received), node, nodes, stride))

    def finalize_groups(received: pa.Table) -> pa.Table:
        run = _merge_received(received)
        return _to_group_table(run[run["size"] > 1], mask)

    runs = map_batches(fingerprints, build_initial_runs, _RUNS_SCHEMA)
    for digit in reversed(range(num_rounds - 1)):
        runs = map_groups(
            runs, ["node"], partial(exchange, stride=radix**digit), _RUNS_SCHEMA
        )
    schema = "fingerprint binary, keep_id long, group_size long"
    return materialize(map_groups(runs, ["node"], finalize_groups, schema))


def _build_entries(batch: pa.RecordBatch, mask: int) -> np.ndarray:
    entries = np.ones(len(batch), _ENTRY_DTYPE)
    entries["fingerprint"] = batch["fingerprint"].to_numpy(zero_copy_only=False)
    entries["rank"] = (
        batch["doc_id"].fill_null(np.iinfo(np.int64).max ^ mask).to_numpy() ^ mask
    )
    entries["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    return entries


def _merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge into a sorted run with one entry per text. The stable sort exploits presorted runs."""
    entries = np.concatenate([np.empty(0, _ENTRY_DTYPE), *runs])
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts = run_starts(entries["fingerprint"])
    merged = entries[starts]
    for field, combine in (
        ("rank", np.minimum),
        ("has_id", np.logical_or),
        ("size", np.add),
    ):
        merged[field] = combine.reduceat(entries[field], starts)
    return merged


def _merge_received(received: pa.Table) -> np.ndarray:
    return _merge_runs(
        np.frombuffer(run.as_buffer(), _ENTRY_DTYPE) for run in received["run"]
    )


def _partition_run(
    run: np.ndarray, node: int, nodes: int, stride: int
) -> pa.RecordBatch:
    """Split a node's run among peers whose ids differ in the digit with place value ``stride``."""
    prefixes = run["fingerprint"].astype("S4").view(">u4").astype(np.int64)
    roots = prefixes * nodes >> 32
    peers = roots - roots % stride + node % stride
    starts = run_starts(peers)
    slices = [part.tobytes() for part in np.split(run, starts)[1:]]
    columns = {
        "node": peers[starts].astype(np.int32),
        "run": pa.array(slices, pa.binary()),
    }
    return pa.record_batch(columns)


def _to_group_table(run: np.ndarray, mask: int) -> pa.Table:
    # Read from the raw buffer, because NumPy strips trailing zero bytes from strings.
    buffers = [None, pa.py_buffer(run["fingerprint"].tobytes())]
    fingerprints = pa.Array.from_buffers(
        pa.binary(_FINGERPRINT_BYTES), len(run), buffers
    )
    keep_ids = pa.array(run["rank"] ^ mask, mask=~run["has_id"])
    columns = [fingerprints.cast(pa.binary()), keep_ids, run["size"].copy()]
    return pa.table(columns, ["fingerprint", "keep_id", "group_size"])
