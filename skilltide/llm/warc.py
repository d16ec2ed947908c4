"""Write WARC archives, and read them in parallel using boundary-chain verification.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload.
Tasks therefore only emit candidates, each with the offset at which its successor would begin. The
real records are those reachable along this chain from the start of the file. Pointer jumping finds
them: first within each split, mapping every candidate to the offset where its chain exits, and then
across splits, with a number of joins that is logarithmic in the number of splits per file.
"""

import math
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skilltide.llm import warc_records
from skilltide.llm.shard_files import new_file, open_file, shard_name, write_shards
from skilltide.llm.tasks import Batches, iter_chunks, map_batches
from skilltide.operators.joins import join_dimension, semi_join
from skilltide.workspace import materialize, scratch_tables

REVISIT_BYTES = 1000
SPLIT_BYTES = 16 * 1024 * 1024
# A task reads its splits sequentially, so more splits do not increase its memory usage.
MAX_SPLITS_PER_TASK = 64
DAMAGED_RECORD_TYPE = "damaged"

_TASKS_PER_CORE = 4
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = REVISIT_BYTES,
    compress: bool = False,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per ``(page_id, url, html)`` to a new ``output_dir``, one file per partition.

    Payloads of at least ``revisit_bytes`` are deduplicated: the largest id becomes a response and
    the rest become revisits. Returns the manifest, with ``file``, ``n_records`` and ``n_bytes``.

    Null html is written as an empty payload, and payloads are never truncated. A null or empty url
    becomes ``about:blank``; spaces and control characters in a url are percent-encoded. A page
    without an id is never a revisit target. Duplicate rows produce duplicate records, other columns
    are ignored, and empty input writes no files.
    """
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
        )
        if first := next(rows, None):
            name = shard_name(".warc.gz" if compress else ".warc")
            entry = {"file": name, "n_records": 0, "n_bytes": 0}
            with new_file(f"{uri}/{name}") as archive:
                for page in chain([first], rows):
                    entry["n_bytes"] += archive.write(
                        warc_records.serialize_record(page, date, compress)
                    )
                    entry["n_records"] += 1
            yield pa.RecordBatch.from_pylist([entry])

    schema = "file string, n_records long, n_bytes long"
    return write_shards(
        _with_revisit_targets(pages, revisit_bytes), output_dir, write, schema
    )


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir``, one row per record.

    ``payload`` is the record block without any HTTP header. It is null for a revisit, whose
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are the values it declares for the full
    payload. If a file's record chain breaks, one ``damaged`` row reports the offset; the rest of
    the file cannot be verified and is skipped. An empty file or directory produces no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    files = reader.load(input_dir).where(F.col("length") > 0).select("path", "length")
    count = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        n or 1 for n in files.agg(F.sum(count), F.max(count)).first()
    )
    start = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.withColumn("start", start)
    splits = splits.withColumn("stop", F.least(F.col("start") + split_bytes, "length"))

    schema = "path string, offset long, successor long, exit long"
    num_tasks = get_read_task_count(total_splits, spark.sparkContext.defaultParallelism)
    candidates = map_batches(
        splits.repartition(num_tasks), _find_candidate_offsets, schema
    )
    verified_ranges = _get_verified_ranges(files, candidates, max_splits).repartition(
        num_tasks
    )
    return map_batches(
        verified_ranges, _read_records, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def get_read_task_count(splits: int, cores: int) -> int:
    """Return a task count that keeps all cores busy and respects :data:`MAX_SPLITS_PER_TASK`."""
    return max(
        min(splits, cores * _TASKS_PER_CORE), math.ceil(splits / MAX_SPLITS_PER_TASK)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the original payload of each revisit in the ``records`` from :func:`read_archives`.

    Only referenced payloads are shuffled, however many revisits each has. The payload stays null if
    the original is not in ``records``. Duplicate records and extra columns are preserved, and empty
    input returns an empty result.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload")
    revisits = materialize(revisits)
    target_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = semi_join(non_revisits, target_ids).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = materialize(originals.agg(F.max("payload").alias("payload")))
    return non_revisits.unionByName(
        join_dimension(revisits, originals, "refers_to_record")
    )


def _with_revisit_targets(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and the id and url of the page it revisits, if any."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload)
    is_large = F.length("payload") >= revisit_bytes
    pages = pages.withColumn(
        "digest", F.when(is_large, F.unhex(F.sha2("payload", 256)))
    )
    by_digest = (
        pages.where(is_large).select("digest", "page_id", "url").groupBy("digest")
    )
    canonical = F.max(F.struct("page_id", "url")).alias("original")
    duplicates = by_digest.agg(canonical, F.count("*").alias("copies")).where(
        F.col("copies") > 1
    )
    pages = join_dimension(pages, materialize(duplicates), "digest")
    original_id = F.col("original.page_id")
    refers_to = F.when(~original_id.eqNullSafe(F.col("page_id")), original_id).alias(
        "refers_to"
    )
    original_url = F.col("original.url").alias("refers_to_url")
    return pages.select("page_id", "url", "payload", refers_to, original_url)


def _open_byte_ranges(
    batches: Batches,
) -> Iterator[tuple[dict, warc_records.ByteRange]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(row["path"]) as archive:
            stop, is_compressed = row["stop"] or row["start"], row["path"].endswith(
                ".gz"
            )
            yield row, warc_records.ByteRange(
                archive, row["start"], stop, is_compressed
            )


def _find_candidate_offsets(splits: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidates with ``exit``, the first chain offset that is not among them."""
    for split, byte_range in _open_byte_ranges(splits):
        if candidates := list(byte_range.candidates()):
            offsets, successors = np.array(candidates).T.copy()
            next_idx = np.minimum(offsets.searchsorted(successors), len(candidates) - 1)
            tail = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(candidates))
            )
            for _ in range(len(candidates).bit_length()):
                tail = tail[tail]
            columns = [
                pa.repeat(split["path"], len(candidates)),
                offsets,
                successors,
                successors[tail],
            ]
            yield pa.record_batch(columns, ["path", "offset", "successor", "exit"])


def _get_verified_ranges(
    files: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Return each split's verified ``(path, start, stop)``; ``stop`` is null at a chain break."""
    join_keys = ["path", "offset"]
    exit_cols = ("path", F.col("exit").alias("offset"))
    with scratch_tables(files.sparkSession) as checkpoint:
        candidates = checkpoint(candidates).drop("successor")
        reachable = files.select("path", F.lit(0).cast("long").alias("offset"))
        # A chain can enter a split only at the start of the file or at another split's exit.
        entry_points = candidates.select(*exit_cols).distinct().union(reachable)
        jumps = edges = checkpoint(candidates.join(entry_points, join_keys, "semi"))
        for remaining in reversed(range(math.ceil(math.log2(max_splits + 1)))):
            reachable = checkpoint(
                reachable.union(reachable.join(jumps, join_keys).select(*exit_cols))
            )
            if remaining:
                next_jumps = jumps.toDF("path", "exit", "beyond")
                jumps = jumps.join(next_jumps, ["path", "exit"])
                jumps = checkpoint(
                    jumps.select(*join_keys, F.col("beyond").alias("exit"))
                )
        in_bounds = reachable.join(files, "path").where(
            F.col("offset") < F.col("length")
        )
        ranges = in_bounds.join(edges, join_keys, "left").select(*join_keys, "exit")
        return materialize(ranges.toDF("path", "start", "stop"))


def _read_records(stretches: Batches) -> Iterator[pa.RecordBatch]:
    damaged_fields = {"record_type": DAMAGED_RECORD_TYPE}
    for row, byte_range in _open_byte_ranges(stretches):
        path, offset = row["path"], row["start"]
        records = (
            [] if row["stop"] else [{"path": path, "offset": offset, **damaged_fields}]
        )
        while offset < (row["stop"] or 0):
            record, next_offset = byte_range.record_at(offset)
            fields = warc_records.parse(record) or damaged_fields
            records.append({"path": path, "offset": offset, **fields})
            offset = next_offset
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
