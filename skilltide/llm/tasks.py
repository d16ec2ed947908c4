"""Shared utilities for operators that run Python code in Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import skilltide
from skilltide.sources.files import Location
from skilltide.workspace import new_scratch_path, get_checkpoint_dir

Batches = Iterable[pa.RecordBatch]

# Text is processed in chunks of this size to bound Python worker memory.
CHUNK_BYTES = 2 * 1024 * 1024
# Size of the Arrow batches sent to Python, which also caps the chunk size for every operator.
BATCH_BYTES = 2 * CHUNK_BYTES
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"

_contexts_with_library = weakref.WeakSet()
_library_lock = threading.Lock()


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition as an iterator of Arrow batches."""
    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def make_arrow_udf(
    spark: SparkSession, work: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap ``work`` as an Arrow UDF. Columns that are not passed to it stay in the JVM."""
    _prepare_session(spark)
    return F.arrow_udf(work, from_arrow_type(return_type))


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to each group as a single Arrow table. The caller must bound group sizes."""
    _prepare_session(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: work(group), schema)


def map_rows(
    rows: DataFrame, work: Callable[[Iterable[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``work`` to each partition as an iterator of dicts, for row-by-row logic.

    Buffered results are flushed whenever a new input slice is started, to limit memory use.
    """

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        current_slice, last_flush_slice, buffer = 0, 1, []

        def iter_rows() -> Iterator[dict]:
            nonlocal current_slice
            for batch in batches:
                rows_per_slice = max(
                    len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1
                )
                for start in range(0, len(batch), rows_per_slice):
                    current_slice += 1
                    yield from batch.slice(start, rows_per_slice).to_pylist()

        for result in work(iter_rows()):
            buffer.append(result)
            if current_slice > last_flush_slice:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                last_flush_slice, buffer = current_slice, []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches(rows, process_batches, from_arrow_schema(schema).toDDL())


def iter_chunks(
    batches: Batches, column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, about every ``size`` bytes or list items of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        # As in Spark's batching, the row that crosses the limit stays in the current chunk.
        starts = run_starts(
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
            # Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ``(start, length)`` ranges into one flat array of indices."""
    ends = lengths.cumsum()
    return np.repeat(starts + lengths - ends, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    values = np.concatenate([np.empty(0, dtype), *rows])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def _prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks and bound their off-heap memory use.

    The settings remain on the session because Spark reads them at execution time, which may be
    long after the operator has returned.
    """
    # Spark defaults to 64 MB batches; Arrow vectors, the send buffer and the worker each hold a copy.
    _set_default(spark, BATCH_SETTING, str(BATCH_BYTES))
    if Location(spark, get_checkpoint_dir(spark)).qualified_uri.startswith("file:"):
        # On a local filesystem, each pool thread would retain a buffer for a whole column chunk.
        _set_default(spark, VECTORED_READS_SETTING, "false")
    _distribute_library(spark)


def _set_default(spark: SparkSession, name: str, value: str) -> None:
    """Set a config value unless it is already set, with or without the ``spark.hadoop.`` prefix."""
    if all(spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")):
        spark.conf.set(name, value)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so they do not need it installed."""
    context = spark.sparkContext
    with _library_lock:
        if context in _contexts_with_library:
            return
        package_dir = Path(skilltide.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_location = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
        zip_location.write_bytes(zip_buffer.getvalue())
        context.addPyFile(zip_location.qualified_uri)
        _contexts_with_library.add(context)
