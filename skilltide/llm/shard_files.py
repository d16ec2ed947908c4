"""Read and write shard files from Spark tasks via Arrow, for formats Spark has no writer for."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skilltide.llm.tasks import Batches, map_batches
from skilltide.sources.files import Location

MANIFEST = "manifest.parquet"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_shards(
    df: DataFrame,
    folder: str,
    write_partition: Callable[[Batches, str], Batches],
    schema: str,
) -> DataFrame:
    """Write each partition to a new or empty ``folder`` and return the manifest.

    ``write_partition`` receives a partition's batches and the folder URI, and returns file metadata
    rows matching ``schema``. Spark commits these as the manifest, which marks the write as complete.
    """
    spark = df.sparkSession
    target = Location(spark, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    uri = target.qualified_uri
    manifest = map_batches(df, lambda batches: write_partition(batches, uri), schema)
    manifest.repartition(1).write.parquet(f"{uri}/{MANIFEST}")
    return read_manifest(spark, uri, schema)


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest in ``folder``, with one row per file written by :func:`write_shards`."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{MANIFEST}")


def shard_name(suffix: str) -> str:
    """Return the file name for the current task's partition. Names sort in partition order."""
    return f"shard-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so tasks can safely fail or run twice."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves special characters in paths unescaped, which Arrow's URI parser would reject.
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest)
