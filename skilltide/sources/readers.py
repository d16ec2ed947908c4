"""Batch and stream readers for declared tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import start_of_day
from skilltide.sources.schemas import FEED_PAGES, Grain, Table

RAW_PAGES = "raw"
FORMATS = ("parquet", "orc", "json", "csv", RAW_PAGES)

# Fail on malformed rows; the default permissive mode would turn them into nulls.
_FORMAT_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "multiLine": "true", "escape": '"'},
}
_RAW_PAGE_PATH = r"/(\d{8}T\d{6}Z)/(\d+)\.json$"

_MIN_BYTES_PER_TASK = 64 * 1024
_SUFFICIENT_BYTES_PER_CORE = 8 * 1024 * 1024
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` under ``folder``, either a single file or a directory."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def open_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` from ``folder``, including its partition column if it has one."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def read_table(
    spark: SparkSession, folder: str, table: Table, since: date | None = None
) -> DataFrame:
    """Read ``table`` from ``folder``, optionally only rows on or after the UTC date ``since``."""
    df = open_table(spark, folder, table)
    if since:
        df = filter_since(df, table, since)
    return df.select(*table.columns)


def filter_since(df: DataFrame, table: Table, since: date) -> DataFrame:
    """Keep rows dated ``since`` or later, using predicates that prune partitions and row groups."""
    for grain in Grain:
        if grain.value in df.columns:
            df = df.filter(F.col(grain.value) >= grain.period_of(F.lit(since)))
    return df.filter(
        F.col(table.dated_by)
        >= (start_of_day(since) if table.is_timestamped else since)
    )


def read_input(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read input from a landing path using the table's declared schema.

    The ``raw`` format reads unprocessed feed responses, stored one per file as
    ``<path>/<yyyyMMddTHHmmssZ>/<page_id>.json``.
    """
    return _load(spark.read, path, table, file_format)


def stream_input(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing path as a stream; otherwise the same as :func:`read_input`.

    A backlog is processed in micro-batches sized for the cluster, or limited to
    ``files_per_batch`` files if given.
    """
    if files_per_batch:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return _load(reader, f"{parent}{slash}{{{name}}}", table, file_format)


def _load(reader, path: str, table: Table, file_format: str) -> DataFrame:
    if file_format == RAW_PAGES:
        if table is not FEED_PAGES:
            raise ValueError(
                f"only feed pages can be read as {RAW_PAGES}, not {table.name}"
            )
        return _parse_raw_pages(reader.text(f"{path}/*/*.json", wholetext=True))
    reader = reader.format(file_format).options(**_FORMAT_OPTIONS.get(file_format, {}))
    return reader.schema(table.schema).load(path).select(*table.columns)


def _parse_raw_pages(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    fetch_timestamp = F.regexp_extract(path, _RAW_PAGE_PATH, 1)
    return files.select(
        F.regexp_extract(path, _RAW_PAGE_PATH, 2).cast("bigint").alias("page_id"),
        F.to_timestamp(fetch_timestamp, "yyyyMMdd'T'HHmmssX").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the size of a newly read DataFrame from file sizes, without running a Spark job."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive text processing.

    A few megabytes of Parquet form a single split and would be parsed by one task. Inputs with
    enough splits for every core are returned unchanged to avoid shuffling their text.
    """
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _SUFFICIENT_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions)
