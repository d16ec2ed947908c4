"""Storage usage and file fragmentation metrics for tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.text import readable_size
from skilltide.sources.schemas import BIGINT, STORED_TABLES, STRING, Table, columns
from skilltide.sources.staging import empty_dataframe
from skilltide.sources.store import Store


def table_bytes(store: Store, tables: Iterable[Table]) -> DataFrame:
    """Return the total size of each table's data files as ``(table_name, bytes)``.

    Files are listed eagerly, on the executors if there are many. Their contents are not read.
    """
    size_dfs = [
        _data_files(store, table).agg(
            F.lit(table.name).alias("table_name"),
            F.zeroifnull(F.sum("length")).alias("bytes"),
        )
        for table in tables
    ]
    return reduce(DataFrame.union, size_dfs)


def table_sizes(store: Store, tables: Iterable[Table] = STORED_TABLES) -> DataFrame:
    """Return :func:`table_bytes` with a human-readable size and a rank by descending size."""
    return table_bytes(store, tables).withColumns(
        {
            "size_text": readable_size(F.col("bytes")),
            "rank": F.row_number().over(Window.orderBy(F.desc("bytes"), "table_name")),
        }
    )


def fragmented_partitions(
    store: Store, table: Table, min_files: int, small_file_bytes: int
) -> list[str]:
    """Return partitions with at least ``min_files`` files averaging under ``small_file_bytes``."""
    partition = F.element_at(F.split("path", "/"), -2)
    fragmented_df = (
        _data_files(store, table)
        .groupBy(partition.alias("partition"))
        .agg(F.count("*").alias("files"), F.avg("length").alias("mean_bytes"))
        .filter(
            (F.col("files") >= min_files) & (F.col("mean_bytes") < small_file_bytes)
        )
    )
    fragmented_names = {row.partition for row in fragmented_df.collect()}
    return [name for name in store.partitions(table) if name in fragmented_names]


def _data_files(store: Store, table: Table) -> DataFrame:
    location = store.location(table)
    if not location.exists():
        return empty_dataframe(store.spark, columns(path=STRING, length=BIGINT))
    return store.spark.read.load(location.uri, "binaryFile", recursiveFileLookup=True)
