"""A key index for a wide table, stored as a narrow, bucketed, sorted table with Bloom filters.

Small lookups read one Parquet page per key. Large lookups use a bucketed join, which shuffles only
the lookup keys and never the stored keys. The index is partitioned like the base table, and every
change is applied to both in the same update.

Spark only supports bucketing through its catalog, so the directory is temporarily registered as an
external table for each read or write. Dropping that table does not delete any files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skilltide.sources.files import Location
from skilltide.sources.schemas import Grain, Table, lookup_parquet_options

KEYS_PER_BUCKET = 1 << 22

_INDEX_FOLDER = "_keys"
# An index over capacity is rebuilt with its bucket count multiplied by a power of this factor.
_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class KeyIndex:
    """A bucketed index holding the key and date of each row in ``table``."""

    table: Table
    buckets: int

    @classmethod
    def stored_at(cls, location: Location, table: Table) -> "KeyIndex | None":
        """Return the active index in a table's directory, or None if none has been built."""
        bucket_counts = (
            (location / _INDEX_FOLDER).children() if table.is_indexed else []
        )
        return cls(table, max(map(int, bucket_counts))) if bucket_counts else None

    @classmethod
    def sized_for(cls, table: Table, num_keys: int) -> "KeyIndex":
        """Return an index with enough buckets for ``num_keys`` keys."""
        num_buckets = _GROWTH_FACTOR
        while num_buckets * KEYS_PER_BUCKET < num_keys:
            num_buckets *= _GROWTH_FACTOR
        return cls(table, num_buckets)

    @property
    def folder(self) -> str:
        """The index path relative to the table directory, hidden from readers of the table."""
        return f"{_INDEX_FOLDER}/{self.buckets}"

    @property
    def schema(self) -> StructType:
        """The index schema: the key column and the date column."""
        names = (*self.table.key, self.table.dated_by)
        return StructType([self.table.schema[name] for name in names])

    def read(self, spark: SparkSession, uri: str) -> DataFrame:
        """Read the index at ``uri`` as a table bucketed by key."""
        with _temp_catalog_table(spark) as name:
            # The glob skips empty-partition placeholders, the only files without a bucket id.
            spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet "
                "OPTIONS (recursiveFileLookup 'true', pathGlobFilter '*_*') "
                f"CLUSTERED BY ({self.table.key[0]}) INTO {self.buckets} BUCKETS LOCATION :folder",
                {"folder": Location(spark, uri).qualified_uri},
            )
            return spark.table(name)

    def write(self, df: DataFrame, grain: Grain, uri: str) -> None:
        """Write index entries for the rows in ``df`` to a new directory."""
        spark, [key] = df.sparkSession, self.table.key
        entries = df.select(*self.schema.names).repartition(self.buckets, key)
        writer = entries.withColumn(
            grain.value, self.table.partition_value(grain)
        ).write
        writer = writer.partitionBy(grain.value).bucketBy(self.buckets, key).sortBy(key)
        with _temp_catalog_table(spark) as name:
            path = Location(spark, uri).qualified_uri
            writer.options(**lookup_parquet_options(key)).saveAsTable(
                name, "parquet", path=path
            )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"skilltide_keys_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
