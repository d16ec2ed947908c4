"""Spark session setup.

These settings only affect performance. Results are the same with any session.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of keys pushed down to the Parquet reader as an IN list.
MAX_IN_LIST_KEYS = 256

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above this threshold, statistics are only compared with the min and max of the keys.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_KEYS),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small shuffle can still feed an expensive stage, such as writing a year of daily files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # List a year of daily partitions with a few tasks instead of one task per day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # On local and mounted disks, use Parquet page checksums instead of .crc sidecar files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
    # Sketches span a few hundred groups per task; the default falls back to sorting above 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Reuse generated code instead of recompiling it for every stream or after a few queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("skilltide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
