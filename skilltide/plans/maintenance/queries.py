"""Bulk load, retention and storage queries. All writes go to a working copy of the tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skilltide.operators import inserts
from skilltide.plans.inputs import NOW, TODAY, create_working_copy
from skilltide.sources.lookups import find
from skilltide.sources.readers import open_table, read_table, repartition_if_small
from skilltide.sources.schemas import (
    JOBS,
    PENDING_INSERTS,
    STORED_TABLES,
    USAGE_LOGS,
    Table,
)
from skilltide.sources.storage import table_sizes
from skilltide.sources.store import Store
from skilltide.workflows import bulk_load, retention


def table_defaults(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return each pending insert's columns with defaults, filling omitted values but not nulls."""
    return inserts.defaulted_columns(
        read_table(spark, folder, PENDING_INSERTS), STORED_TABLES, now
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find type, NOT NULL, UNIQUE and foreign key violations in the pending inserts."""

    def find_existing_rows(table: Table, keys: DataFrame) -> DataFrame:
        return find(open_table(spark, folder, table), table, keys)

    return inserts.find_violations(
        read_table(spark, folder, PENDING_INSERTS), STORED_TABLES, find_existing_rows
    )


def store_load(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Load the pending inserts and report submitted, rejected and stored row counts per table."""
    store = create_working_copy(spark, folder, *STORED_TABLES)
    return bulk_load.load(
        store, repartition_if_small(read_table(spark, folder, PENDING_INSERTS)), now
    )


def purge_jobs(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    keep_days: int = retention.JOB_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired postings, log the number deleted and return the remaining rows."""
    store = create_working_copy(spark, folder, JOBS)
    retention.purge_jobs(store, as_of, keep_days)
    return store.read(JOBS)


def purge_logs(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    keep_days: int = retention.LOG_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired usage logs, log the number deleted and return the remaining rows."""
    store = create_working_copy(spark, folder, USAGE_LOGS)
    retention.purge_logs(store, now, keep_days)
    return store.read(USAGE_LOGS)


def retention_run(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Run the retention job and report each table's row count and bytes before and after."""
    return retention.apply_retention(
        create_working_copy(spark, folder, *STORED_TABLES), now
    )


def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the on-disk size of the four stored tables, largest first."""
    return table_sizes(Store(spark, folder))
