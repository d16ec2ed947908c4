"""Purge expired postings and log rows. Daily counts and API keys are retained indefinitely."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import as_utc
from skilltide.operators.summary import row_counts
from skilltide.session import run_concurrently
from skilltide.sources.schemas import JOBS, STORED_TABLES, USAGE_LOGS, Table
from skilltide.sources.storage import table_bytes
from skilltide.sources.store import Store, Update
from skilltide.workspace import materialize

log = logging.getLogger(__name__)

JOB_RETENTION_DAYS = 90
LOG_RETENTION_DAYS = 365


def purge_jobs(store: Store, today: date, keep_days: int = JOB_RETENTION_DAYS) -> int:
    """Delete postings first seen more than ``keep_days`` days ago and return the number deleted."""
    with store.update() as update:
        return stage_purge(update, JOBS, today, keep_days)


def purge_logs(store: Store, now: datetime, keep_days: int = LOG_RETENTION_DAYS) -> int:
    """Delete log rows older than ``keep_days`` 24-hour periods and return the number deleted."""
    with store.update() as update:
        return stage_purge(update, USAGE_LOGS, as_utc(now), keep_days)


def apply_retention(
    store: Store,
    now: datetime,
    keep_jobs_days: int = JOB_RETENTION_DAYS,
    keep_logs_days: int = LOG_RETENTION_DAYS,
) -> DataFrame:
    """Purge postings and log rows, and report each table's row count and size before and after."""
    now = as_utc(now)
    purge_args = {JOBS: (now.date(), keep_jobs_days), USAGE_LOGS: (now, keep_logs_days)}
    with store.update() as update:
        stats_before = _get_table_stats(store, STORED_TABLES)
        run_concurrently(
            store.spark,
            lambda table: stage_purge(update, table, *purge_args[table]),
            purge_args,
        )
    unchanged_stats = stats_before.filter(
        ~F.col("table_name").isin([table.name for table in purge_args])
    )
    stats_after = _get_table_stats(store, list(purge_args)).union(unchanged_stats)
    stats_before = stats_before.toDF("table_name", "rows_before", "bytes_before")
    return stats_before.join(
        stats_after.toDF("table_name", "rows_after", "bytes_after"), "table_name"
    ).select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
        "bytes_before",
        "bytes_after",
    )


def stage_purge(
    update: Update, table: Table, now: date | datetime, keep_days: int
) -> int:
    """Stage a purge in ``update``. Rows exactly at the cutoff or with a null date are retained."""
    if keep_days < 0:
        raise ValueError(f"cannot keep {keep_days} days of {table.name}")
    deleted_count = update.delete_before(table, now - timedelta(days=keep_days))
    log.info(
        "deleting %d rows of %s older than %d days",
        deleted_count,
        table.name,
        keep_days,
    )
    return deleted_count


def _get_table_stats(store: Store, tables: Sequence[Table]) -> DataFrame:
    counts = row_counts({table.name: store.read(table) for table in tables})
    sizes = table_bytes(store, tables)
    return materialize(counts.toDF("table_name", "rows").join(sizes, "table_name"))
