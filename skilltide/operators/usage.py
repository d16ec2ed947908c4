"""Usage log reports. The log has no row IDs, so identical rows are separate calls.

The log may be heavily skewed toward one key, so no window partition holds all of a key's raw calls.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import (
    to_microseconds,
    time_bucket_index,
    utc_date,
    utc_month,
)
from skilltide.operators import quantiles
from skilltide.workspace import materialize

FIRST_ERROR_STATUS = 400

# Time slice length, in sliding windows. About one call in this many is copied to the next slice.
_WINDOWS_PER_SLICE = 10


def filter_attributed_calls(logs: DataFrame) -> DataFrame:
    """Return the calls that have both a key ID and a timestamp."""
    return logs.filter(F.col("key_id").isNotNull() & F.col("timestamp").isNotNull())


def daily_report(logs: DataFrame) -> DataFrame:
    """Compute traffic, callers, errors and exact latency statistics per UTC day and endpoint."""
    group_columns = ["day", "endpoint"]
    dated_logs = logs.filter(F.col("timestamp").isNotNull()).withColumn(
        "day", utc_date("timestamp")
    )
    traffic = dated_logs.groupBy(*group_columns).agg(
        F.count("*").alias("calls"),
        F.count_distinct("key_id").alias("callers"),
        F.count_if(F.col("status_code") >= FIRST_ERROR_STATUS).alias("errors"),
    )
    total_ms = F.sum(F.col("value").cast("double") * F.col("weight"))
    latency = (
        quantiles.cumulative_histogram(dated_logs, group_columns, "response_ms")
        .groupBy(*group_columns)
        .agg(
            (total_ms / F.sum("weight")).alias("mean_ms"),
            quantiles.nearest_rank(95).alias("p95_ms"),
            F.max("value").alias("max_ms"),
        )
    )
    return traffic.join(latency, group_columns, "left")


def sessionize(
    logs: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each key's calls into sessions at inactivity gaps longer than ``max_gap``.

    Calls in the same time slot of length ``max_gap`` always share a session. They are therefore
    pre-aggregated, so each key's window processes one row per slot regardless of endpoint count.
    """
    endpoint_spans = materialize(
        filter_attributed_calls(logs)
        .groupBy(
            "key_id", time_bucket_index("timestamp", max_gap).alias("slot"), "endpoint"
        )
        .agg(
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
            F.count("*").alias("calls"),
        )
    )
    key_window = Window.partitionBy("key_id").orderBy("slot")
    gap_micros = F.unix_micros("start") - F.unix_micros(F.lag("end").over(key_window))
    slot_sessions = (
        endpoint_spans.groupBy("key_id", "slot")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("follows_pause", gap_micros > to_microseconds(max_gap))
        .select(
            "key_id",
            "slot",
            F.count_if("follows_pause").over(key_window).alias("session"),
        )
    )
    return (
        endpoint_spans.join(slot_sessions, ["key_id", "slot"])
        .groupBy("key_id", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("calls").alias("calls"),
            F.count_distinct("endpoint").alias("endpoints"),
        )
        .drop("session")
    )


def peak_rates(logs: DataFrame, window: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Return each key's peak call count in any sliding ``window``, and when it first occurred.

    A key's calls are partitioned into time slices that are processed independently, with the last
    window of each slice copied to the next. The load is the difference of two running sums, which
    takes linear time during a burst; a sliding frame would re-sum the whole window for every call.
    """
    window_micros = to_microseconds(window)
    slice_length = window * _WINDOWS_PER_SLICE
    call_counts = (
        filter_attributed_calls(logs)
        .groupBy("key_id", "timestamp")
        .agg(F.count("*").alias("calls"))
    )
    first_slice = time_bucket_index("timestamp", slice_length)
    last_slice = time_bucket_index(
        F.timestamp_micros(F.col("at") + window_micros), slice_length
    )
    sliced_counts = call_counts.withColumn("at", F.unix_micros("timestamp")).select(
        "*", F.posexplode(F.sequence(first_slice, last_slice)).alias("lent", "slice")
    )
    slice_window = Window.partitionBy("key_id", "slice").orderBy("at")
    running_total, total_before_window = (
        F.sum("calls").over(slice_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, -window_micros)
    )
    loads = (
        sliced_counts.withColumn(
            "load", running_total - F.zeroifnull(total_before_window)
        )
        .filter(F.col("lent") == 0)
        .groupBy("key_id", "load")
        .agg(F.sum("calls").alias("calls"), F.min("timestamp").alias("first_at"))
    )
    return loads.groupBy("key_id").agg(
        F.sum("calls").alias("calls"),
        F.max("load").alias("peak_calls"),
        F.max_by("first_at", "load").alias("peak_at"),
    )


def cohort_retention(keys: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the share of each cohort's keys active in its sign-up month and each later month."""
    key_cohorts = keys.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("key_id"), utc_month("created_at").alias("cohort")
    )
    cohort_sizes = key_cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_keys"))
    active_months = filter_attributed_calls(logs).select(
        "key_id", utc_month("timestamp").alias("month")
    )
    year_diff, month_diff = (
        part("month") - part("cohort") for part in (F.year, F.month)
    )
    active_counts = (
        active_months.distinct()
        .join(key_cohorts, "key_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", (12 * year_diff + month_diff).alias("month_no"))
        .agg(F.count("*").alias("active_keys"))
    )
    retention = F.col("active_keys") / F.col("cohort_keys")
    return active_counts.join(cohort_sizes, "cohort").select(
        "cohort", "month_no", "cohort_keys", "active_keys", retention.alias("retention")
    )


def with_log_totals(keys: DataFrame, logs: DataFrame) -> DataFrame:
    """Add each key's log row count (``log_rows``) and latest log timestamp (``last_logged``)."""
    log_totals = logs.groupBy(F.col("key_id").alias("id")).agg(
        F.count("*").alias("log_rows"), F.max("timestamp").alias("last_logged")
    )
    return keys.join(log_totals, "id", "left").withColumn(
        "log_rows", F.zeroifnull("log_rows")
    )


def reconcile_usage_counters(keys: DataFrame, logs: DataFrame) -> DataFrame:
    """Compare each key's request counter with its log row count.

    Failed and purged calls make the counter exceed the log row count.
    """
    unlogged = F.col("request_count") - F.col("log_rows")
    status = (
        F.when(unlogged == 0, "equal")
        .when(unlogged > 0, "counter_ahead")
        .when(unlogged < 0, "log_ahead")
        .otherwise("unknown")
    )
    return with_log_totals(keys, logs).select(
        "id",
        "request_count",
        "log_rows",
        "last_logged",
        unlogged.alias("unlogged"),
        status.alias("verdict"),
    )
