"""API key, metering and usage queries."""

from pyspark.sql import DataFrame, SparkSession

from skilltide.operators import access, serving, sketches, usage
from skilltide.plans.inputs import create_working_copy
from skilltide.sources.readers import read_table
from skilltide.sources.schemas import (
    API_KEYS,
    REGISTRATIONS,
    REQUESTS,
    SKILLS,
    USAGE_LOGS,
)
from skilltide.workflows import keys, metering, publishing
from skilltide.workspace import new_scratch_path


def key_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hash of the key presented with each request."""
    hashed = access.with_key_hash(read_table(spark, folder, REQUESTS))
    return hashed.select("request_id", "key_hash").distinct()


def authenticate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each request's key to an active stored key, or mark the request unauthorized."""
    resolved = access.authenticate(*_read_requests_and_keys(spark, folder))
    return resolved.select("request_id", "key_hash", "authorized", "key_id").distinct()


def key_usage_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys with counters and last-used timestamps updated from pending requests."""
    requests, stored_keys = _read_requests_and_keys(spark, folder)
    calls = access.authenticated_calls(requests, stored_keys)
    distinct_calls = calls.select("request_id", "key_id", "timestamp").distinct()
    return access.add_usage(stored_keys, distinct_calls)


def usage_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append successful authenticated requests to the usage log and return the updated log."""
    store = create_working_copy(spark, folder, USAGE_LOGS)
    calls = access.authenticated_calls(*_read_requests_and_keys(spark, folder))
    with store.update() as update:
        update.append(USAGE_LOGS, access.filter_successful(calls).distinct())
    return store.read(USAGE_LOGS)


def metering_run(spark: SparkSession, folder: str) -> DataFrame:
    """Meter pending requests and return each key's counter, last-used time and log row count."""
    store = create_working_copy(spark, folder, API_KEYS, USAGE_LOGS)
    metering.meter(store, read_table(spark, folder, REQUESTS))
    totals = usage.with_log_totals(store.read(API_KEYS), store.read(USAGE_LOGS))
    return totals.select("id", "request_count", "last_used", "log_rows")


def keys_register(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending registrations and return the updated keys table."""
    store = create_working_copy(spark, folder, API_KEYS)
    keys.register_keys(store, read_table(spark, folder, REGISTRATIONS))
    return store.read(API_KEYS)


def key_delete_set_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delete inactive keys and return the usage log with references to them set to null."""
    store = create_working_copy(spark, folder, API_KEYS, USAGE_LOGS)
    keys.delete_inactive_keys(store)
    return store.read(USAGE_LOGS)


def trending_requests_serve(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build responses to all trending-skills requests and write them to ``output`` as JSON."""
    counts = read_table(spark, folder, SKILLS)
    responses = serving.build_trending_responses(
        *_read_requests_and_keys(spark, folder), counts
    )
    return publishing.write_records(
        responses, output or new_scratch_path(spark, "responses")
    )


def key_guessing_bursts(
    spark: SparkSession, folder: str, keys_per_minute: int = 5
) -> DataFrame:
    """Detect periods in which an unusually high number of distinct unknown keys were tried."""
    return access.detect_brute_force_bursts(
        *_read_requests_and_keys(spark, folder), keys_per_minute
    )


def usage_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily traffic, callers, errors and latency per endpoint."""
    return usage.daily_report(read_table(spark, folder, USAGE_LOGS))


def usage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Split each key's calls into sessions at inactivity gaps longer than 30 minutes."""
    return usage.sessionize(read_table(spark, folder, USAGE_LOGS))


def key_peak_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each key's peak call count in a one-minute sliding window, for setting rate limits."""
    return usage.peak_rates(read_table(spark, folder, USAGE_LOGS))


def key_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly key retention by sign-up cohort."""
    logs = read_table(spark, folder, USAGE_LOGS)
    return usage.cohort_retention(read_table(spark, folder, API_KEYS), logs)


def usage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each key's stored counter with its row count in the usage log."""
    logs = read_table(spark, folder, USAGE_LOGS)
    return usage.reconcile_usage_counters(read_table(spark, folder, API_KEYS), logs)


def approx_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active keys for each day in the log."""
    return sketches.active_keys(read_table(spark, folder, USAGE_LOGS))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency per endpoint and month."""
    return sketches.latency_percentiles(read_table(spark, folder, USAGE_LOGS))


def approx_heavy_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys, valid or not, that account for a large share of raw traffic."""
    return sketches.heavy_callers(*_read_requests_and_keys(spark, folder))


def _read_requests_and_keys(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, REQUESTS), read_table(spark, folder, API_KEYS)
