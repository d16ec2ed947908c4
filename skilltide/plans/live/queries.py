"""Each query starts a streaming job, processes the available input, and reads the output table."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import as_utc
from skilltide.operators.usage import with_log_totals
from skilltide.plans.inputs import create_empty_store, load_tagger, create_working_copy
from skilltide.sources.dictionaries import load_vocabulary
from skilltide.sources.files import Location
from skilltide.sources.readers import read_table, stream_input, table_path
from skilltide.sources.schemas import (
    API_KEYS,
    FEED_PAGES,
    JOBS,
    REGISTRATIONS,
    REQUESTS,
    SKILLS,
    USAGE_LOGS,
    Table,
)
from skilltide.sources.store import Store
from skilltide.streaming import activation, ingest, listings, reports, usage
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows.feed_views import LEADERBOARD, LISTING_STATUS
from skilltide.workflows.ingest import get_daily_summary
from skilltide.workflows.keys import expire_keys, register_keys

ROTATED_AT = datetime(2024, 1, 24, tzinfo=timezone.utc)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed as a stream and return a daily summary of the resulting tables."""
    store = create_working_copy(spark, folder, JOBS, SKILLS)
    pages = _read_stream(spark, folder, FEED_PAGES)
    tagger = load_tagger(spark, folder)
    ingest.start_ingest(pages, store, tagger, _stream_options(store)).awaitTermination()
    return get_daily_summary(store)


def stream_trending_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Run the leaderboard stream and return the top skills for each snapshot."""
    store = create_empty_store(spark)
    pages = _read_stream(spark, folder, FEED_PAGES)
    vocabulary = load_vocabulary(spark, folder)
    listings.start_leaderboard(
        pages, store, vocabulary, _stream_options(store)
    ).awaitTermination()
    return store.read(LEADERBOARD)


def stream_listing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's first and last seen times, latest title and open status."""
    store = create_empty_store(spark)
    pages = _read_stream(spark, folder, FEED_PAGES)
    listings.start_listing_status(
        pages, store, _stream_options(store)
    ).awaitTermination()
    return store.read(LISTING_STATUS).drop("last_page_id")


def stream_key_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Run the usage stream and return each API key's request count and last-used time."""
    store = create_empty_store(spark)
    requests = _read_stream(spark, folder, REQUESTS)
    api_keys = read_table(spark, folder, API_KEYS)
    usage.start_key_usage(
        requests, api_keys, store, _stream_options(store)
    ).awaitTermination()
    return store.read(usage.KEY_USAGE)


def stream_request_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed requests, rejections and failures per hour and endpoint."""
    store = create_empty_store(spark)
    requests = _read_stream(spark, folder, REQUESTS)
    api_keys = read_table(spark, folder, API_KEYS)
    usage.start_hourly_traffic(
        requests, api_keys, store, _stream_options(store)
    ).awaitTermination()
    return store.read(usage.HOURLY_TRAFFIC)


def stream_usage_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log rows produced by the request stream, each written exactly once."""
    store = create_empty_store(spark)
    requests = _read_stream(spark, folder, REQUESTS)
    api_keys = read_table(spark, folder, API_KEYS)
    usage.start_request_log(
        requests, api_keys, store, _stream_options(store)
    ).awaitTermination()
    return store.read(usage.REQUEST_LOG)


def stream_metering(spark: SparkSession, folder: str) -> DataFrame:
    """Update the API keys and usage log from the request stream and return totals per key."""
    store = create_working_copy(spark, folder, API_KEYS, USAGE_LOGS)
    requests = _read_stream(spark, folder, REQUESTS)
    usage.start_metering(requests, store, _stream_options(store)).awaitTermination()
    totals = with_log_totals(store.read(API_KEYS), store.read(USAGE_LOGS))
    return totals.select("id", "request_count", "last_used", "log_rows")


def stream_key_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Report which newly registered API keys are used and their time to first success."""
    store = create_empty_store(spark)
    api_keys = read_table(spark, folder, API_KEYS)
    streams = _read_stream(spark, folder, REGISTRATIONS), _read_stream(
        spark, folder, REQUESTS
    )
    activation.start_key_activation(
        *streams, api_keys, store, _stream_options(store)
    ).awaitTermination()
    return store.read(activation.KEY_ACTIVATION).drop("key_hash")


def stream_key_changes(
    spark: SparkSession,
    folder: str,
    rotated_at: datetime = ROTATED_AT,
    max_age_days: int = 365,
) -> DataFrame:
    """Simulate key rotation while the report streams run: expire old keys, register new ones."""
    key_store = create_working_copy(spark, folder, API_KEYS)
    store = create_empty_store(spark)
    landing = Location(spark, f"{store.root}/landing")
    is_before_rotation = (F.col("ts") < as_utc(rotated_at)).eqNullSafe(True)
    recorded_requests = read_table(spark, folder, REQUESTS).withColumn(
        "early", is_before_rotation
    )
    recorded_requests.write.parquet((landing / "_recorded").uri, partitionBy="early")

    def publish_partition(early: str) -> None:
        if (partition := landing / f"_recorded/early={early}").exists():
            partition.move_to(landing / f"delivery-{early}")

    publish_partition(early="true")
    requests = stream_input(spark, f"{landing.uri}/delivery-*", REQUESTS)
    registrations = _read_stream(spark, folder, REGISTRATIONS)
    options = StreamOptions(f"{store.root}/_checkpoint", interval="200 milliseconds")
    with reports.running_reports(
        registrations, requests, key_store, store, options
    ) as queries:
        for query in queries:
            query.processAllAvailable()
        expire_keys(key_store, created_before=rotated_at - timedelta(days=max_age_days))
        register_keys(key_store, read_table(spark, folder, REGISTRATIONS))
        publish_partition(early="false")
        for query in queries:
            query.processAllAvailable()
    return reports.get_report_metrics(store)


def _read_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return stream_input(spark, table_path(folder, table), table)


def _stream_options(store: Store) -> StreamOptions:
    return StreamOptions(checkpoint=f"{store.root}/_checkpoint")
