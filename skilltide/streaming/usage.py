"""Streaming usage metering for API requests.

Keys are hashed before any shuffle, so raw keys never reach state, checkpoints or tables. Each
micro-batch is deduplicated first and then looks up only its own key hashes. A request is
authenticated once, against the keys as of its batch. Its id is committed in the same update as its
outcome, so nothing is double-counted even if the stream's checkpoint is lost.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skilltide.operators import access
from skilltide.sources.schemas import (
    BIGINT,
    STRING,
    TIMESTAMP,
    USAGE_LOGS,
    Grain,
    Table,
    columns,
)
from skilltide.sources.store import Store, Update
from skilltide.streaming.keys import Keys, get_matching_keys
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows.ledgers import register_new_requests, define_ledger
from skilltide.workflows.metering import meter
from skilltide.workspace import materialize

COUNTED_REQUESTS = define_ledger("counted_request_ids")
MONITORED_REQUESTS = define_ledger("monitored_request_ids")
LOGGED_REQUESTS = define_ledger("logged_request_ids")

KEY_USAGE = Table(
    "key_usage",
    columns(key_id=BIGINT, request_count=BIGINT, last_used=TIMESTAMP),
    key=("key_id",),
    ranged_by="key_id",
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    columns(
        hour_start=TIMESTAMP,
        endpoint=STRING,
        requests=BIGINT,
        refused=BIGINT,
        succeeded=BIGINT,
        failed=BIGINT,
    ),
    key=("hour_start", "endpoint"),
    dated_by="hour_start",
    grain=Grain.MONTH,
)
REQUEST_LOG = Table(
    "request_log",
    StructType([*columns(request_id=BIGINT), *USAGE_LOGS.schema]),
    key=("request_id",),
    dated_by="timestamp",
)


def start_metering(
    requests: DataFrame, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Record request usage in the key table and usage log, which reports and cleanup read.

    Keys are reloaded for each micro-batch, so revocations and registrations apply from the next one.
    """
    return options.start(requests, lambda batch: meter(store, batch))


def start_key_usage(
    requests: DataFrame, keys: Keys, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Maintain :data:`KEY_USAGE`: each key's last use and request count since the stream began."""

    def merge_usage(update: Update, auth_results: DataFrame) -> None:
        batch_usage_df = materialize(
            access.key_usage(access.to_usage_logs(auth_results))
        )
        affected_partitions = store.partitions_of(KEY_USAGE, batch_usage_df)
        usage_by_key = (
            store.read(KEY_USAGE, affected_partitions)
            .union(batch_usage_df)
            .groupBy("key_id")
        )
        totals_df = usage_by_key.agg(F.sum("request_count"), F.max("last_used")).toDF(
            *KEY_USAGE.columns
        )
        update.replace(KEY_USAGE, totals_df, affected_partitions, regroup=True)

    return _start(requests, keys, store, options, COUNTED_REQUESTS, merge_usage)


def start_hourly_traffic(
    requests: DataFrame, keys: Keys, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Maintain :data:`HOURLY_TRAFFIC`. Late requests update the hour of their event time."""
    is_authorized = F.col("authorized")
    is_success = F.col("status_code").eqNullSafe(access.SUCCESS_STATUS)
    metric_conditions = {
        "requests": F.lit(True),
        "refused": ~is_authorized,
        "succeeded": is_authorized & is_success,
        "failed": is_authorized & ~is_success,
    }

    def sum_counts(counts: DataFrame) -> DataFrame:
        grouped = counts.groupBy(*HOURLY_TRAFFIC.key)
        return grouped.agg(*(F.sum(name).alias(name) for name in metric_conditions))

    def merge_traffic(update: Update, auth_results: DataFrame) -> None:
        counts_df = auth_results.select(
            F.window("ts", "1 hour")["start"].alias("hour_start"),
            "endpoint",
            *(
                condition.cast("bigint").alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        batch_totals_df = materialize(sum_counts(counts_df))
        affected_partitions = store.partitions_of(HOURLY_TRAFFIC, batch_totals_df)
        totals_df = sum_counts(
            store.read(HOURLY_TRAFFIC, affected_partitions).union(batch_totals_df)
        )
        update.replace(HOURLY_TRAFFIC, totals_df, affected_partitions)

    return _start(requests, keys, store, options, MONITORED_REQUESTS, merge_traffic)


def start_request_log(
    requests: DataFrame, keys: Keys, store: Store, options: StreamOptions
) -> StreamingQuery:
    """Append each successful authenticated request to :data:`REQUEST_LOG`, exactly once."""

    def append_logs(update: Update, auth_results: DataFrame) -> None:
        update.append(
            REQUEST_LOG, access.filter_successful(access.to_usage_logs(auth_results))
        )

    return _start(requests, keys, store, options, LOGGED_REQUESTS, append_logs)


def _start(
    requests: DataFrame,
    keys: Keys,
    store: Store,
    options: StreamOptions,
    ledger: Table,
    write_results: Callable[[Update, DataFrame], None],
) -> StreamingQuery:
    def process_batch(batch: DataFrame) -> None:
        with store.update() as update:
            new_requests_df = register_new_requests(store, update, ledger, batch)
            write_results(
                update,
                access.authenticate_hashed(
                    new_requests_df,
                    get_matching_keys(keys, new_requests_df),
                    per_batch=True,
                ),
            )

    return options.start(requests, process_batch)
