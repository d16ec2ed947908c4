"""Run the four streaming API request reports concurrently against a shared key table."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skilltide.functions.dates import time_bucket_index, utc_date
from skilltide.sources.store import Store
from skilltide.streaming import activation, usage
from skilltide.streaming.keys import Keys
from skilltide.streaming.runner import StreamOptions


@contextmanager
def running_reports(
    registrations: DataFrame,
    requests: DataFrame,
    keys: Keys,
    store: Store,
    options: StreamOptions,
) -> Iterator[list[StreamingQuery]]:
    """Start the usage, request log, hourly traffic and activation queries, and stop them on exit.

    Stores are single-writer, so each query gets its own under ``store``. If ``keys`` is a store, each
    micro-batch is authenticated against the keys at that time, and requests are never re-evaluated.
    """
    query_factories = {
        "usage": usage.start_key_usage,
        "log": usage.start_request_log,
        "traffic": usage.start_hourly_traffic,
        "activation": partial(activation.start_key_activation, registrations),
    }
    with ExitStack() as stack:
        queries = []
        for name, start_query in query_factories.items():
            query_options = StreamOptions(
                f"{options.checkpoint}/{name}", options.interval
            )
            queries.append(
                start_query(requests, keys, store.within(name), query_options)
            )
            stack.callback(queries[-1].stop)
        yield queries


def run_reports(
    registrations: DataFrame,
    requests: DataFrame,
    keys: Keys,
    store: Store,
    options: StreamOptions,
) -> None:
    """Run the :func:`running_reports` queries until all terminate or one fails."""
    with running_reports(registrations, requests, keys, store, options) as queries:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]


def get_report_metrics(store: Store) -> DataFrame:
    """Return each report's main metric as ``(report, label, value)``, by key id or UTC hour."""
    hour = F.pmod(time_bucket_index("hour_start", timedelta(hours=1)), 24)
    label = F.concat(
        utc_date("hour_start").cast("string"), F.format_string(" %02d", hour)
    )
    traffic_df = store.within("traffic").read(usage.HOURLY_TRAFFIC)
    metrics_by_report = {
        "usage": store.within("usage")
        .read(usage.KEY_USAGE)
        .select("key_id", "request_count"),
        "log": store.within("log").read(usage.REQUEST_LOG).groupBy("key_id").count(),
        "activation": store.within("activation").read(activation.KEY_ACTIVATION)[
            ["id", "calls"]
        ],
        "refused": traffic_df.groupBy(label).sum("refused"),
    }
    labeled_dfs = (
        df.toDF("label", "value").select(
            F.lit(name), F.col("label").cast("string"), "value"
        )
        for name, df in metrics_by_report.items()
    )
    return reduce(DataFrame.union, labeled_dfs).toDF("report", "label", "value")
