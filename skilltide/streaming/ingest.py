"""Ingest a stream of feed pages, handling late, duplicate and out-of-order arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skilltide.operators import feed
from skilltide.operators.tagging import Tagger
from skilltide.sources.readers import repartition_if_small
from skilltide.sources.store import Store
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows.trickle import ingest_pages_incrementally


def start_ingest(
    pages: DataFrame,
    store: Store,
    tagger: Tagger,
    options: StreamOptions,
    source: str = feed.DEFAULT_SOURCE,
) -> StreamingQuery:
    """Start a query that maintains the postings, daily counts and quarantine in ``store``."""
    return options.start(
        pages,
        lambda batch: ingest_pages_incrementally(
            store, repartition_if_small(batch), tagger, source
        ),
    )
