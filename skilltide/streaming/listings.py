"""Streaming views of the feed: a leaderboard per snapshot and the status of each posting."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators import feed, rankings
from skilltide.sources.readers import repartition_if_small
from skilltide.sources.store import Store
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows.feed_views import update_leaderboard, update_listing_status


def start_leaderboard(
    pages: DataFrame,
    store: Store,
    vocabulary: Vocabulary,
    options: StreamOptions,
    limit: int = rankings.TRENDING_LIMIT,
) -> StreamingQuery:
    """Maintain a leaderboard of the top ``limit`` skills by listing count for each snapshot."""
    return options.start(
        pages,
        lambda batch: update_leaderboard(
            store, repartition_if_small(batch), vocabulary, limit
        ),
    )


def start_listing_status(
    pages: DataFrame,
    store: Store,
    options: StreamOptions,
    source: str = feed.DEFAULT_SOURCE,
) -> StreamingQuery:
    """Maintain each posting's status. A posting is open if it was seen on the latest day."""
    return options.start(
        pages,
        lambda batch: update_listing_status(store, repartition_if_small(batch), source),
    )
