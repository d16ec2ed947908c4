"""Replay multiple daily ingest and purge cycles for each posting in a single pass.

Each cycle inserts a snapshot's new postings, then purges those first seen before the retention
window. A posting purged while still listed is reinserted by the next snapshot that contains it.
Postings are independent, so each can be replayed across all snapshots separately.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.operators import feed

_POSITION_TYPE = "struct<fetched_at: timestamp, page_id: bigint, feed_pos: bigint>"


def build_cycle_calendar(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot, with its ``fetched_at`` and that of the ``previous`` snapshot."""
    snapshots = pages.select("fetched_at").distinct()
    return snapshots.withColumn(
        "previous", F.lag("fetched_at").over(Window.orderBy("fetched_at"))
    )


def replay_posting_lifecycle(
    listings: DataFrame,
    jobs: DataFrame,
    calendar: DataFrame,
    end_date: date,
    retention_days: int,
) -> DataFrame:
    """Return the outcome for each listed posting that the cycles insert into ``jobs``.

    ``place`` is the feed position of the version retained after the last cycle, if any. ``purges``
    counts the inserted versions that were purged. ``stored_on`` is the existing row's ``scraped_at``.
    """
    observation = F.struct(
        F.struct(*feed.FEED_ORDER).alias("place"),
        utc_date("fetched_at").alias("day"),
        utc_date("previous").alias("last_purge"),
    )
    initial_state = _state_struct(F.col("scraped_at"), F.lit(None), F.lit(0))

    def update_state(state: Column, observed: Column) -> Column:
        is_purged = state["scraped_at"] < F.date_sub(
            observed["last_purge"], retention_days
        )
        new_state = _state_struct(
            observed["day"], observed["place"], F.zeroifnull(state["inserts"]) + 1
        )
        return F.when(state.isNull() | is_purged, new_state).otherwise(state)

    is_retained = F.col("outcome.scraped_at") >= end_date - timedelta(
        days=retention_days
    )
    # The broadcast calendar and each posting's collected list hold at most one entry per snapshot.
    return (
        feed.get_first_positions(listings, "fetched_at")
        .join(F.broadcast(calendar), "fetched_at")
        .groupBy("external_id")
        .agg(F.sort_array(F.collect_list(observation)).alias("sightings"))
        .join(
            jobs.select("external_id", initial_state.alias("stored")),
            "external_id",
            "left",
        )
        .withColumn("outcome", F.aggregate("sightings", F.col("stored"), update_state))
        .filter(F.col("outcome.inserts") > 0)
        .select(
            "external_id",
            F.col("stored.scraped_at").alias("stored_on"),
            F.when(is_retained, F.col("outcome.place")).alias("place"),
            (F.col("outcome.inserts") - is_retained.cast("int")).alias("purges"),
        )
    )


def diff_outcomes(current: DataFrame, target: DataFrame) -> DataFrame:
    """Return the changes between two :func:`replay_posting_lifecycle` results for the same ``jobs``.

    ``purges`` is a delta and may be negative. Where ``is_replaced`` is true, the stored version is
    replaced by the listing at ``place``, or deleted if ``place`` is null.
    """
    old_aliases = {name: f"old_{name}" for name in ("stored_on", "place", "purges")}
    joined = target.join(current.withColumnsRenamed(old_aliases), "external_id", "full")
    return joined.select(
        "external_id",
        F.coalesce("stored_on", "old_stored_on").alias("stored_on"),
        "place",
        (F.zeroifnull("purges") - F.zeroifnull("old_purges")).alias("purges"),
        (~F.col("place").eqNullSafe(F.col("old_place"))).alias("is_replaced"),
    ).filter(F.col("is_replaced") | (F.col("purges") != 0))


def get_retained_positions(outcomes: DataFrame) -> DataFrame:
    """Return the IDs and feed positions of the retained versions."""
    return outcomes.filter(F.isnotnull("place")).select("external_id", "place.*")


def _state_struct(scraped_at: Column, position: Column, insert_count: Column) -> Column:
    return F.struct(
        scraped_at.alias("scraped_at"),
        position.cast(_POSITION_TYPE).alias("place"),
        insert_count.alias("inserts"),
    )
