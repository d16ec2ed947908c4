"""Backfill the daily cycle of ingestion and retention cleanup for any number of snapshots.

A late-arriving page can change a posting's entire history: an earlier insert means an earlier
purge, after which another listing may reinsert it. Two narrow state tables therefore track where
each id was listed and its previously stored version, so that affected postings can be replayed.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators import feed, lifecycle
from skilltide.operators.joins import semi_join, anti_join
from skilltide.operators.tagging import Tagger
from skilltide.session import run_concurrently
from skilltide.sources.schemas import (
    BIGINT,
    DATE,
    JOBS,
    STRING,
    TIMESTAMP,
    USAGE_LOGS,
    Table,
    columns,
)
from skilltide.sources.store import Store, Update
from skilltide.workflows import ingest, retention, trickle
from skilltide.workspace import materialize

COMPLETED_CYCLES = Table("completed_cycles", columns(fetched_at=TIMESTAMP))
POSTING_SIGHTINGS = Table(
    "posting_sightings",
    columns(external_id=STRING, fetched_at=TIMESTAMP, page_id=BIGINT, feed_pos=BIGINT),
    dated_by="fetched_at",
    searched_by="external_id",
)
# Change log of the postings each run inserted or purged, with the date of their pre-run version.
POSTING_CHANGES = Table(
    "posting_changes",
    columns(external_id=STRING, changed_at=TIMESTAMP, stored_on=DATE, purges=BIGINT),
    searched_by="external_id",
)


class MissingPageError(LookupError):
    """Applying a late page requires a page missing from the input. No table was modified."""


def run_cycles(
    store: Store,
    pages: DataFrame,
    tagger: Tagger | None = None,
    source: str = feed.DEFAULT_SOURCE,
    keep_jobs_days: int = retention.JOB_RETENTION_DAYS,
    keep_logs_days: int = retention.LOG_RETENTION_DAYS,
) -> None:
    """Update the store as if ingestion and cleanup had run on schedule for each snapshot.

    Tables are written once, not once per snapshot. Processed pages are tracked by id, so reruns
    are idempotent, and a late page has the same effect as an on-time one regardless of the delay.
    This may require inserting a previously skipped listing from the last ``keep_jobs_days``;
    :class:`MissingPageError` is raised if ``pages`` no longer contains it.
    Daily counts are upserted only if a ``tagger`` is given.

    The first run joins against the stored ids directly. Later runs use the id index, which is
    worth building for a recurring job, and avoid shuffling the stored ids again.
    """
    with store.update() as update:
        last_cycle = store.partitions(COMPLETED_CYCLES) and _get_latest_fetch_time(
            store.read(COMPLETED_CYCLES)
        )
        if last_cycle:
            past_pages = pages.filter(F.col("fetched_at") <= last_cycle)
            _apply_late_pages(
                store, update, past_pages, last_cycle, tagger, source, keep_jobs_days
            )
            pages = pages.filter(F.col("fetched_at") > last_cycle)
    now = _get_latest_fetch_time(pages)
    if not now:
        return
    with store.update() as update:
        elements = ingest.parse_listing_metadata(pages, tagger, source)
        listings = elements.filter(feed.is_accepted())
        jobs = store.read(JOBS)
        ids = listings.select("external_id").distinct()
        existing = store.indexed_near(JOBS, ids) if last_cycle else jobs
        calendar = lifecycle.build_cycle_calendar(elements)
        outcomes = lifecycle.replay_posting_lifecycle(
            listings, existing, calendar, now.date(), keep_jobs_days
        )
        steps = (
            lambda: materialize(outcomes),
            lambda: retention.stage_purge(update, JOBS, now.date(), keep_jobs_days),
            lambda: retention.stage_purge(update, USAGE_LOGS, now, keep_logs_days),
            lambda: trickle.record_pages(store, update, elements),
        )
        inserted, *_ = run_concurrently(store.spark, lambda step: step(), steps)
        expired = jobs.filter(
            F.col("scraped_at") < now.date() - timedelta(days=keep_jobs_days)
        )
        purged_once = expired.select("external_id", "scraped_at", F.lit(1))
        changes = inserted.select("external_id", "stored_on", "purges").union(
            purged_once
        )

        _write_posting_versions(update, pages, inserted, source)
        update.append(POSTING_CHANGES, changes.withColumn("changed_at", F.lit(now)))
        update.append(POSTING_SIGHTINGS, listings)
        update.append(COMPLETED_CYCLES, calendar)


def get_postings_with_purge_counts(store: Store) -> DataFrame:
    """Return the stored postings with the number of times the cycles have purged each id."""
    purge_counts = (
        store.read(POSTING_CHANGES)
        .groupBy("external_id")
        .agg(F.sum("purges").alias("purges"))
    )
    postings = store.read(JOBS).join(purge_counts, "external_id", "left")
    return postings.withColumn("times_purged", F.zeroifnull("purges")).drop("purges")


def _apply_late_pages(
    store: Store,
    update: Update,
    pages: DataFrame,
    last_cycle: datetime,
    tagger: Tagger | None,
    source: str,
    keep_days: int,
) -> None:
    """Apply unprocessed ``pages`` from snapshots up to and including ``last_cycle``.

    Potentially affected postings are replayed with and without the late pages, and only the
    difference is written.
    """
    page_ids = pages.select(*trickle.COUNTED_PAGES.columns).distinct()
    late_page_ids = materialize(store.not_in(trickle.COUNTED_PAGES, page_ids))
    if late_page_ids.isEmpty():
        return
    elements = ingest.parse_listing_metadata(
        semi_join(pages, late_page_ids), tagger, source
    )
    late_sightings = elements.filter(feed.is_accepted()).select(
        *POSTING_SIGHTINGS.columns
    )
    completed_cycles = store.read(COMPLETED_CYCLES)
    missed_cycles = late_page_ids.select("fetched_at").subtract(completed_cycles)
    calendar = materialize(
        lifecycle.build_cycle_calendar(completed_cycles.union(missed_cycles))
    )

    ids = late_sightings.unionByName(
        _get_next_sightings(store, calendar, missed_cycles)
    ).select("external_id")
    ids = materialize(ids.distinct())
    existing = ids.join(store.indexed_near(JOBS, ids), "external_id")
    existing = materialize(existing.select("external_id", "scraped_at"))
    initial_versions = materialize(_get_initial_versions(store, ids, existing))
    sightings = store.find(POSTING_SIGHTINGS, ids)

    def replay(listings: DataFrame, cycles: DataFrame) -> DataFrame:
        return lifecycle.replay_posting_lifecycle(
            listings, initial_versions, cycles, last_cycle.date(), keep_days
        )

    baseline = replay(sightings, lifecycle.build_cycle_calendar(completed_cycles))
    changes = materialize(
        lifecycle.diff_outcomes(
            baseline, replay(sightings.unionByName(late_sightings), calendar)
        )
    )
    replaced = changes.filter(F.col("is_replaced"))
    if affected_partitions := store.partitions_of(
        JOBS, existing.join(replaced, "external_id", "left_semi")
    ):
        unchanged = anti_join(
            store.read(JOBS, affected_partitions), replaced.select("external_id")
        )
        update.replace(JOBS, unchanged, affected_partitions)
    _require_pages(pages, lifecycle.get_retained_positions(replaced))
    _write_posting_versions(update, pages, replaced, source)
    trickle.record_pages(store, update, elements)
    update.append(POSTING_CHANGES, changes.withColumn("changed_at", F.lit(last_cycle)))
    update.append(POSTING_SIGHTINGS, late_sightings)
    update.append(COMPLETED_CYCLES, missed_cycles)


def _get_next_sightings(
    store: Store, calendar: DataFrame, missed_cycles: DataFrame
) -> DataFrame:
    """Return sightings right after ``missed_cycles``, whose purges may allow their reinsertion."""
    next_cycles = calendar.join(missed_cycles.toDF("previous"), "previous").select(
        "fetched_at"
    )
    next_cycles = materialize(next_cycles)
    candidates = store.read(
        POSTING_SIGHTINGS, store.partitions_of(POSTING_SIGHTINGS, next_cycles)
    )
    return semi_join(candidates, next_cycles)


def _get_initial_versions(
    store: Store, ids: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return each id's version before any cycle ran, using ``existing`` if it never changed."""
    changes_by_id = store.find(POSTING_CHANGES, ids).groupBy("external_id")
    first_versions = changes_by_id.agg(
        F.min_by("stored_on", "changed_at").alias("scraped_at")
    )
    return existing.join(first_versions, "external_id", "left_anti").unionByName(
        first_versions.dropna()
    )


def _require_pages(pages: DataFrame, positions: DataFrame) -> None:
    if missing := positions.join(
        pages.select("page_id"), "page_id", "left_anti"
    ).first():
        raise MissingPageError(
            f"after a late page, {missing.external_id} is to be stored as listed on page"
            f" {missing.page_id}; run again with the pages of the whole retention period"
        )


def _write_posting_versions(
    update: Update, pages: DataFrame, outcomes: DataFrame, source: str
) -> None:
    retained_positions = lifecycle.get_retained_positions(outcomes)
    update.append(
        JOBS, feed.get_postings_at_positions(pages, retained_positions, source)
    )
    update.append(trickle.POSTING_ORIGINS, retained_positions)


def _get_latest_fetch_time(df: DataFrame) -> datetime | None:
    latest = df.agg(F.max("fetched_at")).collect()[0][0]
    return latest and latest.astimezone(timezone.utc)
