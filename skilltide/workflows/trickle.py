"""Ingest feed pages incrementally and in any order, with the same result as a single batch.

A snapshot may span many batches, so three narrow tables hold state across batches. They are
committed in the same update as the postings and counts. This makes ingestion idempotent under
batch replays, duplicate page deliveries and even the loss of a streaming checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators import feed, rankings, tagging
from skilltide.operators.tagging import Tagger
from skilltide.sources.lookups import LookupKeys
from skilltide.sources.schemas import (
    BIGINT,
    JOBS,
    SKILLS,
    STRING,
    TIMESTAMP,
    Grain,
    Table,
    columns,
)
from skilltide.sources.store import Store, Update
from skilltide.workflows.ingest import FEED_REJECTS, parse_listing_metadata
from skilltide.workspace import materialize

COUNTED_PAGES = Table(
    "counted_pages",
    columns(page_id=BIGINT, fetched_at=TIMESTAMP),
    key=("page_id",),
    dated_by="fetched_at",
)
SNAPSHOT_COUNTS = Table(
    "snapshot_counts",
    columns(fetched_at=TIMESTAMP, skill=STRING, role=STRING, count=BIGINT),
    dated_by="fetched_at",
    grain=Grain.MONTH,
)
# Tracks each posting's source listing, so that an earlier listing arriving late can replace it.
POSTING_ORIGINS = Table(
    "posting_origins",
    columns(external_id=STRING, fetched_at=TIMESTAMP, page_id=BIGINT, feed_pos=BIGINT),
    dated_by="fetched_at",
    searched_by="external_id",
)


def ingest_pages_incrementally(
    store: Store, pages: DataFrame, tagger: Tagger, source: str = feed.DEFAULT_SOURCE
) -> None:
    """Ingest a batch of pages, which may contain partial or out-of-order snapshots."""
    with store.update() as update:
        elements = parse_listing_metadata(pages, tagger, source)
        upsert_postings(
            store, update, pages, elements.filter(feed.is_accepted()), source
        )
        record_pages(store, update, elements)


def upsert_postings(
    store: Store, update: Update, pages: DataFrame, listings: DataFrame, source: str
) -> None:
    """Insert new postings, and replace existing ones if ``listings`` has an earlier version."""
    candidates = materialize(feed.to_postings(feed.get_first_positions(listings)))
    earliest_date = candidates.agg(F.min("scraped_at")).collect()[0][0]
    if not earliest_date:
        return
    position = F.struct(*feed.FEED_ORDER)
    ids = candidates.select("external_id")
    origins = store.read_since(POSTING_ORIGINS, earliest_date)
    if store.partitions(POSTING_ORIGINS):
        origins = LookupKeys(ids).among(origins)
    origins = origins.groupBy(
        "external_id", POSTING_ORIGINS.row_date().alias("stored_on")
    )
    origins = origins.agg(F.min(position).alias("origin"))
    existing = store.indexed_near(JOBS, ids).withColumnRenamed(
        "scraped_at", "stored_on"
    )
    existing = existing.withColumn("is_stored", F.lit(True))
    upserts = materialize(
        candidates.join(existing, "external_id", "left")
        .join(origins, ["external_id", "stored_on"], "left")
        .filter(F.col("is_stored").isNull() | (position < F.col("origin")))
    )
    replaced = upserts.filter(F.col("is_stored")).withColumn(
        "scraped_at", F.col("stored_on")
    )
    if affected_partitions := store.partitions_of(JOBS, replaced):
        unchanged = store.read(JOBS, affected_partitions).join(
            replaced, "external_id", "left_anti"
        )
        update.replace(JOBS, unchanged, affected_partitions, regroup=True)
    update.append(JOBS, feed.get_postings_at_positions(pages, upserts, source))
    update.append(POSTING_ORIGINS, upserts)


def record_pages(store: Store, update: Update, elements: DataFrame) -> None:
    """Mark parsed pages as processed, quarantine invalid listings, and update counts if tagged."""
    if "skills" in elements.columns:
        _update_counts(store, update, elements.filter(feed.is_accepted()))
    update.append_missing(
        COUNTED_PAGES, elements.select(*COUNTED_PAGES.columns).distinct()
    )
    update.append_missing(FEED_REJECTS, feed.rejected(elements))


def _update_counts(store: Store, update: Update, tagged_listings: DataFrame) -> None:
    """Add unprocessed pages to the snapshot counts and recompute the affected daily counts."""
    new_sightings = store.not_in(COUNTED_PAGES, tagging.sightings(tagged_listings))
    new_counts = materialize(tagging.count_sightings(new_sightings))
    affected_partitions = store.partitions_of(SNAPSHOT_COUNTS, new_counts)
    partial_counts = store.read(SNAPSHOT_COUNTS, affected_partitions).unionByName(
        new_counts.drop("day")
    )
    snapshot_counts = rankings.totals(
        partial_counts, "fetched_at", "skill", "role", name="count"
    )
    update.replace(SNAPSHOT_COUNTS, snapshot_counts, affected_partitions)
    changed_counts = tagging.daily_counts(snapshot_counts).join(
        new_counts, list(SKILLS.key), "left_semi"
    )
    update.upsert(SKILLS, changed_counts)
