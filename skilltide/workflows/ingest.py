"""Scheduled batch ingestion of landed feed pages into the postings and daily counts tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators import feed, tagging
from skilltide.operators.tagging import Tagger
from skilltide.sources.schemas import (
    BIGINT,
    JOBS,
    SKILLS,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from skilltide.sources.store import Store, Update
from skilltide.workspace import materialize

FEED_REJECTS = Table(
    "feed_rejects",
    columns(
        page_id=BIGINT,
        feed_pos=BIGINT,
        fetched_at=TIMESTAMP,
        reason=STRING,
        item=STRING,
    ),
    key=("page_id", "feed_pos"),
    dated_by="fetched_at",
)


class RejectedListingError(ValueError):
    """An invalid listing was found during strict ingestion. No table was modified."""


def ingest(
    store: Store,
    pages: DataFrame,
    tagger: Tagger,
    source: str = feed.DEFAULT_SOURCE,
    strict: bool = False,
) -> None:
    """Insert new postings from ``pages``, upsert daily counts, and quarantine invalid listings.

    Counts cover both new and existing postings, and overwrite earlier counts for the same day,
    skill and role. All pages of a snapshot must therefore be passed together, and reruns are
    idempotent. For incremental ingestion, see :mod:`skilltide.workflows.trickle`.
    """
    with store.update() as update:
        elements = parse_listing_metadata(pages, tagger, source)
        if strict and (rejected := feed.rejected(elements).first()):
            raise RejectedListingError(
                f"page {rejected.page_id}, element {rejected.feed_pos}: unusable {rejected.reason}"
            )
        listings = elements.filter(feed.is_accepted())
        append_new_postings(store, update, pages, listings, source)
        upsert_daily_counts(update, listings)
        update.append_missing(FEED_REJECTS, feed.rejected(elements))


def parse_listing_metadata(
    pages: DataFrame, tagger: Tagger | None, source: str
) -> DataFrame:
    """Parse pages once and materialize positions, ids, validation errors and optional tags."""
    elements = feed.parse(pages, source)
    metadata_columns = ["is_listing", "reason", "item", "external_id"]
    if tagger:
        elements = tagger.tag(elements)
        metadata_columns = [*metadata_columns, "role", "skills"]
    return materialize(elements.select(*feed.POSITION_COLUMNS, *metadata_columns))


def append_new_postings(
    store: Store,
    update: Update,
    pages: DataFrame,
    listings: DataFrame,
    source: str = feed.DEFAULT_SOURCE,
) -> None:
    """Append the first version of each new posting, without shuffling the stored ids."""
    candidates = materialize(feed.get_first_positions(listings))
    existing = store.indexed_near(JOBS, candidates.select("external_id"))
    new_positions = candidates.join(existing, "external_id", "left_anti")
    update.append(JOBS, feed.get_postings_at_positions(pages, new_positions, source))


def upsert_daily_counts(update: Update, tagged_listings: DataFrame) -> None:
    """Upsert daily counts from complete snapshots. Absent (skill, role) pairs keep their count."""
    update.upsert(
        SKILLS, tagging.daily_counts(tagging.snapshot_counts(tagged_listings))
    )


def get_daily_summary(store: Store) -> DataFrame:
    """Return daily totals of stored postings, skill count rows, mentions and rejected listings."""
    one = F.lit(1)
    postings = store.read(JOBS).select(
        F.col("scraped_at").alias("day"), one.alias("postings")
    )
    counts = store.read(SKILLS).select(
        "day", one.alias("skill_rows"), F.col("count").alias("mentions")
    )
    rejects = store.read(FEED_REJECTS).select(
        FEED_REJECTS.row_date().alias("day"), one.alias("rejected")
    )
    combined = postings.unionByName(counts, allowMissingColumns=True)
    combined = combined.unionByName(rejects, allowMissingColumns=True)
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name != "day"
    ]
    return combined.filter(F.col("day").isNotNull()).groupBy("day").agg(*sums)
