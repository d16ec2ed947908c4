"""Queries that read, audit and ingest the landed feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.operators import feed, feed_history, rankings, tagging
from skilltide.plans.inputs import (
    create_empty_store,
    load_tagger,
    read_pages,
    create_working_copy,
)
from skilltide.sources.readers import read_table, repartition_if_small
from skilltide.sources.schemas import FEED_PAGES, JOBS, SKILLS
from skilltide.workflows import daily_cycle, ingest

LAST_FEED_DAY = date(2024, 2, 19)


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every element of each parseable page, with its kind and whether it is a listing."""
    return feed.scan(_read_distinct_pages(spark, folder))


def feed_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's raw listings, excluding notices and other non-listing elements."""
    return (
        feed_scan(spark, folder).filter(F.col("is_listing")).drop("kind", "is_listing")
    )


def feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid listings as typed postings."""
    return feed.extract_listings(_read_distinct_pages(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the listings that cannot be stored and return them with rejection reasons."""
    store = create_empty_store(spark)
    with store.update() as update:
        update.append(
            ingest.FEED_REJECTS, feed.rejected(feed.parse(read_pages(spark, folder)))
        )
    return store.read(ingest.FEED_REJECTS)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each snapshot was unparseable, rejected, duplicated or untagged."""
    return feed_history.compute_health_metrics(
        feed.parse(read_pages(spark, folder)), load_tagger(spark, folder)
    )


def daily_skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings per snapshot, skill and role."""
    return tagging.snapshot_counts(_read_tagged_listings(spark, folder))


def trending_from_feed(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_FEED_DAY,
    lookback_days: int = rankings.TRENDING_LOOKBACK_DAYS,
    limit: int = rankings.TRENDING_LIMIT,
) -> DataFrame:
    """Rank the top skills directly from the feed. Pages before the lookback are not parsed."""
    tagged = _read_tagged_listings(
        spark, folder, rankings.lookback_start(as_of, lookback_days)
    )
    counts = tagging.daily_counts(tagging.snapshot_counts(tagged))
    return rankings.trending(counts, as_of, lookback_days, limit)


def sightings_vs_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much sighting counts overstate distinct postings, per skill and role."""
    return feed_history.sighting_inflation(_read_tagged_listings(spark, folder))


def listing_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interval of consecutive days on which a posting was listed."""
    return feed_history.spells(feed.extract_listings(read_pages(spark, folder)))


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival curve of postings: the share still listed after each day."""
    return feed_history.compute_survival_curve(listing_spells(spark, folder))


def listing_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Report new, continuing, relisted and removed postings per feed day."""
    listings = feed.extract_listings(read_pages(spark, folder))
    return feed_history.compute_turnover(listings, read_table(spark, folder, JOBS))


def posting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build each posting's version history from the feed. The store keeps only first versions."""
    return feed_history.build_version_history(
        feed.extract_listings(read_pages(spark, folder))
    )


def jobs_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the first version of each new posting and return the updated postings table."""
    store = create_working_copy(spark, folder, JOBS)
    pages = read_pages(spark, folder)
    with store.update() as update:
        ingest.append_new_postings(store, update, pages, feed.extract_listings(pages))
    return store.read(JOBS)


def skills_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's daily counts and return the table. Matches are replaced, never summed."""
    store = create_working_copy(spark, folder, SKILLS)
    with store.update() as update:
        ingest.upsert_daily_counts(update, _read_tagged_listings(spark, folder))
    return store.read(SKILLS).select("skill", "role", "day", "count")


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled ingest and return a daily summary of the resulting tables."""
    store = create_working_copy(spark, folder, JOBS, SKILLS)
    ingest.ingest(store, read_pages(spark, folder), load_tagger(spark, folder))
    return ingest.get_daily_summary(store)


def daily_cycle_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ingest and cleanup per snapshot and return remaining postings with purge counts."""
    store = create_working_copy(spark, folder, JOBS)
    daily_cycle.run_cycles(store, read_pages(spark, folder))
    postings = daily_cycle.get_postings_with_purge_counts(store)
    return postings.select("external_id", "title", "url", "scraped_at", "times_purged")


def _read_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        feed.deduplicate_pages(read_table(spark, folder, FEED_PAGES))
    )


def _read_tagged_listings(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    return load_tagger(spark, folder).tag(
        feed.extract_listings(read_pages(spark, folder, since))
    )
