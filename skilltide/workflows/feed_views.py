"""Incrementally maintained views of the feed: a skill leaderboard and the status of each posting.

Each view tracks its processed pages in a ledger that is committed in the same update as the view.
Out-of-order and duplicate pages are therefore safe, and an interrupted batch can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators import feed, feed_history, rankings, tagging
from skilltide.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP,
    Grain,
    Table,
    columns,
)
from skilltide.sources.store import Store, Update
from skilltide.workflows.ledgers import register_new_pages, define_ledger
from skilltide.workspace import materialize

RANKED_PAGES = define_ledger("ranked_page_ids")
TRACKED_PAGES = define_ledger("tracked_page_ids")

# Keep counts for all skills, since the next page may move any of them onto the leaderboard.
SNAPSHOT_SKILLS = Table(
    "snapshot_skills",
    columns(fetched_at=TIMESTAMP, skill=STRING, count=BIGINT),
    dated_by="fetched_at",
    grain=Grain.MONTH,
)
LEADERBOARD = Table(
    "skill_leaderboard",
    columns(fetched_at=TIMESTAMP, skill=STRING, count=BIGINT, rank=INT),
    dated_by="fetched_at",
    grain=Grain.MONTH,
)
LISTING_STATUS = Table(
    "listing_status",
    columns(
        external_id=STRING,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        sightings=BIGINT,
        latest_title=STRING,
        is_open=BOOLEAN,
        last_page_id=BIGINT,
    ),
    key=("external_id",),
    dated_by="last_seen",
    grain=Grain.DAY,
    searched_by="external_id",
)


def update_leaderboard(
    store: Store,
    pages: DataFrame,
    vocabulary: Vocabulary,
    limit: int = rankings.TRENDING_LIMIT,
) -> None:
    """Merge ``pages`` into :data:`LEADERBOARD`, keeping the top ``limit`` skills per snapshot."""
    with store.update() as update:
        listings = feed.extract_listings(
            _register_uncounted_pages(store, update, LEADERBOARD, RANKED_PAGES, pages)
        )
        skills = vocabulary.found_in("description").alias("skills")
        mentions = tagging.mentions(
            feed.deduplicate_listings(listings, "fetched_at", skills)
        )
        new_counts = materialize(mentions.groupBy("fetched_at", "skill").count())
        affected_partitions = store.partitions_of(SNAPSHOT_SKILLS, new_counts)
        partial_counts = store.read(SNAPSHOT_SKILLS, affected_partitions).unionByName(
            new_counts
        )
        counts = rankings.totals(partial_counts, "fetched_at", "skill", name="count")
        top_skills = rankings.ranked(counts, "count", limit, within=["fetched_at"])
        update.replace(SNAPSHOT_SKILLS, counts, affected_partitions, regroup=True)
        update.replace(LEADERBOARD, top_skills, affected_partitions)


def update_listing_status(
    store: Store, pages: DataFrame, source: str = feed.DEFAULT_SOURCE
) -> None:
    """Merge ``pages`` into :data:`LISTING_STATUS`. A posting is open if seen on the latest day.

    Only the last-seen partitions of the listed postings are rewritten, plus the partition of open
    postings when a new day starts. Other partitions are scanned for ids and timestamps only.
    """
    last_seen_date = LISTING_STATUS.row_date()
    with store.update() as update:
        pages = _register_uncounted_pages(
            store, update, LISTING_STATUS, TRACKED_PAGES, pages
        )
        listings = feed.extract_listings(pages, source)
        sightings = feed.deduplicate_listings(
            listings, "fetched_at", "external_id", "title"
        )
        new_summaries = materialize(feed_history.summarize_sightings(sightings))
        if not (latest_date := new_summaries.agg(F.max(last_seen_date)).first()[0]):
            return
        summaries, affected_partitions = new_summaries, []
        if latest_partition := store.partitions(LISTING_STATUS)[-1:]:
            matched = store.find(LISTING_STATUS, new_summaries.select("external_id"))
            affected_partitions = store.partitions_of(LISTING_STATUS, matched)
            latest_stored_date = (
                store.read(LISTING_STATUS, latest_partition)
                .select(last_seen_date)
                .first()[0]
            )
            if latest_stored_date < latest_date:
                affected_partitions = sorted({*affected_partitions, *latest_partition})
            latest_date = max(latest_date, latest_stored_date)
            existing = store.read(LISTING_STATUS, affected_partitions).drop("is_open")
            summaries = feed_history.merge_summaries(
                existing.unionByName(new_summaries)
            )
        statuses = summaries.withColumn("is_open", last_seen_date == latest_date)
        update.replace(LISTING_STATUS, statuses, affected_partitions, regroup=True)


def _register_uncounted_pages(
    store: Store, update: Update, view: Table, ledger: Table, pages: DataFrame
) -> DataFrame:
    """Register and return new pages. To avoid double counting, a non-empty view needs a ledger."""
    if store.partitions(view) and not store.partitions(ledger):
        raise ValueError(
            f"{view.name} lacks its ledger {ledger.name}; build it in a new store"
        )
    return register_new_pages(store, update, ledger, pages)
