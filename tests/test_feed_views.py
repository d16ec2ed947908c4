"""Tests that the leaderboard and listing status count each page exactly once across batches."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skilltide.functions.vocabulary import Vocabulary
from skilltide.sources.schemas import DEFAULT_GRAIN, FEED_PAGES
from skilltide.workflows.feed_views import (
    LEADERBOARD,
    LISTING_STATUS,
    update_leaderboard,
    update_listing_status,
)
from skilltide.workflows.ledgers import register_new_pages, define_ledger
from tests.support import data_files, make_df, listing, page, collect_tuples


def make_page_with_skills(page_id: int, *skills: str) -> dict:
    return page(
        page_id, "2024-02-01", *(listing(1, description=skill) for skill in skills)
    )


def test_skill_outside_top_n_keeps_count_after_interrupted_update(
    spark, store_with, stop_after_tables
):
    store = store_with()
    first_batch_df = make_df(
        spark,
        FEED_PAGES,
        [make_page_with_skills(1, "sql", "sql", "sql", "rust", "rust")] * 3,
    )
    all_pages_df = first_batch_df.union(
        make_df(spark, FEED_PAGES, [make_page_with_skills(2, "rust", "rust")])
    )
    with stop_after_tables(1):
        update_leaderboard(store, first_batch_df, Vocabulary(), limit=1)
    update_leaderboard(store, all_pages_df, Vocabulary(), limit=1)
    assert collect_tuples(store.read(LEADERBOARD), "skill", "count", "rank") == [
        ("rust", 4, 1)
    ]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_statuses_match_python_reference_after_each_out_of_order_batch(
    spark, store_with
):
    rng = random.Random(0)
    store = store_with()
    ingested_page_ids = set()
    day_by_page = {page_id: f"2024-02-0{rng.randint(1, 3)}" for page_id in range(-3, 9)}
    listing_ids_by_page = {
        page_id: rng.choices(range(6), k=3) for page_id in day_by_page
    }

    def make_page(page_id: int) -> dict:
        listings = (
            listing(listing_id, f"{page_id}/{position}")
            for position, listing_id in enumerate(listing_ids_by_page[page_id])
        )
        return page(page_id, day_by_page[page_id], *listings)

    for _ in range(3):
        batch = rng.choices(list(day_by_page), k=6)
        update_listing_status(
            store, make_df(spark, FEED_PAGES, [make_page(page_id) for page_id in batch])
        )
        ingested_page_ids.update(batch)
        occurrences, last_seen = Counter(), defaultdict(tuple)
        for page_id in ingested_page_ids:
            for position, listing_id in enumerate(listing_ids_by_page[page_id]):
                occurrences[listing_id] += 1
                last_seen[listing_id] = max(
                    last_seen[listing_id], (day_by_page[page_id], page_id, position)
                )
        latest_day = max(day_by_page[page_id] for page_id in ingested_page_ids)
        expected = [
            (
                f"board-{listing_id}",
                occurrences[listing_id],
                f"{page_id}/{position}",
                day == latest_day,
            )
            for listing_id, (day, page_id, position) in sorted(last_seen.items())
        ]
        columns = ("external_id", "sightings", "latest_title", "is_open")
        assert collect_tuples(store.read(LISTING_STATUS), *columns) == expected


def test_late_page_rewrites_only_affected_partitions(spark, store_with):
    store = store_with()
    daily_pages = [page(day, f"2024-02-0{day}", listing(day)) for day in (1, 2, 3, 4)]
    update_listing_status(store, make_df(spark, FEED_PAGES, daily_pages))
    files_before = data_files(store.root)
    update_listing_status(
        store,
        make_df(spark, FEED_PAGES, [*daily_pages, page(5, "2024-02-03", listing(2))]),
    )
    rewritten_partitions = {
        path.parent.name for path in files_before.keys() - data_files(store.root)
    }
    assert rewritten_partitions == {"period_day=2024-02-02"}
    statuses = collect_tuples(
        store.read(LISTING_STATUS), "external_id", "sightings", "is_open"
    )
    assert statuses == [(f"board-{n}", 1 + (n == 2), n == 4) for n in (1, 2, 3, 4)]


def test_view_update_raises_if_ledger_is_missing(spark, store_with):
    store = store_with({LISTING_STATUS: [("board-1",)]})
    with pytest.raises(ValueError, match="lacks its ledger"):
        update_listing_status(
            store, make_df(spark, FEED_PAGES, [page(1, "2024-02-01", listing(1))])
        )


def test_ledger_uses_less_than_one_bit_per_page(spark, store_with):
    store = store_with(grain=DEFAULT_GRAIN)
    ledger = define_ledger("handled")
    ids_df = spark.range(200_000).toDF("page_id")
    pages_df = FEED_PAGES.conform(
        ids_df.withColumn("fetched_at", F.timestamp_seconds("page_id"))
    )
    with store.update() as update:
        register_new_pages(store, update, ledger, pages_df.filter("page_id != 63"))
    assert sum(data_files(store.root).values()) < 200_000 / 8
    with store.update() as update:
        assert collect_tuples(
            register_new_pages(store, update, ledger, pages_df), "page_id"
        ) == [(63,)]
