"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from skilltide.operators import feed
from skilltide.operators.joins import join_dimension, semi_join, anti_join
from skilltide.plans.catalog import QUERIES
from skilltide.session import overriding
from skilltide.sources.schemas import FEED_PAGES, JOBS, SKILLS
from tests.support import (
    make_df,
    job,
    listing,
    iso_date,
    page,
    sample_tables_dir,
    count_shuffled_rows,
    collect_tuples,
)


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Return a function that captures a query's checkpoint plans followed by its final plan."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )

    def explain(name: str, folder: str | None = None) -> str:
        with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, folder or sample_tables_dir("sf0.001")).explain(
                "formatted"
            )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "approx_employers_per_skill",
        "company_hiring_profiles",
        "daily_skill_counts",
        "extract_skills",
        "jobs_count",
        "salary_by_role_skill",
        "sightings_vs_postings",
        "skill_momentum",
        "trending_from_feed",
    ],
)
def test_text_is_parsed_and_searched_once_and_never_shuffled(plan_of, name):
    plan = plan_of(name)
    assert plan.count("regexp_extract_all(concat( ,") == 1
    assert plan.count('concat({"skipped":, body#') <= 1
    assert plan.count("ltrim(body#") <= 1
    assert plan.count("regexp_replace(text#") <= 1
    assert plan.count("mlops") <= 1
    assert not re.search(r"Exchange\nInput .*\b(body|description|texts?|fields)#", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_text_is_shuffled_only_for_duplicate_pages_and_selected_new_postings(spark):
    page_rows = [
        page(n, "2024-02-01", listing(n % 50, description="text")) for n in range(200)
    ]
    pages = make_df(spark, FEED_PAGES, page_rows + page_rows[:2])
    listings_df = feed.extract_listings(feed.deduplicate_pages(pages))
    assert (
        0 < count_shuffled_rows(listings_df, "body", "valueWithExtremumOrdering") <= 4
    )
    jobs = make_df(spark, JOBS, [job(f"board-{n}") for n in range(47)])
    new_df = feed.find_new_postings(pages, feed.extract_listings(pages), jobs)
    assert (
        count_shuffled_rows(new_df, "body")
        == count_shuffled_rows(new_df, "description")
        == 3
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_semi_and_anti_joins_are_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr("skilltide.operators.joins.FILTER_WORDS", 8)
    df = spark.range(900)
    keys_df = spark.range(0, 900, 3)
    assert collect_tuples(semi_join(df, keys_df)) == [(n,) for n in range(0, 900, 3)]
    assert collect_tuples(anti_join(df, keys_df)) == [(n,) for n in range(900) if n % 3]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_skills", "GreaterThanOrEqual(day,2023-12-31)"),
        ("jobs_count", "GreaterThanOrEqual(scraped_at,2023-12-31)"),
        ("trending_from_feed", "GreaterThanOrEqual(fetched_at,"),
    ],
)
def test_lookback_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["classify_role", "hiring_trends", "listing_turnover", "summary_stats"]
)
def test_unused_description_column_is_pruned(plan_of, name):
    assert not re.search("ReadSchema: .*description", plan_of(name))


def test_lookback_prunes_store_partitions(plan_of, store_with):
    store = store_with({SKILLS: [("go", "other", 1, iso_date("2024-01-30"))]})
    assert re.search(
        r"PartitionFilters: .*>= 2023-12-01", plan_of("top_skills", store.root)
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_distributed_evenly_across_tasks(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    facts = spark.range(0, 60_000, numPartitions=8).withColumn("key", key)
    dimension = spark.range(60_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_dimension(facts, dimension, "key").withColumn(
            "task", F.spark_partition_id()
        )
        match_count = F.count_if(F.col("key").eqNullSafe(F.col("value")))
        rows_per_task = [
            count for _, count in joined.groupBy("task").agg(match_count).collect()
        ]
    assert sum(rows_per_task) == 60_000
    assert max(rows_per_task) < 1.1 * 60_000 / 8
