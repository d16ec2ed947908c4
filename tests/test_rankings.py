"""Tests for rankings, trends, the dashboard and API responses."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from skilltide.operators import rankings, serving, trends
from skilltide.plans.demand import queries
from skilltide.sources.schemas import API_KEYS, JOBS, REQUESTS, SKILLS, USAGE_LOGS
from tests.support import (
    api_key,
    make_df,
    iso_date,
    collect_dicts,
    request,
    collect_tuples,
    write_tables,
)

TODAY = iso_date("2024-01-30")


def count(
    skill: str, mentions: int | None, days_ago: int = 0, role: str = "devops"
) -> tuple:
    return skill, role, mentions, TODAY - timedelta(days=days_ago)


def test_lookback_includes_start_date_and_has_no_upper_bound(spark):
    counts = [
        count("old", 9, 5),
        count("edge", 3, 4),
        count("future", 2, -1),
        count("none", None),
    ]
    ranking = rankings.trending(make_df(spark, SKILLS, counts), TODAY, lookback_days=4)
    assert collect_tuples(ranking, "rank", "skill", "count") == [
        (1, "edge", 3),
        (2, "future", 2),
        (3, "none", 0),
    ]


def test_ties_are_broken_by_skill_name_without_exceeding_limit(spark):
    counts = make_df(spark, SKILLS, [count("sql", 5), count("aws", 5), count("Sql", 5)])
    assert collect_tuples(rankings.trending(counts, TODAY, limit=2)) == [
        ("Sql", 5, 1),
        ("aws", 5, 2),
    ]


def test_all_roles_option_disables_role_filter_only_for_dashboard(spark):
    counts = make_df(
        spark, SKILLS, [count("go", 1), count("sql", 2, role="data engineer")]
    )
    assert collect_tuples(
        rankings.trending(counts, TODAY, role="Engineer"), "skill"
    ) == [("sql",)]
    assert collect_tuples(rankings.trending(counts, TODAY, role="All roles")) == []
    top_skills = rankings.top_skills_by_role_option(counts, ["All roles"])
    assert collect_tuples(top_skills, "skill", "rank", "bar_position") == [
        ("go", 2, 1),
        ("sql", 1, 2),
    ]


@pytest.mark.parametrize(
    "arguments", [{"lookback_days": 0}, {"limit": 0}, {"limit": -1}]
)
def test_lookback_and_limit_must_be_positive(spark, arguments):
    with pytest.raises(ValueError, match="at least 1"):
        rankings.trending(make_df(spark, SKILLS, []), TODAY, **arguments)


def test_ranking_is_written_as_json_in_rank_order(spark, tmp_path):
    folder = write_tables(
        tmp_path, {SKILLS: [count(f"skill {n}", n) for n in range(30)]}
    )
    queries.trending_skills(spark, folder, output=f"{folder}/out")
    [output_file] = Path(folder, "out").glob("*.json")
    expected = [
        {"skill": f"skill {30 - n}", "count": 30 - n, "rank": n} for n in range(1, 16)
    ]
    assert [
        json.loads(line) for line in output_file.read_text().splitlines()
    ] == expected


def test_trend_matches_substrings_in_date_order_without_filling_gaps(spark):
    rows = [count("java", 1), count("java", 2, 2), count("javascript", 3, 2)]
    counts = make_df(spark, SKILLS, rows)
    assert [
        row["total"] for row in collect_dicts(trends.daily_trend(counts, "JAVA"))
    ] == [5, 1]
    weekly_df = trends.weekly_trend(counts, "java", exact=True)
    assert collect_tuples(weekly_df) == [
        (iso_date("2024-01-22"), 2),
        (iso_date("2024-01-29"), 1),
    ]


def test_role_matrix_is_zero_for_skills_outside_role_top_n(spark):
    counts = make_df(
        spark, SKILLS, [count("go", 9), count("sql", 8), count("sql", 1, role="a b")]
    )
    assert collect_dicts(
        rankings.role_matrix(counts, ["a b", "devops"], limit=1).orderBy("skill")
    ) == [
        {"skill": "go", "a_b": 0, "devops": 9},
        {"skill": "sql", "a_b": 1, "devops": 0},
    ]


def test_spike_detection_treats_missing_row_as_zero_and_uses_exclusive_threshold(spark):
    history = {
        "vanishes": [9, 10, 11],
        "borderline": [9, 10, 11, 13],
        "flat": [5, 5, 5, 50],
    }
    counts = [
        count(skill, mentions, days_ago)
        for skill, series in history.items()
        for mentions, days_ago in zip(series, (20, 9, 8, 0))
    ]
    spikes = trends.detect_spikes(make_df(spark, SKILLS, counts), baseline_days=3)
    assert collect_tuples(spikes) == [("vanishes", TODAY, 0, 10.0, -10.0)]


def test_dashboard_refresh_overwrites_previous_output(spark, tmp_path):
    counts = [count("go", 5), count("django", 1, 1), count("sql", 9, role="other")]
    folder = write_tables(
        tmp_path, {SKILLS: counts, JOBS: [], API_KEYS: [], USAGE_LOGS: []}
    )

    def refresh_and_read_trend(**options) -> list[tuple]:
        queries.dashboard_refresh(spark, folder, output=f"{folder}/out", **options)
        return collect_tuples(
            spark.read.parquet(f"{folder}/out/trend.parquet"), "skill", "total"
        )

    assert refresh_and_read_trend(role="Chef") == []
    assert refresh_and_read_trend() == [("sql", 9)]
    assert refresh_and_read_trend(role="DevOps") == [("go", 1), ("go", 5)]
    assert refresh_and_read_trend(tracked_skill="django") == [("django", 1)]
    assert refresh_and_read_trend(role="Chef") == []
    summary = spark.read.parquet(f"{folder}/out/summary.parquet").drop("period_all")
    assert collect_tuples(summary) == [(0, 0, 0, 3)]


def test_requests_are_validated_and_served_as_of_request_date(spark):
    counts = [
        count("go", 1),
        count("sql", 2, 4),
        count("aws", 7, 5),
        count("dbt", 9, -1, "other"),
    ]
    requests = [
        request(1, None),
        request(2, "unknown", q_weeks=0),
        request(3, "key-1", q_weeks=53),
        request(4, "key-1", q_limit=-1),
        request(5, "key-1"),
        request(5, "key-1"),
        request(6, "key-1", q_weeks=5, q_limit=1, status_code=500),
        request(7, "key-1", "2024-01-31", q_role="O_HER"),
        request(8, "key-1", q_role="chef"),
        request(9, "key-1", "2020-01-01"),
        request(10, "key-1", method="POST"),
    ]
    tables = zip((REQUESTS, API_KEYS, SKILLS), (requests, [api_key(1)], counts))
    assert collect_tuples(
        serving.build_trending_responses(*(make_df(spark, *table) for table in tables))
    ) == [
        (1, 422, None, None),
        (2, 401, None, None),
        (3, 422, None, None),
        (4, 422, None, None),
        (5, 200, ["sql", "go"], [2, 1]),
        (6, 200, ["aws"], [7]),
        (7, 200, ["dbt"], [9]),
        (8, 200, [], []),
        (9, 200, [], []),
    ]
