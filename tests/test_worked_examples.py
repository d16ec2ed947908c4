"""Tests for catalog queries on small datasets with hand-computed expected results."""

from collections.abc import Callable

import pytest

from skilltide.plans.catalog import QUERIES
from skilltide.sources.schemas import (
    API_KEYS,
    CUSTOM_TERMS,
    FEED_PAGES,
    JOBS,
    SKILLS,
    USAGE_LOGS,
)
from tests.support import (
    api_key,
    at,
    job,
    listing,
    log_row,
    iso_date,
    page,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    def run_query(name: str, tables: dict, **parameters) -> list[tuple]:
        rows = collect_tuples(
            QUERIES[name](spark, write_tables(tmp_path, tables), **parameters)
        )
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query


def postings(*rows: tuple, columns: str = "title description scraped_at") -> dict:
    records = [dict(zip(columns.split(), row)) for row in rows]
    for row in records:
        row["scraped_at"] = row.get("scraped_at") and iso_date(row["scraped_at"])
    return {JOBS: [job(job_id, **row) for job_id, row in enumerate(records)]}


def test_sightings_count_reruns_and_repeated_listings_but_not_duplicate_pages(run):
    go_listing = listing(1, tags=["go"])
    first_page = page(
        1,
        "2024-02-01",
        go_listing,
        go_listing,
        listing(2, tags=["go"]),
        listing(3, None, tags=["go"]),
    )
    pages = [first_page, first_page, page(2, "2024-02-01T23:59:59", go_listing)]
    pages.append(page(3, "2024-02-02", go_listing, {**go_listing, "position": "SRE"}))
    assert run("sightings_vs_postings", {FEED_PAGES: pages}) == [
        ("go", "devops", 1, 1, 1, 1.0),
        ("go", "other", 5, 2, 3, 2.5),
    ]


def test_trending_from_feed_uses_latest_daily_snapshot_per_skill_and_role(run):
    pages = [
        page(1, "2024-02-14T23:59:59", listing(1, tags=["rust"])),
        page(2, "2024-02-15", *[listing(1, tags=["sql", "go"])] * 2),
        page(
            3, "2024-02-15T09:00", listing(1, tags=["go"]), listing(2, description=None)
        ),
        page(4, "2024-02-25", listing(1, "SRE", tags=["go", "aws"])),
    ]
    expected = [("aws", 1, 3), ("go", 2, 1), ("sql", 2, 2)]
    assert run("trending_from_feed", {FEED_PAGES: pages}) == expected


def test_jobs_count_counts_recent_postings_once_per_skill(run):
    jobs = postings(
        ("", "Go, go and Zig", "2023-12-31"),
        ("", "go", "2030-01-01"),
        ("", "go zig", "2023-12-30"),
        ("", "go", None),
        ("", None, "2024-01-05"),
    )
    counts = dict(run("jobs_count", jobs))
    assert (len(counts), counts["go"], sum(counts.values())) == (42, 2, 2)
    assert run("jobs_count", jobs, skill="Zig") == [("zig", 1)]


def test_first_matching_role_rule_takes_precedence(run):
    jobs = postings(
        ("Backend SRE",), ("backend sre",), ("Backend",), ("SRE",), ("DevOps",), ("",)
    )
    assert run("role_rule_overlaps", jobs) == [
        (5, 5, 3, 2, "backend sre"),
        (5, 7, 2, 1, "backend sre"),
        (7, 7, 2, 2, "devops"),
    ]


def test_emerging_terms_require_at_least_five_postings_and_doubled_share(run):
    words = "Zig zig edge flat python 2024"
    recent = [("", text, "2023-12-31") for text in [words, *[f"{words} four"] * 4]]
    earlier = [
        ("", text, "2023-12-30")
        for text in ["edge flat", "edge flat", "flat", None, ""]
    ]
    jobs = postings(*recent, *earlier, ("", "four", None))
    assert run("emerging_terms", jobs) == [("edge", 5, 2, 2.0), ("zig", 5, 0, 6.0)]


def test_skill_momentum_compares_shares_across_two_inclusive_date_ranges(run):
    jobs = postings(
        ("", "go sql", "2024-01-01"),
        ("", "go", "2024-01-30"),
        ("", "go", "2023-12-02"),
        ("", None, "2023-12-31"),
        ("SRE", "aws", "2023-12-15"),
        *(("", "rust", day) for day in ["2023-12-01", "2024-01-31", None]),
    )
    assert run("skill_momentum", jobs) == [
        ("devops", "aws", 0, 1, None, 1.0, None),
        ("other", "go", 2, 1, 1.0, 0.5, 2.0),
        ("other", "sql", 1, 0, 0.5, 0.0, None),
    ]


def test_hiring_trends_start_weeks_on_monday_and_treat_empty_weeks_as_zero(run):
    jobs = postings(
        ("SRE", " ACME ", True, "2024-01-01"),
        ("", "acme", None, "2024-01-07"),
        ("", " ", False, "2024-01-08"),
        ("SRE", None, True, "2024-01-22"),
        ("", "undated", True, None),
        columns="title company remote scraped_at",
    )
    assert run("hiring_trends", jobs) == [
        (iso_date("2024-01-01"), "All roles", 2, 1, 1, 2),
        (iso_date("2024-01-01"), "devops", 1, 1, 1, 1),
        (iso_date("2024-01-01"), "other", 1, 0, 1, 1),
        (iso_date("2024-01-08"), "All roles", 1, 0, 0, -1),
        (iso_date("2024-01-08"), "other", 1, 0, 0, 0),
        (iso_date("2024-01-22"), "All roles", 1, 1, 0, 1),
        (iso_date("2024-01-22"), "devops", 1, 1, 0, 1),
    ]


def test_company_hiring_profiles_break_ties_by_name(run):
    jobs = postings(
        ("SRE", "sql go aws rust java dbt", "2024-01-02", "Acme"),
        ("", "sql", "2024-01-01", " acme"),
        ("", None, None, "Beta"),
        ("", "go", None, ""),
        columns="title description scraped_at company",
    )
    top_skills = ["sql", "aws", "dbt", "go", "java"]
    assert run("company_hiring_profiles", jobs) == [
        (
            "acme",
            2,
            iso_date("2024-01-01"),
            iso_date("2024-01-02"),
            "devops",
            top_skills,
        ),
        ("beta", 1, None, None, "other", []),
    ]


def test_salary_quartiles_are_interpolated_and_premium_includes_postings_without_skills(
    run,
):
    salaries = [
        ("go", 10, 10),
        ("go", 15, 25),
        ("go", 20, 20),
        ("go sql", 100, 101),
        (None, 1, 1),
    ]
    salaries += [("", 2, 2), ("go", 0, 50), ("go", 9, 8), ("go", None, 8)]
    rows = [(*row, "USD") for row in salaries] + [("go", 5, 5, "usd")]
    jobs = postings(*rows, columns="description salary_min salary_max currency")
    assert run("salary_by_role_skill", jobs) == [
        ("other", "go", 4, 17.5, 20.0, 40.125, 20 / 15),
        ("other", "sql", 1, 100.5, 100.5, 100.5, 6.7),
    ]


def test_skill_cooccurrence_computes_lift_over_all_postings(run):
    jobs = postings(
        *(("", text) for text in ["sql go go", "go sql aws", "go", "rust", None])
    )
    assert run("skill_cooccurrence", jobs) == [
        ("aws", "go", 1, 1 / 3, 5 / 3),
        ("aws", "sql", 1, 1 / 2, 5 / 2),
        ("go", "sql", 2, 2 / 3, 5 / 3),
    ]


def test_skill_centrality_matches_twenty_iterations_of_weighted_pagerank(run):
    jobs = postings(
        *(("", text) for text in ["a b", "a bee", "a b c", "c d", "e", None])
    )
    terms = [*((name, name) for name in "abcde"), ("Bee", "b"), (None, "x"), ("a", "")]
    adjacency = {"a": {"b": 3, "c": 1}, "b": {"a": 3, "c": 1}}
    adjacency |= {"c": {"a": 1, "b": 1, "d": 1}, "d": {"c": 1}}
    strengths = {skill: sum(weights.values()) for skill, weights in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1 / 4)
    for _ in range(20):
        scores = {
            skill: 0.15 / 4
            + 0.85 * sum(scores[n] * w / strengths[n] for n, w in weights.items())
            for skill, weights in adjacency.items()
        }
    assert sum(scores.values()) == pytest.approx(1)
    expected = [
        (skill, len(adjacency[skill]), strengths[skill], scores[skill])
        for skill in adjacency
    ]
    assert run("skill_centrality", {**jobs, CUSTOM_TERMS: terms}) == expected


def test_vacancy_counts_merge_reposts_transitively_and_union_their_skills(run):
    rows = [("go", "u1", "Acme"), ("go", "u2", "Acme"), ("go sql", "u2", None)]
    jobs = postings(
        *rows, ("go", "", ""), ("go", "", ""), columns="description url company"
    )
    assert run("vacancy_counts", jobs) == [("go", 5, 3), ("sql", 1, 1)]


def test_trending_history_uses_four_day_lookback_without_lookahead(run):
    counts = [("sql", 2, "01"), ("go", 2, "01"), ("sql", 1, "05")]
    counts += [("go", None, "06"), ("aws", 9, "06")]
    rows = [
        (skill, "other", count, iso_date(f"2024-01-{day}"))
        for skill, count, day in counts
    ]
    assert [
        (row[0].day, *row[1:]) for row in run("trending_history", {SKILLS: rows})
    ] == [
        (1, "go", 2, 1, None),
        (1, "sql", 2, 2, None),
        (5, "go", 2, 2, 1),
        (5, "sql", 3, 1, 2),
        (6, "aws", 9, 1, None),
        (6, "go", 0, 3, 2),
        (6, "sql", 1, 2, 1),
    ]


def test_cohort_retention_includes_unused_keys_and_counts_distinct_keys_per_month(run):
    creation_times = [
        at("2023-11-01"),
        at("2023-11-30T23:59:59"),
        at("2023-12-01"),
        None,
    ]
    keys = [
        api_key(key_id, created_at=time) for key_id, time in enumerate(creation_times)
    ]
    calls = [(0, "2023-11-02"), (0, "2023-11-03"), (0, "2024-01-01"), (1, "2024-01-31")]
    calls += [(2, "2023-12-31T23:59:59"), (3, "2023-12-01"), (None, "2023-12-01")]
    logs = [log_row(key_id, at(time)) for key_id, time in calls] + [log_row(1, None)]
    assert run("key_cohort_retention", {API_KEYS: keys, USAGE_LOGS: logs}) == [
        (iso_date("2023-11-01"), 0, 2, 1, 0.5),
        (iso_date("2023-11-01"), 2, 2, 2, 1.0),
        (iso_date("2023-12-01"), 0, 1, 1, 1.0),
    ]


def test_skill_daily_trend_matches_substrings_and_accepts_skill_filter(run):
    start_date = iso_date("2023-12-31")
    future_date = iso_date("2030-01-01")
    counts = [
        ("java", "a", 1, start_date),
        ("java", "b", 2, start_date),
        ("JavaScript", "a", 4, start_date),
    ]
    tables = {
        SKILLS: [
            *counts,
            ("java", "a", None, future_date),
            ("java", "a", 8, iso_date("2023-12-30")),
        ]
    }
    expected_java = [("java", start_date, 7, 3), ("java", future_date, 0, 0)]
    assert run("skill_daily_trend", tables) == [
        *expected_java,
        ("javascript", start_date, 4, 0),
    ]
    assert run("skill_daily_trend", tables, skill="java") == expected_java
    assert run("skill_daily_trend", tables, skill=r"v_\s") == [
        (r"v_\s", start_date, 4, 0)
    ]
