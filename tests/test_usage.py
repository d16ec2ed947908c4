"""Test usage reports against plain Python and sketches against exact counts."""

import hashlib
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from skilltide.operators import access, sketches, usage
from skilltide.plans.catalog import QUERIES
from skilltide.sources.readers import read_table
from skilltide.sources.schemas import API_KEYS, REQUESTS, USAGE_LOGS
from tests.support import (
    api_key,
    at,
    make_df,
    log_row,
    collect_dicts,
    request,
    sample_tables_dir,
    run_sql_specification,
    collect_tuples,
)

START = at("2023-12-31T22:00")
ATTACK_WINDOW = (at("2024-01-23T03:10"), at("2024-01-23T03:29"))
UNATTRIBUTED_LOG_ROWS = [log_row(None, START), log_row(1, None)]


def make_window_boundary_calls(step: timedelta) -> list[dict]:
    """Generate usage log rows at, or one microsecond from, time bucket and window boundaries."""
    rng = random.Random(0)
    return [
        log_row(
            rng.choice([1, 1, 1, 2, 3]),
            START
            + rng.randrange(150) * step
            + timedelta(microseconds=rng.randint(-1, 1)),
            endpoint=rng.choice("abc"),
        )
        for _ in range(400)
    ]


def test_sessions_split_on_gaps_longer_than_30_minutes(spark):
    calls = make_window_boundary_calls(timedelta(minutes=15))
    sessions = []
    for call in sorted(calls, key=lambda call: (call["key_id"], call["timestamp"])):
        previous = sessions[-1][-1] if sessions else {"key_id": None}
        is_same_key = call["key_id"] == previous["key_id"]
        if not is_same_key or call["timestamp"] - previous["timestamp"] > timedelta(
            minutes=30
        ):
            sessions.append([])
        sessions[-1].append(call)
    assert collect_tuples(
        usage.sessionize(make_df(spark, USAGE_LOGS, calls + UNATTRIBUTED_LOG_ROWS))
    ) == [
        (
            session[0]["key_id"],
            session[0]["timestamp"],
            session[-1]["timestamp"],
            len(session),
            len({call["endpoint"] for call in session}),
        )
        for session in sessions
    ]


@pytest.mark.parametrize("step_seconds", [1, 20, 60])
def test_peak_rate_sliding_window_spans_time_buckets(spark, step_seconds):
    calls = make_window_boundary_calls(timedelta(seconds=step_seconds))
    expected = []
    for key in (1, 2, 3):
        times = sorted(call["timestamp"] for call in calls if call["key_id"] == key)
        rates = [
            sum(end - timedelta(minutes=1) < time <= end for time in times)
            for end in times
        ]
        expected.append((key, len(times), max(rates), times[rates.index(max(rates))]))
    assert (
        collect_tuples(
            usage.peak_rates(make_df(spark, USAGE_LOGS, calls + UNATTRIBUTED_LOG_ROWS))
        )
        == expected
    )


def test_brute_force_detection_counts_only_distinct_unknown_keys(spark):
    # Synthetic keys, grouped by the minute of the attempt.
    keys = {minute: ["key-1"] for minute in range(60)}
    keys |= {
        0: "abc",
        5: "abcdefghh",
        11: "abcdefghi",
        20: "abcde",
        30: [*"e" * 99, "e ", None],
    }
    attempts = [
        (key, f"2024-01-30T00:{minute:02}") for minute in keys for key in keys[minute]
    ]
    calls = make_df(
        spark,
        REQUESTS,
        [request(n, *attempt) for n, attempt in enumerate(attempts)] * 2,
    )
    stored_keys = make_df(spark, API_KEYS, [api_key(1, is_active=False)])
    assert collect_tuples(access.detect_brute_force_bursts(calls, stored_keys)) == [
        (at("2024-01-30T00:00"), at("2024-01-30T00:05"), 12, 8),
        (at("2024-01-30T00:11"), at("2024-01-30T00:11"), 9, 9),
    ]


def test_sustained_attack_is_not_treated_as_baseline_traffic(spark):
    # Synthetic keys: a few unknown keys per minute, rising to hundreds for twenty minutes.
    attempts = [
        (m, n) for m in range(60) for n in range(200 if 30 <= m < 50 else 1 + m % 3)
    ]
    calls = [
        request(m * 200 + n, f"{m}-{n}", f"2024-01-30T00:{m:02}") for m, n in attempts
    ]
    bursts = access.detect_brute_force_bursts(
        make_df(spark, REQUESTS, calls), make_df(spark, API_KEYS, [])
    )
    assert collect_tuples(bursts) == [
        (at("2024-01-30T00:30"), at("2024-01-30T00:49"), 4000, 200)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_detects_single_attack_in_sample_traffic(spark, scale):
    bursts = QUERIES["key_guessing_bursts"](spark, sample_tables_dir(scale))
    assert collect_tuples(bursts, "first_minute", "last_minute") == [ATTACK_WINDOW]


@pytest.mark.parametrize("times", [10, 100])
def test_scaled_baseline_traffic_is_not_flagged_as_attack(spark, times):
    folder = sample_tables_dir("sf0.1")
    keys, calls = (read_table(spark, folder, table) for table in (API_KEYS, REQUESTS))
    unmatched_df = access.with_key_hash(calls).join(keys, "key_hash", "left_anti")
    unmatched_df = unmatched_df.filter(
        ~F.date_trunc("minute", "ts").between(*ATTACK_WINDOW)
    )
    scaled_df = unmatched_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(times)))
    ).select(
        (F.col("request_id") * 1000 + F.col("copy")).alias("request_id"),
        (F.col("ts") + F.make_dt_interval(mins=F.col("copy"))).alias("ts"),
        F.concat("key_hash", F.col("copy").cast("string")).alias("presented_key"),
    )
    assert access.detect_brute_force_bursts(scaled_df, keys).isEmpty()


def test_daily_latency_metrics_are_null_without_response_times(spark):
    calls = [
        log_row(None, START, status_code=400),
        log_row(None, START),
        log_row(1, None),
    ]
    report = usage.daily_report(make_df(spark, USAGE_LOGS, calls))
    assert collect_tuples(report) == [(START.date(), "/a", 2, 0, 1, None, None, None)]


@pytest.mark.parametrize(
    ("name", "exact", "estimated"),
    [
        ("approx_active_keys", "exact_active_keys", ["keys_1d", "keys_7d", "keys_30d"]),
        ("approx_employers_per_skill", "exact_employers_per_skill", ["employers"]),
    ],
)
def test_approx_distinct_counts_are_within_five_percent(spark, name, exact, estimated):
    def collect_counts_by_group(result) -> dict:
        return {
            (*(row[c] for c in row if c not in estimated), column): row[column]
            for row in collect_dicts(result)
            for column in estimated
        }

    folder = sample_tables_dir("sf0.1")
    expected = pytest.approx(
        collect_counts_by_group(run_sql_specification(exact, folder)), rel=0.05, abs=2
    )
    assert collect_counts_by_group(QUERIES[name](spark, folder)) == expected


def test_active_keys_are_counted_over_calendar_days(spark):
    keys_by_day = {0: range(30_000), 6: range(20_000, 40_000), 7: [1], 36: [2]}
    calls = [
        log_row(key, START + timedelta(days=n))
        for n, keys in keys_by_day.items()
        for key in keys
    ]
    daily_rows = collect_tuples(
        sketches.active_keys(make_df(spark, USAGE_LOGS, calls + UNATTRIBUTED_LOG_ROWS))
    )
    expected = [(30_000,) * 3, (20_000, 40_000, 40_000), (1, 20_001, 40_000), (1, 1, 2)]
    assert [row[2:] for row in daily_rows] == [
        pytest.approx(counts, rel=0.05) for counts in expected
    ]


def test_latency_percentile_rank_error_is_within_tolerance(spark):
    rng = random.Random(0)
    groups = {
        f"/{n}": [int(rng.lognormvariate(8, 2)) for _ in range(n)]
        for n in (1, 7, 120_000)
    }
    calls = [
        log_row(None, START, endpoint=endpoint, response_ms=ms)
        for endpoint, durations in groups.items()
        for ms in [*durations, None]
    ]
    actual = collect_tuples(
        sketches.latency_percentiles(make_df(spark, USAGE_LOGS, calls))
    )
    assert len(actual) == len(groups)
    for _, endpoint, n, *percentiles in actual:
        sorted_ms = sorted(groups[endpoint])
        tolerance = 0.001 * n + 1
        assert n == len(sorted_ms)
        for quantile, ms in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(sorted_ms, ms) + 1
            max_rank = bisect_right(sorted_ms, ms)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Synthetic keys: a few heavy hitters among 60,000 brute-force guesses.
    heavy_hitters = {"key-1": 30_000, "key-2": 500, "guess": 9_101}
    keys = [
        *Counter({**heavy_hitters, "light": 399}).elements(),
        *map(str, range(60_000)),
    ]
    random.Random(0).shuffle(keys)
    calls = [request(n, " " * (n % 2) + key) for n, key in enumerate(keys)]
    calls += [calls[keys.index("light")]] * 500 + [request(-1, None)]
    stored_keys = make_df(spark, API_KEYS, [api_key(1), api_key(2, is_active=False)])
    assert collect_tuples(
        sketches.heavy_callers(make_df(spark, REQUESTS, calls), stored_keys)
    ) == sorted(
        (
            hashlib.sha256(key.encode()).hexdigest(),
            pytest.approx(n, abs=100),
            key == "key-1",
        )
        for key, n in heavy_hitters.items()
    )
