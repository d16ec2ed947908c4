"""Tests for feed parsing and posting history across feed snapshots."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from skilltide.operators import feed, feed_history, tagging
from skilltide.operators.tagging import Tagger
from skilltide.sources.schemas import FEED_PAGES, JOBS
from tests.support import (
    at,
    make_df,
    job,
    listing,
    iso_date,
    page,
    collect_dicts,
    collect_tuples,
)

DAY = "2024-02-01T02:00"


def parse_listings(spark, *pages):
    return feed.extract_listings(make_df(spark, FEED_PAGES, list(pages)))


def test_only_valid_json_arrays_are_readable(spark):
    # These bodies are intentionally malformed.
    malformed = [
        None,
        "",
        "{bad",
        '[{"position":"A"},{"po',
        "<html>",
        '{"position":"A"}',
        "7",
        "null",
    ]
    malformed += [
        "[1] trailing",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        "[,1]",
    ]
    malformed += [
        '[{"position":"A"}],"end of document"] <html>',
        '[{"a":1,"a":2},[1]',
        '[{"a"}]',
    ]
    malformed += ["[{1:2}]", '["a":1]', '[{"a":1,}]', '[{"a":1]}', "[1 2]"]
    malformed += [
        '[1],"next":[2]',
        '[] , "next":2',
        "[1]}",
        '["\t"]',
        '["\\x"]',
        "\v[1]",
        "[1.]",
    ]
    bodies = [*malformed, "[]", " \n[1]\r\n"]
    pages_df = make_df(
        spark, FEED_PAGES, [(n, at(DAY), body) for n, body in enumerate(bodies)]
    )
    assert collect_tuples(feed.scan(pages_df), "page_id", "item") == [
        (len(bodies) - 1, "1")
    ]
    health_df = feed_history.compute_health_metrics(
        feed.parse(pages_df.union(pages_df)), Tagger()
    )
    counts = collect_tuples(
        health_df, "pages", "unreadable_pages", "elements", "accepted", "postings"
    )
    assert counts == [(len(bodies), len(malformed), 1, 0, 0)]


def test_invalid_elements_do_not_affect_other_elements(spark):
    elements = [
        7.5,
        "position",
        None,
        True,
        [listing(1)],
        {"Position": "A"},
        {"position": None},
    ]
    elements.append(listing(2, 'Dév "🚀"\n', extra={"b": [1, None], "a": {}}))
    scanned_rows = collect_dicts(
        feed.scan(make_df(spark, FEED_PAGES, [page(1, DAY, *elements)]))
    )
    assert [json.loads(row["item"]) for row in scanned_rows] == elements
    expected_kinds = [
        "number",
        "string",
        "null",
        "boolean",
        "array",
        "object",
        "object",
        "object",
    ]
    assert [row["kind"] for row in scanned_rows] == expected_kinds
    assert [row["feed_pos"] for row in scanned_rows if row["is_listing"]] == [6, 7]


def test_duplicate_json_keys_use_last_value(spark):
    body = '[{"position": "A", "position": "B"}, {"position": "C"}]'
    assert collect_tuples(parse_listings(spark, (1, at(DAY), body)), "title") == [
        ("B",),
        ("C",),
    ]


def test_element_exceeding_parser_limits_does_not_invalidate_page(spark):
    deep_array = "[" * 1001 + "]" * 1001
    huge_number = "9" * 1200
    long_text = "🚀é\n" + "x" * 20_000_001
    oversized = [
        deep_array,
        huge_number,
        f'{{"position":"Deep","extra":{deep_array}}}',
        f'{{"position":"Rich","salary_min":{huge_number}}}',
        json.dumps(listing(1, "Long", description=long_text)),
    ]
    bodies = [f'[{element}, {{"position": "Good"}}]' for element in oversized]
    bodies += [body[:-1] for body in bodies[:-1]]
    pages_df = make_df(
        spark, FEED_PAGES, [(n, at(DAY), body) for n, body in enumerate(bodies)]
    )
    scanned_rows = collect_tuples(feed.scan(pages_df), "feed_pos", "page_id", "kind")
    assert [kind for *_, kind in scanned_rows] == ["array", "number"] + ["object"] * 8
    first_elements_df = feed.scan(pages_df).filter("feed_pos = 0")
    assert collect_tuples(first_elements_df, "page_id", "item") == list(
        enumerate(oversized)
    )
    assert collect_tuples(feed.rejected(feed.parse(pages_df)), "reason", "item") == [
        ("salary", oversized[3])
    ]
    expected = [("Deep", " "), *[("Good", " ")] * 5, ("Long", f"{long_text} ")]
    assert (
        collect_tuples(feed.extract_listings(pages_df), "title", "description")
        == expected
    )


def random_json(rng: random.Random, depth: int) -> str:
    scalars = [
        "1.50",
        "-0",
        "1e400",
        "true",
        "null",
        '""',
        r'"]\\"',
        r'"\"},{"',
        '"🚀\\u0001"',
    ]
    keys = ['"position"', r'"p\u006Fsiti\u006fn"', '"id"', '"id"', '"Position"', '":"']
    kind = rng.choice("[{." if depth else ".")
    whitespace = rng.choice(["", "", " ", "\r\n\t"])
    if kind == ".":
        return rng.choice(scalars)
    values = [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == "{":
        values = [
            f"{rng.choice(keys)}{whitespace}:{whitespace}{value}" for value in values
        ]
    return (
        kind
        + whitespace
        + f"{whitespace},{whitespace}".join(values)
        + whitespace
        + "]}"[kind == "{"]
    )


def test_element_boundaries_match_python_json_decoder(spark):
    rng = random.Random(0)
    decoder = json.JSONDecoder()
    bodies = []
    expected = []
    for page_id in range(1500):
        body = f"[{' , '.join(random_json(rng, 12) for _ in range(rng.randrange(4)))}]"
        if page_id % 3 == 0:
            # Intentionally corrupt one character; some bodies remain valid JSON.
            position = rng.randrange(len(body))
            body = (
                body[:position]
                + rng.choice(["", *'[]{}",:\\ 1'])
                + body[position + 1 :]
            )
        bodies.append(body)
    bodies.append('[{"%s": 1, "position": null}]' % ("k" * 60_000))
    for page_id, body in enumerate(bodies):
        try:
            values, end = json.loads(body), body.index("[") + 1
        except ValueError:
            continue
        for position, value in enumerate(values if isinstance(values, list) else []):
            start = len(body) - len(body[end:].lstrip(" ,\r\n\t"))
            end = decoder.raw_decode(body, start)[1]
            is_listing = isinstance(value, dict) and "position" in value
            expected.append((page_id, position, is_listing, body[start:end]))
    pages_df = make_df(
        spark, FEED_PAGES, [(n, at(DAY), body) for n, body in enumerate(bodies)]
    )
    assert (
        collect_tuples(feed.scan(pages_df), "page_id", "feed_pos", "is_listing", "item")
        == expected
    )


@pytest.mark.parametrize(
    "odd_id", ["12.0", '{"a":1,"a":2}', "[" * 1200 + "]" * 1200], ids=len
)
def test_single_edge_case_listing_does_not_slow_down_large_page(spark, odd_id):
    regular_listings = [
        listing(n, description="Some text. " * 40, tags=["go"]) for n in range(20_000)
    ]
    baseline_body = json.dumps(regular_listings)

    def measure_parse_seconds(body: str, last_id: str) -> float:
        listings_df = parse_listings(spark, (1, at(DAY), body))
        durations = []
        for _ in range(3):
            start = time.perf_counter()
            ids = listings_df.select("*").toArrow()["external_id"]
            durations.append(time.perf_counter() - start)
        assert ids[-1].as_py() == f"board-{last_id}"
        return min(durations)

    edge_case_body = f'{baseline_body[:-1]}, {{"position": "A", "id": {odd_id}}}]'
    assert (
        measure_parse_seconds(edge_case_body, odd_id)
        < 2 * measure_parse_seconds(baseline_body, "19999") + 1
    )


def test_listing_over_128_mb_is_not_truncated(spark):
    size = 130 * 1024 * 1024
    prefix = F.lit('[{"position": "A", "description": "')
    suffix = F.lit('"}]')
    body = F.concat(prefix, F.repeat(F.col("id").cast("string"), size), suffix).alias(
        "body"
    )
    pages_df = FEED_PAGES.conform(spark.range(1, numPartitions=1).select(body))
    parsed_df = feed.parse(pages_df).select("reason", "title", F.length("description"))
    assert collect_tuples(parsed_df) == [(None, "A", size + 1)]


def test_numbers_in_string_fields_keep_original_formatting(spark):
    ids = ["12", "12.0", "1.20E1", "1" * 50, "[1.50,1e2]", '{"b":" ","a":-0}']
    body = (
        "["
        + ",".join(
            f'{{"position": "A", "id": {raw_id}, "salary_max": 1.50}}' for raw_id in ids
        )
        + "]"
    )
    listings_df = parse_listings(spark, (1, at(DAY), body))
    postings = collect_tuples(listings_df, "feed_pos", "external_id", "salary_max")
    assert postings == [
        (position, f"board-{raw_id}", 2) for position, raw_id in enumerate(ids)
    ]


def test_defaults_replace_missing_keys_but_not_nulls(spark):
    elements = [
        {"position": ""},
        listing(None, company=None, location=None, url=None, tags=[]),
        listing(
            7, company=True, location="", url=[1], description="x", tags=["power", "bi"]
        ),
    ]
    normalized_df = feed.extract_listings(
        make_df(spark, FEED_PAGES, [page(1, DAY, *elements)]), source="fair"
    )
    assert collect_tuples(
        normalized_df, "external_id", "company", "location", "url", "description"
    ) == [
        ("fair-", "", "Remote", "", " "),
        ("fair-7", "true", "", "[1]", "x power bi"),
        ("fair-None", None, None, None, " "),
    ]


def test_salaries_are_rounded_cast_or_set_to_null(spark):
    empty_values = [None, False, 0, 0.0, -0.0, "", [], {}]
    expected_by_input = {
        "0": 0,
        "+007": 7,
        "-5": -5,
        100.5: 101,
        -100.5: -101,
        0.4: 0,
        1e-30: 0,
    }
    expected_by_input |= {2147483647.4: 2147483647, "-2147483648": -2147483648}
    elements = [
        listing(1, salary_max=value) for value in [*empty_values, *expected_by_input]
    ]
    salaries = [
        row["salary_max"]
        for row in collect_dicts(parse_listings(spark, page(1, DAY, *elements)))
    ]
    assert salaries == [None] * len(empty_values) + list(expected_by_input.values())


def test_invalid_listing_is_rejected_once_with_first_error(spark):
    invalid_salaries = [
        True,
        "90k",
        " 7",
        "7\n",
        "7.0",
        "٧",
        [0],
        2147483647.5,
        "2147483648",
        1e300,
    ]
    expected_rejects = [
        ("position", listing(1, None, description=None)),
        ("position", listing(1, 404)),
        ("description", listing(1, description=None, tags=None)),
        *(
            ("tags", listing(1, tags=tags))
            for tags in [None, "a", [None], ["a", None], ["a", 3]]
        ),
        *(("salary", listing(1, salary_min=salary)) for salary in invalid_salaries),
    ]
    pages = [
        page(1, DAY, *(element for _, element in expected_rejects), listing(2))
    ] * 2
    parsed_df = feed.parse(make_df(spark, FEED_PAGES, pages))
    rejects = collect_tuples(feed.rejected(parsed_df), "feed_pos", "reason", "item")
    assert [
        (reason, json.loads(item)) for _, reason, item in rejects
    ] == expected_rejects
    assert set(collect_tuples(feed.accepted(parsed_df), "external_id")) == {
        ("board-2",)
    }


def test_deduplication_keeps_entire_first_listing_in_feed_order(spark):
    pages = [
        page(1, "2024-02-02", listing(1, "Later day", company="Set")),
        page(3, "2024-02-01", listing(1, "Later page")),
        page(
            2,
            "2024-02-01",
            listing(2),
            listing(1, "First", company=None),
            listing(1, "Repeat"),
        ),
    ]
    pages_df = make_df(spark, FEED_PAGES, pages * 2)
    new_postings_df = feed.find_new_postings(
        pages_df,
        feed.extract_listings(pages_df),
        make_df(spark, JOBS, [job("board-2")]),
    )
    assert collect_tuples(new_postings_df, "title", "company", "scraped_at") == [
        ("First", None, iso_date("2024-02-01"))
    ]


def test_counts_include_duplicate_listings_and_rerun_upserts_by_skill_and_role(spark):
    python_sql_listing = listing(1, description="python sql python")
    python_listing = listing(2, tags=["python"])
    morning_page = page(
        1,
        "2024-02-01T02:00",
        python_sql_listing,
        python_sql_listing,
        python_listing,
        listing(3),
    )
    listings_df = parse_listings(
        spark,
        morning_page,
        morning_page,
        page(2, "2024-02-01T23:59:59.999999", python_listing),
    )
    snapshots_df = tagging.snapshot_counts(Tagger().tag(listings_df))
    assert collect_tuples(snapshots_df, "skill", "count") == [
        ("python", 1),
        ("python", 3),
        ("sql", 2),
    ]
    assert collect_tuples(tagging.daily_counts(snapshots_df), "skill", "count") == [
        ("python", 1),
        ("sql", 2),
    ]


def test_spell_ends_on_missing_listing_but_not_on_feed_outage(spark):
    listings_df = parse_listings(
        spark,
        page(1, "2024-02-01", listing("a"), listing("b"), listing("old")),
        page(2, "2024-02-02"),
        page(3, "2024-02-04", listing("a"), listing("a")),
        page(4, "2024-02-05", listing("b"), listing("c")),
    )
    assert collect_tuples(feed_history.spells(listings_df)) == [
        ("board-a", iso_date("2024-02-01"), iso_date("2024-02-04"), 2, False),
        ("board-b", iso_date("2024-02-01"), iso_date("2024-02-01"), 1, False),
        ("board-b", iso_date("2024-02-05"), iso_date("2024-02-05"), 1, True),
        ("board-c", iso_date("2024-02-05"), iso_date("2024-02-05"), 1, True),
        ("board-old", iso_date("2024-02-01"), iso_date("2024-02-01"), 1, False),
    ]
    turnover_df = feed_history.compute_turnover(
        listings_df, make_df(spark, JOBS, [job("board-old")])
    )
    assert collect_tuples(
        turnover_df, "day", "listed", "fresh", "continuing", "returned", "gone"
    ) == [
        (iso_date("2024-02-01"), 3, 2, 0, 1, 0),
        (iso_date("2024-02-04"), 1, 0, 1, 0, 2),
        (iso_date("2024-02-05"), 2, 1, 0, 1, 1),
    ]


def test_survival_curve_right_censors_open_spells(spark):
    ids_by_day = {1: "x", 2: "xabc", 3: "bcd", 4: "cde"}
    pages = [
        page(day, f"2024-02-0{day}", *map(listing, ids))
        for day, ids in ids_by_day.items()
    ]
    survival_df = feed_history.compute_survival_curve(
        feed_history.spells(parse_listings(spark, *pages))
    )
    assert collect_tuples(survival_df) == [(1, 4, 1, 0.75), (2, 2, 1, 0.375)]


def test_reverting_to_previous_values_creates_new_version(spark):
    original = listing(1, location=None)
    edited = listing(1, location="", salary_min=5)
    listings_df = parse_listings(
        spark,
        page(1, "2024-02-01", original, edited),
        page(2, "2024-02-02", {**original, "url": "not versioned"}),
        page(3, "2024-02-03", edited),
        page(4, "2024-02-09", original),
    )
    assert collect_tuples(
        feed_history.build_version_history(listings_df),
        "version",
        "valid_to",
        "changed",
    ) == [
        (1, at("2024-02-03"), []),
        (2, at("2024-02-09"), ["location", "salary_min"]),
        (3, None, ["location", "salary_min"]),
    ]
