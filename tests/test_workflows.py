"""Tests for workflows that write to the store: output, failure recovery and idempotency."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest

from skilltide.operators.tagging import Tagger
from skilltide.sources.schemas import (
    API_KEYS,
    FEED_PAGES,
    JOBS,
    PENDING_INSERTS,
    REGISTRATIONS,
    REQUESTS,
    SKILLS,
    USAGE_LOGS,
    Grain,
)
from skilltide.workflows import (
    bulk_load,
    daily_cycle,
    ingest,
    keys,
    metering,
    retention,
)
from skilltide.workflows.compaction import compact
from tests.support import (
    api_key,
    at,
    data_files,
    make_df,
    job,
    listing,
    log_row,
    iso_date,
    page,
    request,
    read_stored_text,
    collect_tuples,
)

NOW = at("2024-01-30T12:00")
FEB_1 = iso_date("2024-02-01")
FEB_2 = iso_date("2024-02-02")
PAGES = [
    page(
        1,
        "2024-02-01T02:00",
        listing(1, "First", tags=["go", "sql"]),
        listing(0, tags=["go"]),
    ),
    page(2, "2024-02-01T09:00", listing(1, "Edited", tags=["go"]), listing(3, None)),
    page(3, "2024-02-02T02:00", listing(2, "Second", tags=["go"])),
    page(4, "2024-02-02T09:00"),
]
INITIAL_TABLES = {
    JOBS: [job("board-0", "Stored")],
    SKILLS: [("go", "other", 99, FEB_1), ("dbt", "other", None, FEB_1)],
}


def assert_ingested(store):
    postings = collect_tuples(store.read(JOBS), "title", "currency", "scraped_at")
    assert postings == [
        ("First", "USD", FEB_1),
        ("Second", "USD", FEB_2),
        ("Stored", None, None),
    ]
    counts = collect_tuples(store.read(SKILLS), "day", "skill", "count")
    assert counts == [
        (FEB_1, "dbt", None),
        (FEB_1, "go", 1),
        (FEB_1, "sql", 1),
        (FEB_2, "go", 1),
    ]
    assert collect_tuples(store.read(ingest.FEED_REJECTS), "page_id", "reason") == [
        (2, "position")
    ]


def test_incremental_ingest_matches_backfill(spark, store_with):
    store = store_with(INITIAL_TABLES)
    for snapshot in PAGES:
        ingest.ingest(store, make_df(spark, FEED_PAGES, [snapshot]), Tagger())
    assert_ingested(store)


def test_ingest_interrupted_between_writes_completes_on_rerun(
    spark, store_with, stop_after_tables
):
    store = store_with(INITIAL_TABLES)
    pages_df = make_df(spark, FEED_PAGES, PAGES * 2)
    with stop_after_tables(1):
        ingest.ingest(store, pages_df, Tagger())
    ingest.ingest(store, pages_df, Tagger())
    assert_ingested(store)


def test_strict_ingest_fails_without_writing(spark, store_with):
    store = store_with()
    with pytest.raises(ingest.RejectedListingError, match="page 2, element 1"):
        ingest.ingest(store, make_df(spark, FEED_PAGES, PAGES), Tagger(), strict=True)
    assert not data_files(store.root)


@pytest.mark.parametrize(("keep_days", "grain"), [(0, Grain.DAY), (3, Grain.MONTH)])
def test_catch_up_matches_sequential_cycles(
    spark, store_with, stop_after_tables, keep_days, grain
):
    rng = random.Random(keep_days)
    dates = [None, *(NOW.date() + timedelta(days=n) for n in (-9, -3, -1, 0, 5, 40))]
    postings = {f"board-{n}": ("Stored", rng.choice(dates)) for n in range(0, 70, 2)}
    times = sorted(
        NOW + timedelta(hours=hour) for hour in rng.sample(range(0, 480, 6), 30)
    )
    snapshots = [
        (time, rng.sample(range(60), rng.choice([0, 10, 30]))) for time in times
    ]
    snapshots[-1] = (times[-1], range(0, 60, 3))
    jobs = [
        job(external_id, title, scraped_at=day)
        for external_id, (title, day) in postings.items()
    ]
    store = store_with({JOBS: jobs}, grain)

    purge_counts, pages = Counter(), []
    for page_id, (time, ids) in enumerate(snapshots):
        title = f"Seen in {page_id}"
        pages.append((page_id, time, json.dumps([listing(n, title) for n in ids])))
        postings = {f"board-{n}": (title, time.date()) for n in ids} | postings
        cutoff = time.date() - timedelta(days=keep_days)
        expired_ids = [
            external_id
            for external_id, (_, day) in postings.items()
            if day and day < cutoff
        ]
        purge_counts.update(expired_ids)
        postings = {
            external_id: posting
            for external_id, posting in postings.items()
            if external_id not in expired_ids
        }

    def catch_up(batch):
        daily_cycle.run_cycles(
            store, make_df(spark, FEED_PAGES, batch), keep_jobs_days=keep_days
        )

    with stop_after_tables(1):
        catch_up(pages[:8])
    # Simulate late-arriving data: listings for snapshots in the retention window, except the
    # latest snapshot, arrive only after the last cycle has run.
    final_cutoff = times[-1].date() - timedelta(days=keep_days)
    late_pages = [row for row in pages[:-1] if row[1].date() >= final_cutoff]
    catch_up([(-row[0], row[1], "[]") if row in late_pages else row for row in pages])
    catch_up(pages)
    catch_up(pages)
    result_df = daily_cycle.get_postings_with_purge_counts(store)
    assert collect_tuples(
        result_df, "external_id", "title", "scraped_at", "times_purged"
    ) == sorted(
        (external_id, *posting, purge_counts[external_id])
        for external_id, posting in postings.items()
    )


def test_daily_cycle_matches_batch_ingest(spark, store_with):
    store = store_with(INITIAL_TABLES)
    daily_cycle.run_cycles(store, make_df(spark, FEED_PAGES, PAGES), Tagger())
    assert_ingested(store)


def test_late_arriving_page_is_counted_exactly_once(spark, store_with):
    store = store_with({JOBS: [job("board-purged", scraped_at=iso_date("2023-11-10"))]})
    on_time_pages = [
        page(2, "2024-02-01", listing("a", tags=["go"])),
        page(3, "2024-02-20", listing("b", "Listed later")),
    ]
    first_listing = listing("b", "First", tags=["go"])
    late_page = page(1, "2024-02-01", first_listing, listing("c"), listing("purged"))
    for batch in (on_time_pages, [late_page, late_page], [*on_time_pages, late_page]):
        daily_cycle.run_cycles(store, make_df(spark, FEED_PAGES, batch), Tagger())
    assert collect_tuples(store.read(JOBS), "external_id", "title", "scraped_at") == [
        ("board-a", "Clerk", FEB_1),
        ("board-b", "First", FEB_1),
        ("board-c", "Clerk", FEB_1),
    ]
    assert collect_tuples(store.read(SKILLS)) == [("go", "other", 2, FEB_1)]


def simulate_sequential_cycles(
    postings: dict, pages: list[tuple], keep_days: int
) -> list[tuple]:
    """Return postings and purge counts after simulating ingest and retention for each snapshot."""
    postings, purge_counts = dict(postings), Counter()
    for time in sorted({time for _, time, _ in pages}):
        for _, _, body in sorted(row for row in pages if row[1] == time):
            for item in json.loads(body):
                postings.setdefault(
                    f"board-{item['id']}", (item["position"], time.date())
                )
        cutoff = time.date() - timedelta(days=keep_days)
        for external_id in [
            external_id
            for external_id, (_, day) in postings.items()
            if day and day < cutoff
        ]:
            purge_counts[external_id] += 1
            del postings[external_id]
    return sorted(
        (external_id, *posting, purge_counts[external_id])
        for external_id, posting in postings.items()
    )


def collect_postings_with_purge_counts(store) -> list[tuple]:
    postings_df = daily_cycle.get_postings_with_purge_counts(store)
    return collect_tuples(
        postings_df, "external_id", "title", "scraped_at", "times_purged"
    )


def test_out_of_order_pages_and_snapshots_match_sequential_cycles(spark, store_with):
    rng, keep_days = random.Random(7), 4
    dates = [None, *(NOW.date() + timedelta(days=n) for n in (-9, -3, 0, 5, 18, 40))]
    postings = {f"board-{n}": ("Stored", rng.choice(dates)) for n in range(0, 220, 2)}
    jobs = [
        job(external_id, title, scraped_at=day)
        for external_id, (title, day) in postings.items()
    ]
    store = store_with({JOBS: jobs}, Grain.MONTH)
    pages = []
    for page_id in range(60):
        time = NOW + timedelta(hours=rng.randrange(0, 480, 8))
        listings = [
            listing(n, f"On page {page_id}") for n in rng.sample(range(200), 25)
        ]
        pages.append((page_id, time, json.dumps(listings)))
    rng.shuffle(pages)
    for batch in (pages[:30], pages[:58], pages):
        daily_cycle.run_cycles(
            store, make_df(spark, FEED_PAGES, batch), keep_jobs_days=keep_days
        )
        assert collect_postings_with_purge_counts(store) == simulate_sequential_cycles(
            postings, batch, keep_days
        )


def test_late_page_older_than_retention_period_corrects_postings(
    spark, store_with, stop_after_tables
):
    store = store_with(grain=Grain.MONTH)
    late_page = page(1, "2024-01-01", listing("gone"), listing("back"))
    on_time_pages = [
        page(2, "2024-02-20", listing("gone"), listing("back", "Old")),
        page(3, "2024-04-09"),
        page(4, "2024-04-10", listing("back", "New")),
    ]
    daily_cycle.run_cycles(store, make_df(spark, FEED_PAGES, on_time_pages))
    with pytest.raises(daily_cycle.MissingPageError, match="board-back .* page 4"):
        daily_cycle.run_cycles(store, make_df(spark, FEED_PAGES, [late_page]))
    assert collect_tuples(store.read(JOBS), "title") == [("Clerk",), ("Old",)]

    pages_df = make_df(spark, FEED_PAGES, [late_page, on_time_pages[-1]])
    with stop_after_tables(1):
        daily_cycle.run_cycles(store, pages_df)
    daily_cycle.run_cycles(store, pages_df)
    assert collect_postings_with_purge_counts(store) == [
        ("board-back", "New", iso_date("2024-04-10"), 1)
    ]


def make_retention_tables() -> dict:
    cutoff = at("2023-01-30T12:00")
    one_microsecond = timedelta(microseconds=1)
    retained_dates = [iso_date("2023-11-01"), iso_date("2030-01-01"), None]
    expired_dates = [iso_date("2023-10-31")]
    return {
        JOBS: [job(day, scraped_at=day) for day in retained_dates]
        + [job(day, "EXPIRED", scraped_at=day) for day in expired_dates],
        USAGE_LOGS: [log_row(1, time) for time in (cutoff, cutoff, NOW, None)]
        + [
            log_row(1, time, endpoint="EXPIRED")
            for time in (cutoff - one_microsecond, at("2001-01-01"))
        ],
        SKILLS: [("go", "other", 1, iso_date("2001-01-01"))],
        API_KEYS: [api_key(1)],
    }


@pytest.mark.parametrize("grain", [Grain.DAY, Grain.MONTH, Grain.ALL_TIME])
def test_retention_deletes_rows_strictly_before_cutoffs_and_is_idempotent(
    store_with, grain
):
    store = store_with(make_retention_tables(), grain)
    exempt_files = {
        table: data_files(store.location(table).uri) for table in (SKILLS, API_KEYS)
    }
    report_df = retention.apply_retention(store, NOW)
    assert collect_tuples(
        report_df, "table_name", "rows_before", "rows_deleted", "rows_after"
    ) == [
        ("api_keys", 1, 0, 1),
        ("api_usage_logs", 6, 2, 4),
        ("jobs", 4, 1, 3),
        ("skills", 1, 0, 1),
    ]
    reduced_size_df = report_df.filter("bytes_after < bytes_before")
    assert collect_tuples(reduced_size_df, "table_name") == [
        ("api_usage_logs",),
        ("jobs",),
    ]
    assert "EXPIRED" not in read_stored_text(store.root)
    assert exempt_files == {
        table: data_files(store.location(table).uri) for table in exempt_files
    }

    files = data_files(store.root)
    assert (
        retention.purge_jobs(store, NOW.date()) == retention.purge_logs(store, NOW) == 0
    )
    assert data_files(store.root) == files
    assert retention.purge_jobs(store, NOW.date(), keep_days=89) == 1
    assert retention.purge_logs(store, NOW, keep_days=0) == 2


def test_interrupted_retention_completes_on_rerun(store_with, stop_after_tables):
    store = store_with(make_retention_tables())
    with stop_after_tables(1):
        retention.apply_retention(store, NOW)
    assert collect_tuples(retention.apply_retention(store, NOW), "rows_after") == [
        (1,),
        (1,),
        (3,),
        (4,),
    ]
    assert "EXPIRED" not in read_stored_text(store.root)


def test_compaction_merges_only_fragmented_partitions(spark, store_with):
    store = store_with({USAGE_LOGS: [log_row(1, at("2024-01-01"))]})
    [unfragmented_file] = data_files(store.root)
    for _ in range(3):
        with store.update() as update:
            update.append(
                USAGE_LOGS,
                make_df(spark, USAGE_LOGS, [log_row(1, NOW), log_row(2, None)]),
            )
    rows = collect_tuples(store.read(USAGE_LOGS))
    compact(store, min_files=3)
    assert collect_tuples(store.read(USAGE_LOGS)) == rows
    assert len(data_files(store.root)) == 3 and unfragmented_file.exists()


def test_bulk_load_enforces_constraints_and_is_idempotent(
    spark, store_with, stop_after_tables
):
    new_key = {"id": 2, "key_hash": "made up", "email": ""}
    skill_role = {"skill": "go", "role": "other"}
    cases = [
        ("jobs", {"title": "No id"}, None),
        (
            "jobs",
            {"title": "No id", "external_id": None, "currency": None, "badge": 1},
            None,
        ),
        ("jobs", {"external_id": "a", "title": 7}, ["type title"]),
        ("jobs", {"external_id": "a"}, ["not_null title", "unique external_id"]),
        ("skills", {**skill_role, "day": "2024-02-01"}, ["unique skill,role,day"]),
        ("skills", {**skill_role, "day": "2024-02-30"}, ["type day"]),
        ("api_keys", new_key, None),
        ("api_keys", {**new_key, "id": 1}, ["unique id", "unique key_hash"]),
        ("api_usage_logs", {"endpoint": "/", "key_id": 1}, None),
        ("api_usage_logs", {"endpoint": "/", "key_id": 1}, None),
        ("api_usage_logs", {"endpoint": "/", "key_id": 2}, ["foreign_key key_id"]),
        ("Jobs", {"title": "A"}, ["unreadable "]),
        ("jobs", [], ["unreadable "]),
    ]
    rows = [
        (n, target, json.dumps(payload)) for n, (target, payload, _) in enumerate(cases)
    ]
    inserts_df = make_df(spark, PENDING_INSERTS, rows)
    store = store_with({API_KEYS: [api_key(1)], SKILLS: [("go", "other", 1, FEB_1)]})
    with stop_after_tables(4):
        bulk_load.load(store, inserts_df, NOW)
    assert set(collect_tuples(bulk_load.load(store, inserts_df, NOW), "offered")) == {
        (0,)
    }

    rejected = collect_tuples(
        store.read(bulk_load.REJECTED_INSERTS), "insert_id", "reasons"
    )
    assert [
        (n, [" ".join(reason.values()) for reason in reasons])
        for n, reasons in rejected
    ] == [(n, reasons) for n, (_, _, reasons) in enumerate(cases) if reasons]
    today = NOW.date()
    assert collect_tuples(store.read(JOBS), "currency", "scraped_at") == [
        (None, today),
        ("USD", today),
    ]
    assert collect_tuples(store.read(API_KEYS), "id", "created_at") == [
        (1, None),
        (2, NOW),
    ]
    assert (
        collect_tuples(store.read(USAGE_LOGS), "key_id", "method", "timestamp")
        == [(1, "GET", NOW)] * 2
    )


def test_registration_deduplicates_keys_and_stores_no_plaintext_secrets(
    spark, store_with, stop_after_tables
):
    # All keys and emails are synthetic test data.
    rows = [(1, "secret-a", ""), (2, "key-1", ""), (3, None, ""), (4, "secret-a", None)]
    rows += [
        (5, "secret-a", ""),
        (5, "secret-a", ""),
        (6, "secret-a", ""),
        (7, "secret-a ", ""),
    ]
    registrations_df = make_df(spark, REGISTRATIONS, rows)
    store = store_with({API_KEYS: [api_key(1)]})
    with stop_after_tables(1):
        keys.register_keys(store, registrations_df)
    keys.register_keys(store, registrations_df)
    registered = collect_tuples(
        store.read(API_KEYS), "id", "is_active", "request_count", "created_at"
    )
    assert registered == [(key_id, True, 0, None) for key_id in (1, 5, 7)]
    assert collect_tuples(store.read(keys.REJECTED_REGISTRATIONS), "id", "reason") == [
        (1, "id_taken"),
        (2, "key_taken"),
        (3, "missing_key"),
        (4, "missing_email"),
        (6, "key_repeated"),
    ]
    assert "secret" not in read_stored_text(store.root)


@pytest.mark.parametrize("published", [0, 1, 2])
def test_metering_does_not_double_count_requests(
    spark, store_with, stop_after_tables, published
):
    future_time = at("2025-01-01")
    existing_keys = [
        api_key(1),
        api_key(2, request_count=None, last_used=future_time),
        api_key(3, is_active=None),
    ]
    first_batch = [
        request(1, " key-1\n", elapsed_ms=-7.9),
        request(2, "key-1", "2024-01-31", status_code=500),
        request(3, "key-2", elapsed_ms=float("nan")),
        request(4, "key-3"),
        request(5, "KEY-1"),
    ]
    overlapping_batch = [*first_batch, *[request(6, "key-1", elapsed_ms=2.0**31)] * 2]
    store = store_with({API_KEYS: existing_keys})
    with stop_after_tables(published):
        metering.meter(store, make_df(spark, REQUESTS, first_batch))
    metering.meter(store, make_df(spark, REQUESTS, overlapping_batch))
    assert collect_tuples(store.read(API_KEYS), "id", "request_count", "last_used") == [
        (1, 3, at("2024-01-31")),
        (2, None, future_time),
        (3, 0, None),
    ]
    logs = collect_tuples(store.read(USAGE_LOGS), "key_id", "response_ms")
    assert logs == [(1, None), (1, -7), (2, None)]
    assert "key-" not in read_stored_text(store.root).lower()


def test_log_foreign_keys_are_set_to_null_before_api_keys_are_deleted(
    store_with, stop_after_tables
):
    existing_keys = [
        api_key(1),
        api_key(2, is_active=None),
        api_key(3, is_active=False),
    ]
    logs = [log_row(key_id, time) for key_id in (1, 2, 3, 3) for time in (NOW, None)]
    store = store_with({API_KEYS: existing_keys, USAGE_LOGS: logs})
    expected_key_ids = [(None,)] * 4 + [(1,), (1,), (2,), (2,)]
    with stop_after_tables(1):
        keys.delete_inactive_keys(store)
    assert collect_tuples(store.read(USAGE_LOGS), "key_id") == expected_key_ids
    keys.delete_inactive_keys(store)
    assert collect_tuples(store.read(USAGE_LOGS), "key_id") == expected_key_ids
    assert collect_tuples(store.read(API_KEYS), "id") == [(1,), (2,)]
