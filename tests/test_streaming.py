"""Test that streams converge to the batch result despite ordering, batching, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators.tagging import Tagger
from skilltide.plans.catalog import QUERIES
from skilltide.sources.readers import read_table, stream_input, table_path
from skilltide.sources.schemas import (
    API_KEYS,
    FEED_PAGES,
    JOBS,
    IDS_PER_RANGE,
    REGISTRATIONS,
    REQUESTS,
    SKILLS,
    USAGE_LOGS,
    Grain,
)
from skilltide.streaming import activation, ingest, listings, reports, usage
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows.feed_views import LEADERBOARD, LISTING_STATUS
from skilltide.workflows.ingest import FEED_REJECTS
from skilltide.workflows.keys import register_keys, revoke_keys
from tests.support import (
    api_key,
    make_arrow_table,
    assert_same_rows,
    at,
    data_files,
    make_df,
    listing,
    log_row,
    page,
    request,
    sample_tables_dir,
    run_sql_specification,
    read_stored_text,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def folder() -> str:
    return sample_tables_dir("sf0.01")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each batch to a file and run the streaming query, replaying the first batch once."""

    def run(table, batches, start_query) -> None:
        landing_dir = tmp_path / "landing"
        checkpoint_dir = tmp_path / "checkpoint"
        landing_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            pq.write_table(batch, landing_dir / f"{batch_id}.parquet")
            stream_df = stream_input(spark, str(landing_dir), table)
            query = start_query(stream_df, StreamOptions(str(checkpoint_dir)))
            query.awaitTermination()
            assert query.lastProgress.sources[0].endOffset.endswith(f"{batch_id}}}")
            if batch_id == 0:
                delete_last_commit(checkpoint_dir)

    return run


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the last commit file to simulate a crash between writing and committing a batch."""
    last_commit = max(checkpoint_dir.glob("commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_out_of_order_batches(folder: str, table) -> list:
    """Split a sample table into three randomly ordered batches with 20% of its rows duplicated."""
    rows = pq.read_table(table_path(folder, table))
    rng = random.Random(0)
    indices = [*range(len(rows)), *rng.sample(range(len(rows)), len(rows) // 5)]
    rng.shuffle(indices)
    return [rows.take(indices[batch_id::3]) for batch_id in range(3)]


def test_ingest(store_with, deliver, folder):
    store = store_with(grain=Grain.MONTH)
    store.import_tables(folder, [JOBS, SKILLS])
    deliver(
        FEED_PAGES,
        make_out_of_order_batches(folder, FEED_PAGES),
        lambda pages, options: ingest.start_ingest(pages, store, Tagger(), options),
    )
    assert_same_rows(store.read(JOBS), run_sql_specification("jobs_insert_new", folder))
    assert_same_rows(
        store.read(SKILLS),
        run_sql_specification("skills_upsert", folder).select(SKILLS.columns),
    )
    assert_same_rows(
        store.read(FEED_REJECTS), run_sql_specification("feed_rejects", folder)
    )


def test_leaderboard(store_with, deliver, folder):
    store = store_with()
    deliver(
        FEED_PAGES,
        make_out_of_order_batches(folder, FEED_PAGES),
        lambda pages, options: listings.start_leaderboard(
            pages, store, Vocabulary(), options
        ),
    )
    assert_same_rows(
        store.read(LEADERBOARD), run_sql_specification("stream_trending_skills", folder)
    )


def test_listing_status(store_with, deliver, folder):
    store = store_with()
    deliver(
        FEED_PAGES,
        make_out_of_order_batches(folder, FEED_PAGES),
        lambda pages, options: listings.start_listing_status(pages, store, options),
    )
    statuses = store.read(LISTING_STATUS).drop("last_page_id")
    assert_same_rows(statuses, run_sql_specification("stream_listing_status", folder))


def test_postings_missing_from_next_day_listings_are_closed(store_with, deliver):
    pages = [
        page(1, "2024-02-01"),
        page(2, "2024-02-01", listing("gone"), listing("stays")),
        page(3, "2024-02-02", listing("stays")),
        page(4, "2024-02-03"),
    ]
    store = store_with()
    deliver(
        FEED_PAGES,
        [make_arrow_table(FEED_PAGES, [page_row]) for page_row in pages],
        lambda pages, options: listings.start_listing_status(pages, store, options),
    )
    statuses = collect_tuples(
        store.read(LISTING_STATUS), "external_id", "sightings", "is_open"
    )
    assert statuses == [("board-gone", 1, False), ("board-stays", 2, True)]


@pytest.mark.parametrize(
    ("start", "table", "name"),
    [
        (usage.start_key_usage, usage.KEY_USAGE, "stream_key_usage"),
        (usage.start_request_log, usage.REQUEST_LOG, "stream_usage_log"),
        (usage.start_hourly_traffic, usage.HOURLY_TRAFFIC, "stream_request_windows"),
    ],
)
def test_request_streams(spark, store_with, deliver, folder, start, table, name):
    store = store_with()
    keys = read_table(spark, folder, API_KEYS)
    deliver(
        REQUESTS,
        make_out_of_order_batches(folder, REQUESTS),
        lambda requests, options: start(requests, keys, store, options),
    )
    assert_same_rows(
        read_table(spark, store.root, table), run_sql_specification(name, folder)
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_metering_picks_up_key_changes_and_rewrites_only_affected_partitions(
    spark, store_with, tmp_path
):
    idle_keys = [api_key(n * IDS_PER_RANGE) for n in (1, 2, 3)]
    store = store_with(
        {API_KEYS: [api_key(1), *idle_keys], USAGE_LOGS: [log_row(1, at("2024-01-30"))]}
    )
    files_before = data_files(store.root)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="0 seconds")
    query = usage.start_metering(
        stream_input(spark, str(landing_dir), REQUESTS), store, options
    )

    def write_and_process_batch(file_name: str, *requests: dict) -> None:
        pq.write_table(make_arrow_table(REQUESTS, list(requests)), tmp_path / file_name)
        (tmp_path / file_name).rename(landing_dir / file_name)
        query.processAllAvailable()

    try:
        write_and_process_batch("first", request(1, "key-1"), request(2, "key-2"))
        revoke_keys(store, [1])
        register_keys(store, make_df(spark, REGISTRATIONS, [(2, "key-2", "")]))
        write_and_process_batch(
            "second", request(3, "key-1"), *[request(4, "key-2", "2023-12-01")] * 2
        )
    finally:
        query.stop()
    assert collect_tuples(store.read(API_KEYS), "id", "request_count")[:2] == [
        (1, 1),
        (2, 1),
    ]
    assert collect_tuples(store.read(USAGE_LOGS), "key_id") == [(1,), (1,), (2,)]
    assert {
        path.parent.name for path in files_before.keys() - data_files(store.root)
    } == {"id_range=0"}


def test_key_activation_handles_early_requests_and_late_registration_with_lower_id(
    spark, store_with, tmp_path
):
    # All keys and emails are synthetic.
    early = request(1, " new-a", "2024-01-20T00:00:01.9")
    late = request(2, "new-a", "2024-01-22")
    failed = request(3, "new-a", "2024-01-20", status_code=500)
    superseded_registration = (9, "new-a", "", None, at("2024-01-21"))
    batches = [
        ([superseded_registration, (8, "key-1", "")], [early, request(4, "new-b")]),
        ([], [late, early]),
        (
            [
                (5, "new-a", "", None, at("2024-01-20")),
                (6, "new-b", ""),
                (7, "new-c", ""),
            ],
            [failed],
        ),
    ]
    store = store_with()
    keys = make_df(spark, API_KEYS, [api_key(1)])
    states = []
    for batch_id, batch in enumerate(batches):
        streams = []
        for table, rows in zip((REGISTRATIONS, REQUESTS), batch):
            (tmp_path / table.name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                tmp_path / table.name / f"{batch_id}.parquet",
            )
            streams.append(stream_input(spark, str(tmp_path / table.name), table))
        options = StreamOptions(str(tmp_path / "checkpoint"))
        activation.start_key_activation(
            *streams, keys, store, options
        ).awaitTermination()
        if batch_id == 0:
            delete_last_commit(tmp_path / "checkpoint")
        activation_df = store.read(activation.KEY_ACTIVATION)
        states.append(
            collect_tuples(activation_df, "id", "calls", "seconds_to_success")
        )
    assert states == [
        [(9, 0, None)],
        [(9, 1, 86_400)],
        [(5, 3, 1), (6, 1, None), (7, 0, None)],
    ]
    assert "new-" not in read_stored_text(store.root)


def test_reports_pick_up_key_changes_without_reauthenticating_requests(
    spark, store_with, tmp_path
):
    # All keys and emails are synthetic.
    key_store = store_with({API_KEYS: [api_key(1)]})
    store = store_with()
    registrations = [(2, "key-2", "")]
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="100 milliseconds")

    def write_batch(table, file_name: str, rows: list) -> None:
        (tmp_path / table.name).mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), tmp_path / file_name)
        (tmp_path / file_name).rename(tmp_path / table.name / file_name)

    early_requests = [request(1, "key-1"), request(2, "key-2")]
    later_requests = [
        request(3, "key-1", "2024-01-30T01"),
        request(4, "key-2", "2024-01-30T02"),
    ]
    write_batch(REGISTRATIONS, "first", registrations)
    write_batch(REQUESTS, "first", early_requests)
    inputs = [
        stream_input(spark, str(tmp_path / t.name), t)
        for t in (REGISTRATIONS, REQUESTS)
    ]
    with reports.running_reports(*inputs, key_store, store, options) as streams:
        for stream in streams:
            stream.processAllAvailable()
        revoke_keys(key_store, [1])
        register_keys(key_store, make_df(spark, REGISTRATIONS, registrations))
        write_batch(REQUESTS, "second", early_requests + later_requests)
        for stream in streams:
            stream.processAllAvailable()
    expected = [
        ("activation", "2", 2),
        *(("log", key_id, 1) for key_id in "12"),
        *(
            ("refused", f"2024-01-30 0{hour}", count)
            for hour, count in enumerate((1, 1, 0))
        ),
        *(("usage", key_id, 1) for key_id in "12"),
    ]
    assert collect_tuples(reports.get_report_metrics(store)) == expected

    revoke_keys(key_store, [2])
    reports.run_reports(
        *inputs, key_store, store, StreamOptions(str(tmp_path / "lost checkpoint"))
    )
    assert collect_tuples(reports.get_report_metrics(store)) == expected
    assert "key-" not in read_stored_text(store.root)


def test_reports_do_not_collect_key_hashes_to_driver_for_large_batches(
    spark, tmp_path, broadcast_sizes
):
    # All keys and emails are synthetic. Mix stored, newly registered and unknown keys, with one hot key.
    num_keys = 14_000
    creation_times = [at("2020-01-01"), None, *[at("2024-01-01")] * 8]
    presented_keys = [
        *(f"key-{n}" for n in range(2 * num_keys + 100)),
        *["key-1", None] * 2000,
    ]
    requests = [
        request(2 * n + is_late, key, day)
        for n, key in enumerate(presented_keys)
        for is_late, day in enumerate(("2024-01-23", "2024-01-25"))
    ]
    tables = {
        API_KEYS: [
            api_key(n, created_at=creation_times[n % 10]) for n in range(num_keys)
        ],
        REGISTRATIONS: [
            (n, f"key-{n}", "new@example.com")
            for n in range(num_keys - 5, 2 * num_keys)
        ],
        REQUESTS: requests + requests[:100],
    }
    folder = write_tables(tmp_path, tables)
    result = QUERIES["stream_key_changes"](spark, folder)
    assert_same_rows(result, run_sql_specification("stream_key_changes", folder))
    # The total broadcast size across all streams and batches is less than one copy of every hash.
    assert sum(broadcast_sizes) < 64 * 2 * num_keys
