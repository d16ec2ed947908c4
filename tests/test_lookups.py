"""Tests that a job's reads, shuffles and state scale with batch size rather than store size."""

import json
import threading
from collections.abc import Callable
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skilltide.operators import inserts
from skilltide.operators.tagging import Tagger
from skilltide.plans.catalog import QUERIES
from skilltide.session import overriding
from skilltide.sources import staging
from skilltide.sources.key_index import KeyIndex
from skilltide.sources.schemas import (
    API_KEYS,
    DEFAULT_GRAIN,
    FEED_PAGES,
    JOBS,
    PENDING_INSERTS,
    IDS_PER_RANGE,
    REQUESTS,
    SKILLS,
    STORED_TABLES,
    USAGE_LOGS,
)
from skilltide.streaming.activation import WAITING_CALLS
from skilltide.workflows import daily_cycle, keys, ledgers, retention, trickle
from skilltide.workflows.compaction import compact
from skilltide.workflows.ledgers import register_new_requests, define_ledger
from skilltide.workflows.metering import meter
from skilltide.workspace import materialize
from tests.support import (
    api_key,
    make_arrow_table,
    at,
    data_files,
    make_df,
    job,
    listing,
    iso_date,
    page,
    request,
    count_shuffled_rows,
    read_stored_text,
    collect_tuples,
)

DAY = iso_date("2024-01-30")


def measure_bytes_read(spark, action: Callable[[], object]) -> int:
    """Return file bytes read by ``action``. Disables vectored reads, which Hadoop doesn't count."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = statistics.getLong("bytesRead")
    with overriding(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return statistics.getLong("bytesRead") - bytes_before


def populate_store(store, table, size: int, **columns):
    """Overwrite ``table`` with ``size`` rows derived from an ``id`` range and return ``store``."""
    with store.update() as update:
        update.replace(
            table, store.spark.range(size).withColumns(columns), regroup=True
        )
    return store


def test_small_batch_reads_similar_bytes_with_10x_postings(spark, store_with):
    listings = [listing(n) for n in (17, 54_321, 99_999, "new", 5_000_000)]
    pages_df = make_df(spark, FEED_PAGES, [page(1, "2024-02-01", *listings)])
    bytes_read = []
    posting_columns = {
        "external_id": F.concat(F.lit("board-"), "id"),
        "title": F.lit("Stored"),
    }
    for size in (100_000, 1_000_000):
        store = populate_store(
            store_with(), JOBS, size, scraped_at=F.lit(DAY), **posting_columns
        )
        store.indexed_near(JOBS, make_df(spark, JOBS, []).select("external_id"))
        bytes_read.append(
            measure_bytes_read(
                spark,
                lambda: trickle.ingest_pages_incrementally(store, pages_df, Tagger()),
            )
        )
        inserted_df = store.read_since(JOBS, iso_date("2024-02-01"))
        assert collect_tuples(inserted_df, "external_id") == [
            ("board-5000000",),
            ("board-new",),
        ]
    assert bytes_read[1] < 1.5 * bytes_read[0]


def test_daily_cycle_reads_similar_bytes_with_10x_postings(spark, store_with):
    daily_pages = [
        page(n, f"2024-02-0{n}", listing(54_321), listing(f"new {n}")) for n in (1, 2)
    ]
    posting_columns = {
        "external_id": F.concat(F.lit("board-"), "id"),
        "title": F.lit("Stored"),
    }
    pages_df = make_df(spark, FEED_PAGES, daily_pages[1:])
    bytes_read = []
    for size in (100_000, 1_000_000):
        store = populate_store(
            store_with(), JOBS, size, scraped_at=F.lit(DAY), **posting_columns
        )
        store.indexed_near(JOBS, make_df(spark, JOBS, []).select("external_id"))
        daily_cycle.run_cycles(store, make_df(spark, FEED_PAGES, daily_pages[:1]))
        bytes_read.append(
            measure_bytes_read(spark, lambda: daily_cycle.run_cycles(store, pages_df))
        )
        inserted_df = store.read_since(JOBS, iso_date("2024-02-01"))
        assert collect_tuples(inserted_df, "external_id") == [
            ("board-new 1",),
            ("board-new 2",),
        ]
    assert bytes_read[1] < 1.5 * bytes_read[0]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_bulk_index_join_does_not_shuffle_stored_ids(spark, store_with):
    store = populate_store(store_with(), JOBS, 3000, external_id=F.col("id"))
    incoming_df = materialize(
        spark.range(0, 6000, 5).selectExpr("string(id) AS external_id")
    )
    joined_df = incoming_df.join(
        store.indexed_near(JOBS, incoming_df), "external_id", "left"
    )
    assert count_shuffled_rows(joined_df, "external_id") == 1200
    assert joined_df.filter(F.isnull("scraped_at")).count() == 600
    assert not spark.catalog.listTables()


def test_index_stays_in_sync_and_adds_buckets(
    spark, store_with, stop_after_tables, monkeypatch
):
    existing_jobs = [
        job("EXPIRED", scraped_at=iso_date("2020-01-01")),
        job("kept", scraped_at=DAY),
        job("undated"),
    ]
    new_jobs = [job(n, scraped_at=DAY) for n in range(3)]
    store = store_with({JOBS: existing_jobs})
    ids_df = make_df(spark, JOBS, existing_jobs + new_jobs).select("external_id")

    def assert_index_in_sync(expected_count: int) -> None:
        with store.update():
            entries = collect_tuples(store.indexed_near(JOBS, ids_df))
        assert entries == collect_tuples(store.read(JOBS), "external_id", "scraped_at")
        assert len(entries) == expected_count

    assert_index_in_sync(3)
    with stop_after_tables(1), store.update() as update:
        update.append(JOBS, make_df(spark, JOBS, new_jobs))
    assert_index_in_sync(6)
    retention.purge_jobs(store, DAY)
    compact(store, [JOBS], min_files=2)
    assert_index_in_sync(5)
    assert "EXPIRED" not in read_stored_text(store.root)
    monkeypatch.setattr("skilltide.sources.key_index.KEYS_PER_BUCKET", 50)
    assert_index_in_sync(5)
    assert KeyIndex.stored_at(store.location(JOBS), JOBS).buckets > 4


def test_small_load_reads_only_referenced_date_and_id_partitions(spark, store_with):
    skill_counts = [("go", "other", 1, day) for day in (DAY, iso_date("2023-01-01"))]
    store = store_with(
        {API_KEYS: [api_key(1), api_key(IDS_PER_RANGE)], SKILLS: skill_counts}
    )
    store.create()
    # Corrupt the partitions that should be pruned so that reading them fails the test.
    for path in data_files(store.root):
        if path.parent.name in ("id_range=1", "period_month=2023-01-01"):
            path.write_text("not Parquet")
    pending_inserts = [
        ("api_usage_logs", {"endpoint": "/", "key_id": key_id}) for key_id in (1, 2)
    ]
    pending_inserts += [
        ("skills", {"skill": "go", "role": role, "day": str(DAY)})
        for role in ("other", "")
    ]
    rows = [
        (n, target, json.dumps(payload))
        for n, (target, payload) in enumerate(pending_inserts)
    ]
    pq.write_table(
        make_arrow_table(PENDING_INSERTS, rows), f"{store.root}/pending_inserts.parquet"
    )
    for violations_df in (
        inserts.find_violations(
            make_df(spark, PENDING_INSERTS, rows), STORED_TABLES, store.taken
        ),
        QUERIES["constraint_violations"](spark, store.root),
    ):
        assert collect_tuples(violations_df, "insert_id", "rule") == [
            (1, "foreign_key"),
            (2, "unique"),
        ]


@pytest.mark.parametrize(
    "table", [USAGE_LOGS, WAITING_CALLS], ids=lambda table: table.name
)
def test_two_key_lookup_skips_most_of_key_column(spark, store_with, table):
    key_column = table.searched_by
    size = 2 * max(table.group_rows, 200_000)
    key_expr = F.xxhash64(F.col("id") % 100_000)
    key_expr = key_expr if table is USAGE_LOGS else F.sha2(key_expr.cast("string"), 256)
    store = populate_store(store_with(), table, size, **{key_column: key_expr})
    matched_df = store.find(
        table, spark.range(2).select(key_expr.alias(key_column))
    ).select(key_column)
    full_scan_bytes = measure_bytes_read(
        spark, store.read(table).agg(F.max(key_column)).collect
    )
    assert measure_bytes_read(spark, matched_df.collect) < full_scan_bytes / 4
    assert matched_df.count() == len(range(0, size, 100_000)) * 2


def test_bulk_lookup_broadcasts_few_bytes_per_digest(
    spark, store_with, broadcast_sizes
):
    digest = F.sha2(F.col("id").cast("string"), 256)
    store = populate_store(
        store_with(), WAITING_CALLS, 100_000, key_hash=digest, status_code=F.col("id")
    )
    matched_df = store.find(
        WAITING_CALLS, spark.range(90_000, 110_000).select(digest.alias("key_hash"))
    )
    assert collect_tuples(matched_df, "status_code") == [
        (n,) for n in range(90_000, 100_000)
    ]
    assert sum(broadcast_sizes) < 5 * 20_000
    assert count_shuffled_rows(matched_df, "status_code") < 10_000 + 0.02 * 90_000


def test_large_batch_is_metered_without_broadcasting_keys(
    spark, store_with, broadcast_sizes
):
    # All API keys are synthetic.
    store = store_with({API_KEYS: [api_key(n) for n in range(15_000)]})
    meter(
        store,
        make_df(spark, REQUESTS, [request(n, f"key-{n // 2}") for n in range(40_000)]),
    )
    assert collect_tuples(store.read(API_KEYS), "id", "request_count") == [
        (n, 2) for n in range(15_000)
    ]
    assert sum(broadcast_sizes) < 5 * 20_000


def test_purge_spark_job_count_does_not_grow_with_expired_days(spark, store_with):
    postings = [job(n, scraped_at=DAY - timedelta(days=n)) for n in range(30)]
    sc, spark_job_counts = spark.sparkContext, []
    for expired_days in (1, 29):
        store = store_with({JOBS: postings}, DEFAULT_GRAIN)
        sc.setLocalProperty("spark.jobGroup.id", store.root)
        assert (
            retention.purge_jobs(store, DAY, keep_days=29 - expired_days)
            == expired_days
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark_job_counts.append(len(sc.statusTracker().getJobIdsForGroup(store.root)))
        [path] = data_files(store.root)
        days = pq.ParquetFile(path).read()["scraped_at"].to_pylist()
        assert days == sorted(days)
    assert 0 < spark_job_counts[1] <= spark_job_counts[0]


def test_ledger_uses_less_than_one_bit_per_request_and_detects_late_duplicates(
    spark, store_with
):
    store = store_with(grain=DEFAULT_GRAIN)
    ledger = define_ledger("handled")
    ids_df = spark.range(-1000, 199_000).filter("id != 63").toDF("request_id")
    requests_df = REQUESTS.conform(
        ids_df.withColumn("ts", F.timestamp_seconds(F.col("request_id") * 10))
    )
    with store.update() as update:
        assert (
            register_new_requests(store, update, ledger, requests_df).count() == 199_999
        )
    assert sum(data_files(store.root).values()) < 199_999 / 8

    epoch = at("1970-01-01")
    late_requests = [
        request(n, None) | {"ts": epoch + timedelta(seconds=n * 10)}
        for n in (-1, 62, 63, 127)
    ]
    late_requests += [request(n, None) for n in (-(2**63), 2**63 - 1)]
    for expected in ([(-(2**63),), (63,), (2**63 - 1,)], []):
        with store.update() as update:
            new_requests_df = register_new_requests(
                store, update, ledger, make_df(spark, REQUESTS, late_requests * 2)
            )
            assert collect_tuples(new_requests_df, "request_id") == expected


def test_full_rows_are_shuffled_only_for_duplicate_request_ids(
    spark, store_with, monkeypatch
):
    # All API keys are synthetic. 100 requests are duplicated, and one hot ID is 20% of the rows.
    requests = [
        request(n, f"key-{n}") for n in (*range(10_000), *range(100), *[7] * 2500)
    ]
    store, shuffled_row_counts = store_with(), []

    def materialize_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df, "key_hash"))
        return materialize(df)

    monkeypatch.setattr(ledgers, "materialize", materialize_spy)
    with store.update() as update:
        new_requests_df = register_new_requests(
            store, update, define_ledger("handled"), make_df(spark, REQUESTS, requests)
        )
        assert collect_tuples(new_requests_df, "request_id") == [
            (n,) for n in range(10_000)
        ]
    assert 100 <= sum(shuffled_row_counts) < 1000


@pytest.mark.parametrize("deliveries", [0, 1, 2])
def test_requests_with_null_or_shared_ids_are_deduplicated_only_if_equal(
    spark, store_with, deliveries
):
    # All API keys are synthetic.
    distinct_requests = [
        request(n, key) for n in (None, 1) for key in (None, "", "key-1")
    ]
    distinct_requests += [request(2, "key-1", status_code=code) for code in (None, 200)]
    requests = [
        *distinct_requests,
        request(1, " key-1 "),
        request(3, "key-1"),
    ] * deliveries
    store = store_with()
    with store.update() as update:
        new_requests_df = register_new_requests(
            store, update, define_ledger("handled"), make_df(spark, REQUESTS, requests)
        )
        ids = [
            request_id
            for (request_id,) in collect_tuples(new_requests_df, "request_id")
        ]
    assert ids == ([None, None, None, 1, 1, 1, 2, 2, 3] if deliveries else [])


def test_snapshot_never_reads_partially_written_table(store_with, monkeypatch):
    store = store_with({API_KEYS: [api_key(1), api_key(2)]})
    read_attempts = []

    def read_with_concurrent_write(stored_df):
        read_attempts.append(stored_df)
        if len(read_attempts) == 1:
            keys.revoke_keys(store, [1])
        return stored_df.filter("is_active").select("id")

    assert collect_tuples(store.snapshot(API_KEYS, read_with_concurrent_write)) == [
        (2,)
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(staging, "_moves", lambda *_: 1 / 0)
        keys.revoke_keys(store, [1])
    with monkeypatch.context() as patch, pytest.raises(
        TimeoutError, match="being rewritten"
    ):
        patch.setattr("skilltide.sources.store.PATIENCE_SECONDS", 0)
        store.snapshot(API_KEYS, read_with_concurrent_write)
    recovery_timer = threading.Timer(
        0.5, staging.finish_interrupted, (store.spark, store.root)
    )
    recovery_timer.start()
    assert collect_tuples(store.snapshot(API_KEYS, read_with_concurrent_write)) == [
        (2,)
    ]
    recovery_timer.join()
