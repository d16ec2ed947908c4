"""End-to-end tests of the store lifecycle through the CLI."""

import json

import pytest

from skilltide.cli import main
from skilltide.sources.schemas import PENDING_INSERTS, REGISTRATIONS, REQUESTS
from tests.support import listing, request, collect_tuples, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[dict]:
        main(command.split())
        return [json.loads(record) for record in capsys.readouterr().out.splitlines()]

    return run_command


def write_landing_page(landing_dir, fetch_run: str, page_id: int, *elements) -> None:
    (landing_dir / fetch_run).mkdir(parents=True)
    (landing_dir / fetch_run / f"{page_id}.json").write_text(json.dumps(elements))


def test_ingests_raw_pages_ranks_skills_and_purges_expired_postings(run, tmp_path):
    store_args = f"--store {tmp_path}/store"
    feed_args = f"--format raw --input {tmp_path}"
    write_landing_page(
        tmp_path / "a", "20240130T020000Z", 1, listing(1, "SRE", tags=["go", "aws"])
    )
    write_landing_page(
        tmp_path / "b", "20240131T020000Z", 2, listing(2, "Clerk", tags=["go"])
    )
    write_landing_page(
        tmp_path / "c", "20240201T020000Z", 3, listing(3, "SRE", tags=["go"])
    )

    assert [table["bytes"] for table in run(f"init {store_args}")] == [0] * 4
    assert run(f"trending {store_args}") == [{"data": []}]
    [summary] = run(f"ingest {store_args} {feed_args}/a --source fair")
    assert (summary["day"], summary["postings"], summary["mentions"]) == (
        "2024-01-30",
        1,
        2,
    )
    run(f"daily-cycle {store_args} {feed_args}/b")
    run(f"stream ingest {store_args} {feed_args}/c --checkpoint {tmp_path}/checkpoint")

    [response] = run(f"trending {store_args} --as-of 2024-02-01 --role devops")
    assert response == {
        "data": [{"skill": "go", "count": 2}, {"skill": "aws", "count": 1}]
    }
    recent_jobs = run(
        f"query recent_jobs {tmp_path}/store --role devops --skill go --limit 5"
    )
    assert [posting["external_id"] for posting in recent_jobs] == ["board-3", "fair-1"]
    assert run(f"query recent_jobs {tmp_path}/store --skill cobol") == []

    assert run(f"purge jobs {store_args} --now 2024-02-01 --keep-jobs-days 1") == [
        {"deleted": 1}
    ]
    row_counts = {
        table["table_name"]: table["rows_after"]
        for table in run(f"cleanup {store_args}")
    }
    assert row_counts == {"jobs": 0, "skills": 4, "api_keys": 0, "api_usage_logs": 0}


def test_rejects_missing_store_and_zero_limit(run, tmp_path):
    with pytest.raises(SystemExit, match="there is no store"):
        run(f"trending --store {tmp_path}/typo")
    with pytest.raises(SystemExit, match="2"):
        run(f"trending --store {tmp_path} --limit 0")


def test_registers_meters_and_deletes_api_keys(run, spark, tmp_path):
    # The API keys and email address are synthetic.
    inactive_key = {"id": 2, "key_hash": "none", "email": "", "is_active": False}
    tables = {
        REGISTRATIONS: [(1, "key-1", "user@example.com")],
        PENDING_INSERTS: [(1, "api_keys", json.dumps(inactive_key))],
        REQUESTS: [request(1, "key-1"), request(2, "key-2")],
    }
    store_args = f"--store {tmp_path}/store"
    input_args = f"--input {write_tables(tmp_path, tables)}"
    run(f"init {store_args}")
    run(f"register-keys {store_args} {input_args}/registrations.parquet")
    run(f"load {store_args} {input_args}/pending_inserts.parquet")
    run(f"meter {store_args} {input_args}/requests.parquet")
    run(
        f"answer {store_args} {input_args}/requests.parquet --output {tmp_path}/responses"
    )
    run(f"delete-inactive-keys {store_args}")

    assert collect_tuples(spark.read.json(f"{tmp_path}/responses"), "status") == [
        (200,),
        (401,),
    ]
    run(f"--save-to {tmp_path}/report query usage_reconciliation {tmp_path}/store")
    [key] = spark.read.parquet(f"{tmp_path}/report").collect()
    assert (key.id, key.request_count, key.verdict) == (1, 1, "equal")
