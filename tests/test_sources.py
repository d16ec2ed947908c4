"""Tests for readers, dictionaries, the shared checkpoint directory and the store."""

import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from skilltide import workspace
from skilltide.functions.roles import RoleRules
from skilltide.functions.vocabulary import Vocabulary
from skilltide.sources import dictionaries
from skilltide.sources.files import Location
from skilltide.sources.readers import read_input, read_table
from skilltide.sources.schemas import (
    FEED_PAGES,
    JOBS,
    SKILL_TERMS,
    SKILLS,
    USAGE_LOGS,
    Grain,
)
from skilltide.sources.storage import table_sizes
from skilltide.sources.store import ConstraintError, Store
from tests.support import (
    at,
    data_files,
    make_df,
    job,
    log_row,
    iso_date,
    sample_tables_dir,
    collect_tuples,
    write_tables,
)

PAGES = [
    (1, at("2024-01-30T02:00"), '[\n{"position": "A, \\"B\\""}]'),
    (2, at("2024-01-31"), "[]"),
]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_input_round_trips_through_each_format(spark, tmp_path, file_format):
    path = str(tmp_path / "pages")
    make_df(spark, FEED_PAGES, PAGES).write.save(
        path, file_format, header=True, escape='"'
    )
    assert collect_tuples(read_input(spark, path, FEED_PAGES, file_format)) == PAGES


def test_raw_reader_parses_page_id_and_timestamp_from_path(spark, tmp_path):
    for page_id, fetched_at, body in PAGES:
        folder = tmp_path / f"{fetched_at:%Y%m%dT%H%M%SZ}"
        folder.mkdir()
        (folder / f"{page_id}.json").write_text(body)
    assert collect_tuples(read_input(spark, str(tmp_path), FEED_PAGES, "raw")) == PAGES


def test_default_dictionaries_match_sample_tables(spark, tmp_path):
    for folder in (str(tmp_path), sample_tables_dir("sf0.001")):
        assert dictionaries.load_vocabulary(spark, folder) == Vocabulary()
        assert dictionaries.load_role_rules(spark, folder) == RoleRules()


def test_vocabulary_is_sorted_by_ordinal_and_not_truncated(spark, tmp_path):
    folder = write_tables(
        tmp_path, {SKILL_TERMS: [(f"t{n}", -n) for n in range(30_000)]}
    )
    matched_terms = dictionaries.load_vocabulary(spark, folder).found_in("description")
    jobs = make_df(spark, JOBS, [job(1, description="t0 t29999 t30000")])
    assert collect_tuples(jobs.select(matched_terms)) == [(["t29999", "t0"],)]


def test_rejects_dictionary_too_large_to_compile(spark, tmp_path):
    terms = [(f"t{n}", n) for n in range(dictionaries.MAX_ENTRIES + 1)]
    with pytest.raises(ValueError, match="custom_terms"):
        dictionaries.load_vocabulary(
            spark, write_tables(tmp_path, {SKILL_TERMS: terms})
        )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


def test_materialized_df_uses_checkpoint_dir_and_survives_source_deletion(
    spark, tmp_path
):
    df = workspace.materialize(
        read_table(spark, write_tables(tmp_path, {JOBS: [job(1)]}), JOBS)
    )
    (tmp_path / "jobs.parquet").unlink()
    assert collect_tuples(df, "external_id") == [("1",)]
    assert workspace.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_defaults_apply_only_to_missing_columns(spark):
    df = make_df(spark, JOBS, [job(1, currency=None)]).select("title", "currency")
    conformed = JOBS.conform(df, now=at("2024-01-30T23:59"))
    assert conformed.columns == JOBS.columns
    [values] = collect_tuples(conformed, "currency", "remote", "scraped_at")
    assert values == (None, False, iso_date("2024-01-30"))


def test_upsert_rewrites_only_affected_partitions(spark, store_with):
    days = [iso_date("2024-01-01"), iso_date("2024-01-02"), None]
    store = store_with({JOBS: [job(n, scraped_at=day) for n, day in enumerate(days)]})
    files_before = data_files(store.root)
    with store.update() as update:
        update.upsert(
            JOBS,
            make_df(spark, JOBS, [job(1, "Moved", scraped_at=iso_date("2024-01-03"))]),
        )
    assert collect_tuples(
        read_table(spark, store.root, JOBS), "external_id", "scraped_at"
    ) == [
        ("0", days[0]),
        ("1", iso_date("2024-01-03")),
        ("2", None),
    ]
    unchanged = {
        path.parent.name for path in files_before.keys() & data_files(store.root)
    }
    assert unchanged == {
        "period_day=2024-01-01",
        "period_day=__HIVE_DEFAULT_PARTITION__",
    }


@pytest.mark.parametrize("rows", [[job(1), job(1)], [job(1, title=None)]])
def test_constraint_violation_leaves_all_tables_unchanged(spark, store_with, rows):
    store = store_with()
    with pytest.raises(ConstraintError), store.update() as update:
        update.append(USAGE_LOGS, make_df(spark, USAGE_LOGS, [log_row(1, None)]))
        update.append(JOBS, make_df(spark, JOBS, rows))
    assert not data_files(store.root)


def test_recovery_restores_partition_lost_during_overwrite(
    spark, store_with, stop_after_tables
):
    day = iso_date("2024-01-30")
    store = store_with({SKILLS: [("go", "other", 1, day), ("sql", "other", 2, day)]})
    with stop_after_tables(0), store.update() as update:
        update.upsert(SKILLS, make_df(spark, SKILLS, [("go", "other", 5, day)]))
    shutil.rmtree(Path(store.location(SKILLS).uri, *store.partitions(SKILLS)))

    for mentions in (6, 7):
        with store.update() as update:
            update.upsert(
                SKILLS,
                make_df(spark, SKILLS, [(str(mentions), "other", mentions, day)]),
            )
    assert collect_tuples(store.read(SKILLS), "count") == [(2,), (5,), (6,), (7,)]


@pytest.mark.parametrize("published", [0, 1, 2])
def test_recovery_preserves_rows_appended_by_interrupted_update(
    spark, store_with, stop_after_tables, published
):
    store = store_with({JOBS: [job(1, "Old"), job(2, "Kept")]})
    with stop_after_tables(published), store.update() as update:
        update.upsert(JOBS, make_df(spark, JOBS, [job(1, "Changed")]))
        update.append(JOBS, make_df(spark, JOBS, [job(3, "Added")]))
        update.append(USAGE_LOGS, make_df(spark, USAGE_LOGS, [log_row(1, None)]))
    with store.update():
        assert collect_tuples(store.read(JOBS), "title") == [
            ("Added",),
            ("Changed",),
            ("Kept",),
        ]
        assert store.read(USAGE_LOGS).count() == 1


def test_recovery_publishes_all_staged_files_after_interrupted_move(
    spark, store_with, monkeypatch
):
    store = store_with({JOBS: [job("old")]})
    df = make_df(spark, JOBS, [job(n) for n in range(40)]).repartition(4)
    staged_files = []
    move_to = Location.move_to

    def fail_after_first_data_file(source: Location, target: Location) -> None:
        if source.uri.endswith(".snappy.parquet"):
            staged_files.append(Path(source.uri))
            if staged_files[0] != Path(source.uri):
                raise OSError("stopped on purpose")
        move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError
    ), store.update() as update:
        patch.setattr(Location, "move_to", fail_after_first_data_file)
        update.replace(JOBS, df)
    with store.update():
        assert collect_tuples(store.read(JOBS)) == collect_tuples(df)
    published_files = {path.name for path in data_files(store.location(JOBS).uri)}
    assert (
        len(staged_files) == 4
        and {path.name for path in staged_files} == published_files
    )


def test_emptied_partitions_are_skipped_until_repopulated(spark, store_with):
    old_jobs = [job(n, scraped_at=iso_date(f"2020-01-0{n}")) for n in (1, 2)]
    store = store_with({JOBS: old_jobs})
    with store.update() as update:
        assert update.delete_before(JOBS, iso_date("2024-01-01")) == 2
    assert store.partitions(JOBS) == store.read(JOBS).inputFiles() == []
    with store.update() as update:
        update.append(JOBS, make_df(spark, JOBS, old_jobs[:1]))
    assert store.partitions(JOBS) == ["period_day=2020-01-01"]
    with store.update() as update:
        assert update.delete_before(JOBS, iso_date("2024-01-01")) == 1


def test_create_preserves_existing_rows_and_rejects_schema_mismatch(store_with):
    store = store_with({JOBS: [job(1)]})
    store.create()
    store.create()
    assert store.read(JOBS).count() == 1
    with pytest.raises(ValueError, match="another schema"):
        store.create([replace(JOBS, schema=SKILLS.schema)])


def test_table_preserves_partition_grain_and_supports_external_location(
    spark, tmp_path
):
    external_locations = {"api_usage_logs": str(tmp_path / "logs")}
    for grain, time in ((Grain.MONTH, "2024-01-31T23:59"), (Grain.DAY, "2024-02-02")):
        store = Store(spark, str(tmp_path / "store"), grain, external_locations)
        with store.update() as update:
            update.append(
                USAGE_LOGS, make_df(spark, USAGE_LOGS, [log_row(1, at(time))])
            )
    partitions = {path.parent.name for path in data_files(tmp_path / "logs")}
    assert partitions == {"period_month=2024-01-01", "period_month=2024-02-01"}
    assert store.read_since(USAGE_LOGS, iso_date("2024-02-02")).count() == 1


def test_update_rejects_path_that_is_not_a_stored_table(spark, tmp_path):
    store = Store(spark, write_tables(tmp_path, {JOBS: [job(1)]}))
    with pytest.raises(
        ValueError, match="not a stored table"
    ), store.update() as update:
        update.replace(JOBS, make_df(spark, JOBS, []))


def test_table_sizes_count_only_data_files(store_with):
    store = store_with({JOBS: [job(1), job(2, scraped_at=iso_date("2024-01-01"))]})
    total_bytes = sum(data_files(store.root).values())
    assert collect_tuples(table_sizes(store), "rank", "table_name", "bytes") == [
        (1, "jobs", total_bytes),
        (2, "api_keys", 0),
        (3, "api_usage_logs", 0),
        (4, "skills", 0),
    ]
