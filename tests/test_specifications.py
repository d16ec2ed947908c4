"""Test that every query with a SQL specification matches its result exactly."""

from functools import partial

import pytest

from skilltide.plans.catalog import QUERIES
from skilltide.plans.specifications import SPECIFICATIONS
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    sample_tables_dir,
    run_sql_specification,
    write_tables,
)

QUERIES_WITH_SPECIFICATIONS = [name for name in QUERIES if name in SPECIFICATIONS]
QUERIES_WITH_SIZE_CHECKED_JOINS = (
    "authenticate_requests",
    "constraint_violations",
    "custom_vocabulary_backfill",
    "key_delete_set_null",
    "keys_register",
    "repost_groups",
    "skill_bundles",
    "skill_centrality",
    "stream_request_windows",
    "trending_requests_serve",
)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=0))


def assert_as_stated(spark, folder: str, name: str) -> None:
    expected = run_sql_specification(name, folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, folder), expected)


def test_queries_match_sql_on_sample_tables(spark, check_each):
    check_each(
        partial(assert_as_stated, spark, sample_tables_dir("sf0.01")),
        QUERIES_WITH_SPECIFICATIONS,
    )


def test_queries_match_sql_on_edge_cases(spark, check_each, odd_folder):
    check_each(
        partial(assert_as_stated, spark, odd_folder), QUERIES_WITH_SPECIFICATIONS
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_queries_match_sql_with_broadcast_disabled(spark, check_each, odd_folder):
    check_each(
        partial(assert_as_stated, spark, odd_folder), QUERIES_WITH_SIZE_CHECKED_JOINS
    )


def test_retention_report_row_counts_match_sql(spark):
    folder = sample_tables_dir("sf0.01")
    report = QUERIES["retention_run"](spark, folder).drop("bytes_before", "bytes_after")
    assert_same_rows(report, run_sql_specification("retained_row_counts", folder))
