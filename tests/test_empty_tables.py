"""Tests that every query succeeds on empty tables and returns no rows or only zero metrics."""

from skilltide.plans.catalog import QUERIES
from skilltide.sources import schemas
from tests.support import collect_dicts, write_tables

EXPECTED_ROW_COUNTS = {
    "summary_stats": 1,
    "dashboard_refresh": 4,
    "store_load": 4,
    "retention_run": 4,
    "storage_report": 4,
}


def test_queries_handle_empty_tables(spark, check_each, tmp_path):
    tables = [
        table for table in vars(schemas).values() if isinstance(table, schemas.Table)
    ]
    tables_dir = write_tables(tmp_path, {table: [] for table in tables})

    def assert_only_zeros(query_name: str) -> None:
        result_df = QUERIES[query_name](spark, tables_dir)
        rows = collect_dicts(
            result_df.drop("rank", "bytes", "bytes_before", "bytes_after")
        )
        assert len(rows) == EXPECTED_ROW_COUNTS.get(query_name, 0)
        assert all(
            isinstance(value, str) or value == 0
            for row in rows
            for value in row.values()
        )

    check_each(assert_only_zeros, QUERIES)
