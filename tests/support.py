"""Helpers for building test data and comparing results."""

import hashlib
import json
import os
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skilltide.plans.specifications import load_specification
from skilltide.sources.schemas import Table


def sample_tables_dir(scale: str) -> str:
    """Return the sample tables directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(text: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def iso_date(text: str) -> date:
    """Parse an ISO date string."""
    return date.fromisoformat(text)


def page(page_id: int, fetched_at: str, *elements) -> dict:
    """Build a feed page whose body is a JSON array of ``elements``."""
    return {
        "page_id": page_id,
        "fetched_at": at(fetched_at),
        "body": json.dumps(elements),
    }


def listing(listing_id, position: str = "Clerk", **fields) -> dict:
    """Build a job listing element for a feed page."""
    return {"id": listing_id, "position": position, **fields}


def job(external_id, title: str = "Clerk", **columns) -> dict:
    """Build a row for the jobs table."""
    return {"external_id": str(external_id), "title": title, **columns}


def api_key(key_id: int, **columns) -> dict:
    """Build an active, unused API key row with a synthetic secret (``key-<id>``) and email."""
    key_hash = hashlib.sha256(f"key-{key_id}".encode()).hexdigest()
    defaults = {"email": "user@example.com", "is_active": True, "request_count": 0}
    return {"id": key_id, "key_hash": key_hash, **defaults, **columns}


def request(
    request_id: int, presented_key: str | None, ts: str = "2024-01-30", **columns
) -> dict:
    """Build a trending-skills request that succeeds if its API key is accepted."""
    fields = {
        "endpoint": "/v1/skills/trending",
        "method": "GET",
        "status_code": 200,
        **columns,
    }
    return {
        "request_id": request_id,
        "presented_key": presented_key,
        "ts": at(ts),
        **fields,
    }


def log_row(key_id: int | None, timestamp: datetime | None, **columns) -> dict:
    """Build a usage log row."""
    return {"key_id": key_id, "timestamp": timestamp, "endpoint": "/a", **columns}


def has_whole_word(text: str, term: str) -> bool:
    """Check every position of the lowercased ``text`` for a whole-word match of ``term``."""
    padded = f" {text.lower()} "
    is_boundary = [
        not (character.isalnum() or character == "_") for character in padded
    ]
    return any(
        padded.startswith(term, start)
        and is_boundary[start - 1]
        and is_boundary[start + len(term)]
        for start in range(1, len(padded) - len(term))
    )


def make_arrow_table(table: Table, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the schema of ``table`` from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: list[dict | tuple]) -> DataFrame:
    """Build a DataFrame with the schema of ``table``."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(output_dir: Path, tables: dict[Table, list[dict | tuple]]) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def data_files(data_dir: Path | str) -> dict[Path, int]:
    """Map each Parquet part file under ``data_dir`` to its size in bytes."""
    return {
        path: path.stat().st_size for path in Path(data_dir).rglob("part-*.parquet")
    }


def read_stored_text(data_dir: Path | str) -> str:
    """Return all values in the Parquet files under ``data_dir`` as one string, to check for leaked data."""
    return str(
        [pq.ParquetFile(path).read().to_pylist() for path in data_files(data_dir)]
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts in their original order, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_shuffled_rows(df, *columns: str) -> int:
    """Run a query and count the rows written by shuffles that include any of ``columns``."""

    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_in_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        is_matching_shuffle = name == "Exchange" and not set(columns).isdisjoint(
            node.schema().fieldNames()
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_shuffle
            else 0
        )
        return row_count + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def run_sql_specification(name: str, data_dir: str) -> pa.Table:
    """Run a SQL specification in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(load_specification(name)).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, float rounding and JSON formatting."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    for (exact, floats), (expected_exact, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert exact == expected_exact
        assert floats == pytest.approx(expected_floats, rel=1e-9), exact
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _normalize_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    rows = []
    for row in table.to_pylist():
        if "item" in row:
            row["item"] = json.loads(row["item"], parse_int=float)
        floats = [row.pop(name) for name in list(row) if isinstance(row[name], float)]
        rows.append((json.dumps(row, sort_keys=True, default=str), floats))
    return sorted(rows)
