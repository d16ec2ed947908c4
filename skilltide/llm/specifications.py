"""Reference SQL (DuckDB dialect) that tests use to verify the results of some corpus queries."""

from pathlib import Path


def load_specification(name: str) -> str:
    """Load the reference SQL for the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
