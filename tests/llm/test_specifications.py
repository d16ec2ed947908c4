"""Tests that corpus queries match their SQL specifications."""

import duckdb
import pytest

from skilltide.llm import queries
from skilltide.llm.specifications import load_specification
from tests.support import assert_same_rows, sample_tables_dir


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "jaccard_components",
        "leading_collocations",
        "nearest_vectors",
        "url_verdicts",
        "warc_round_trip",
    ],
)
def test_query_matches_specification_on_sample_tables(spark, name):
    data_dir = sample_tables_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_specification(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
