"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_tables_dir

DOCUMENT_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in names})


def load_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a sample table as a list of dicts."""
    return pq.read_table(f"{sample_tables_dir(scale)}/{name}.parquet").to_pylist()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def random_words(rng: random.Random, length: int, vocabulary: int = 2000) -> list[str]:
    """Generate ``length`` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]
