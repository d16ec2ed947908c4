"""Summary counts for the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(dataframes: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of several DataFrames in one query, returning ``(name, rows)`` for each."""
    counts = [
        df.agg(F.lit(name).alias("name"), F.count("*").alias("rows"))
        for name, df in dataframes.items()
    ]
    return reduce(DataFrame.union, counts)


def summary_counts(
    jobs: DataFrame, counts: DataFrame, keys: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return one row of all-time counts: postings, active keys, logged requests, unique skills."""
    dataframes = {
        "postings": jobs,
        "active_keys": keys.filter(F.col("is_active")),
        "logged_requests": logs,
        "skills_tracked": counts.select("skill").distinct(),
    }
    return row_counts(dataframes).agg(
        *(
            F.max(F.when(F.col("name") == name, F.col("rows"))).alias(name)
            for name in dataframes
        )
    )
