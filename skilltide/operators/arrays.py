"""Explode expensive array expressions without recomputing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_non_null(
    df: DataFrame, array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode an array into ``output_col``, with one row per non-null element.

    For a plain ``explode``, the optimizer infers a non-empty filter and pushes it down, which
    evaluates the array two more times. It does not do this for ``explode_outer``.
    """
    return df.withColumn(output_col, F.explode_outer(array_col)).filter(
        F.col(output_col).isNotNull()
    )
