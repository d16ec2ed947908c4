"""Exact quantiles of discrete measures, without collecting a group's values in one place."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.workspace import materialize

# Sort values in log-scale bands, each about 1.6% wide, so no single task sorts an entire group.
_BANDS_PER_LOG_UNIT = 64


def cumulative_histogram(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, as input to the aggregates below.

    ``weight`` is the value's frequency, ``reached`` the cumulative count and ``size`` the group
    total. Equal values are counted before the shuffle. One window then runs over each band's
    values, and another over each group's bands, whose number is bounded by the numeric range.
    """
    band = F.floor(
        F.signum("value") * F.log1p(F.abs(F.col("value") * 1.0)) * _BANDS_PER_LOG_UNIT
    )
    # Wrap the group columns in a struct to make the join null-safe.
    histogram = materialize(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group_columns, F.col(value_column).alias("value"))
        .agg(F.count("*").alias("weight"))
        .withColumn("band", F.struct(*group_columns, band.alias("number")))
    )
    cumulative_window = Window.partitionBy(
        *(f"band.{name}" for name in group_columns)
    ).orderBy("band.number")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bands = histogram.groupBy("band").agg(F.sum("weight").alias("rows"))
    bands = bands.select(
        "band",
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("below"),
        F.sum("rows").over(group_window).alias("size"),
    )
    band_running_total = F.sum("weight").over(
        Window.partitionBy("band").orderBy("value")
    )
    joined = histogram.withColumn("reached", band_running_total).join(bands, "band")
    return joined.withColumn("reached", F.col("reached") + F.col("below")).drop(
        "band", "below"
    )


def nearest_rank(percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` % of the group at or below it."""
    return F.min(
        F.when(F.col("reached") * 100 >= F.col("size") * percent, F.col("value"))
    )


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate to the linearly interpolated value at position ``quantile * (size - 1)``."""
    position = (F.col("size") - 1) * quantile
    lower, upper = (
        F.min(F.when(F.col("reached") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
