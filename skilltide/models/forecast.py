"""Forecast daily mentions per skill and role as a baseline level times a weekday factor.

Individual series are too sparse to show weekly seasonality, so the factors use market-wide totals.
The level is the interquartile mean of a series' recent days, which is robust to spikes. A run day
missing from a series counts as zero mentions; a day with no rows at all is excluded as an outage.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.operators.rankings import totals


def forecast(
    counts: DataFrame, history_end: date, horizon_days: int = 14, history_days: int = 28
) -> DataFrame:
    """Return a daily ``forecast`` after ``history_end`` for each series with recent data."""
    history_start = history_end - timedelta(days=history_days - 1)
    history = counts.filter(F.col("day").between(history_start, history_end))
    seasonality = F.broadcast(_weekday_factors(history))
    weekday = F.weekday("day")

    num_run_days = history.agg(F.count_distinct("day")).scalar().cast("int")
    zeros = F.array_repeat(F.lit(0.0), num_run_days - F.size("adjusted"))
    trim_count = F.floor(F.size("days") / 4).cast("int")
    trimmed = F.slice("days", trim_count + 1, F.size("days") - 2 * trim_count)
    levels = (
        history.withColumn("weekday", weekday)
        .join(seasonality, "weekday")
        .groupBy("skill", "role")
        .agg(F.collect_list(F.try_divide("count", "factor")).alias("adjusted"))
        .withColumn("days", F.sort_array(F.concat(zeros, "adjusted")))
        .withColumn(
            "level",
            F.aggregate(trimmed, F.lit(0.0), lambda acc, x: acc + x) / F.size(trimmed),
        )
    )

    forecast_dates = F.sequence(
        *(F.lit(history_end + timedelta(days=n)) for n in (1, horizon_days))
    )
    prediction = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return (
        levels.select("skill", "role", "level", F.explode(forecast_dates).alias("day"))
        .withColumn("weekday", weekday)
        .join(seasonality, "weekday", "left")
        .select(
            "skill", "role", "day", F.greatest(prediction, F.lit(0.0)).alias("forecast")
        )
    )


def with_actuals(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each forecast to its actual count, defaulting to 0 if there is none."""
    return forecasts.join(counts, ["skill", "role", "day"], "left").select(
        "skill", "role", "day", F.zeroifnull("count").alias("actual"), "forecast"
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's median volume divided by the mean of the medians (at most 7 rows)."""
    volumes = totals(history, "day").groupBy(F.weekday("day").alias("weekday"))
    factor = F.try_divide("volume", F.avg("volume").over(Window.partitionBy()))
    return volumes.agg(F.median("total").alias("volume")).select(
        "weekday", factor.alias("factor")
    )
