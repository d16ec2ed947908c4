"""Time series over the daily ``(skill, role, day, count)`` rows. Missing days are not filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.text import contains_pattern
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.calendars import build_run_calendar
from skilltide.operators.rankings import filter_contains, totals


def daily_trend(counts: DataFrame, term: str, exact: bool = False) -> DataFrame:
    """Sum daily mentions across roles for the skills that contain ``term``, oldest day first."""
    return totals(filter_contains(counts, "skill", term, exact), "day").orderBy("day")


def weekly_trend(counts: DataFrame, term: str, exact: bool = False) -> DataFrame:
    """Sum mentions like :func:`daily_trend`, but per week starting on Monday.

    The first and last weeks may be partial.
    """
    week = F.trunc("day", "week").alias("week_start")
    return totals(filter_contains(counts, "skill", term, exact), week).orderBy(
        "week_start"
    )


def daily_trends(counts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Sum daily mentions per term, by substring (``total``) and exact match (``exact_total``)."""
    matches = [
        F.when(contains_pattern(F.col("skill"), F.lit(term)), term) for term in terms
    ]
    daily_totals = totals(counts, "skill", "day")
    exact_count = F.when(F.col("skill") == F.col("term"), F.col("total")).otherwise(0)
    return (
        explode_non_null(daily_totals, F.array(*matches).cast("array<string>"), "term")
        .groupBy("term", "day")
        .agg(F.sum("total").alias("total"), F.sum(exact_count).alias("exact_total"))
    )


def detect_spikes(
    counts: DataFrame, baseline_days: int = 28, threshold: int = 3
) -> DataFrame:
    """Find the days on which the absolute z-score of a skill's mentions exceeds ``threshold``.

    The baseline is the preceding ``baseline_days`` run days. A skill with no row on a run day has
    zero mentions, which may itself be flagged as a drop. The comparison uses integer arithmetic, so
    rounding error never flags a score exactly equal to the threshold.
    """
    n = baseline_days
    calendar = build_run_calendar(counts)
    skill_window = Window.partitionBy("skill").orderBy("day_no")
    # Zero-fill the gap after each row for as long as that row stays in the baseline window.
    fill_end = F.least(
        F.lead("day_no").over(skill_window) - 1, F.col("day_no") + n, "day_count"
    )
    series = (
        totals(counts, "skill", "day")
        .join(calendar, "day")
        .withColumn("days", F.sequence("day_no", fill_end))
        .select("skill", "total", F.posexplode("days").alias("age", "day_no"))
        .withColumn("total", F.when(F.col("age") == 0, F.col("total")).otherwise(0))
    )

    total = F.col("total").cast("decimal(16,0)")
    baseline_window = skill_window.rangeBetween(-n, -1)
    rolling_sums = series.withColumns(
        {
            "sum": F.zeroifnull(F.sum(total).over(baseline_window)),
            "squares": F.zeroifnull(F.sum(total * total).over(baseline_window)),
        }
    )
    deviation = n * total - F.col("sum")
    scaled_variance = n * F.col("squares") - F.col("sum") * F.col("sum")
    is_spike = deviation * deviation * (n - 1) > scaled_variance * (
        threshold * threshold * n
    )
    z_score = deviation.cast("double") / F.sqrt(
        scaled_variance.cast("double") * n / (n - 1)
    )
    return (
        rolling_sums.filter((F.col("day_no") > n) & (scaled_variance > 0) & is_spike)
        .join(calendar, "day_no")
        .select(
            "skill",
            "day",
            "total",
            (F.col("sum").cast("double") / n).alias("baseline"),
            z_score.alias("z_score"),
        )
    )
