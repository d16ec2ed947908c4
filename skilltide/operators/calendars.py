"""Number the days that have data, so that previous-day lookups can skip outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct ``day`` with its 1-based ``day_no`` and the total ``day_count``.

    With one row per date, the result is always small enough to sort in one task and broadcast.
    """
    day_window = Window.orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = df.select("day").distinct()
    return F.broadcast(
        days.withColumns(
            {
                "day_no": F.row_number().over(day_window),
                "day_count": F.count("*").over(full_window),
            }
        )
    )


def with_day_numbers(df: DataFrame) -> DataFrame:
    """Add the columns of :func:`build_run_calendar` to ``df``."""
    return df.join(build_run_calendar(df), "day")
