"""Export API results and dashboard data to files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.roles import ALL_ROLES
from skilltide.functions.text import escape_pattern
from skilltide.operators import rankings, trends
from skilltide.sources.schemas import Table
from skilltide.sources.store import ALL_TIME_PARTITION, Store
from skilltide.workspace import materialize

# Dashboard labels for the summary counts.
_SUMMARY_LABELS = {
    "postings": "jobs",
    "logged_requests": "requests",
    "skills_tracked": "skills",
}


def write_records(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to a new directory as JSON records, including nulls, and read them back."""
    df.write.json(output_dir, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(output_dir, mode="FAILFAST")


def build_dashboard_panels(
    summary: DataFrame,
    recent_counts: DataFrame,
    role: str = ALL_ROLES,
    tracked_skill: str | None = None,
) -> dict[str, DataFrame]:
    """Build a DataFrame for each panel from the summary counts and recent daily counts.

    ``tracked_skill`` selects the skill for the trend and defaults to the top-ranked one. ``role``
    filters only the top skills; the trend and the matrix cover all roles.
    """
    top_skills = materialize(
        rankings.top_skills_by_role_option(recent_counts, [role]).drop("role_option")
    )
    if tracked_skill is None and (
        top_row := top_skills.filter(F.col("rank") == 1).first()
    ):
        tracked_skill = top_row.skill
    trend = trends.daily_trend(
        recent_counts, escape_pattern(tracked_skill or "")
    ).select(F.lit(tracked_skill).cast("string").alias("skill"), "day", "total")
    return {
        "summary": summary,
        "top": top_skills,
        "trend": trend.filter(F.col("skill").isNotNull()),
        "matrix": rankings.role_matrix_cells(recent_counts),
    }


def publish_panels(
    panels: Mapping[str, DataFrame], output: Store
) -> dict[str, DataFrame]:
    """Overwrite each panel's table in ``output`` and read it back."""
    tables = [Table(name, df.schema) for name, df in panels.items()]
    with output.update() as update:
        for table in tables:
            # Specify the partition so that even an empty panel writes a file with its schema.
            update.replace(table, panels[table.name], [ALL_TIME_PARTITION])
    return {table.name: output.read(table) for table in tables}


def to_long_format(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into a long-format DataFrame of ``(panel, label, series, value)``."""
    summary = panels["summary"].withColumnsRenamed(_SUMMARY_LABELS)
    long_panels = {
        "summary": summary.unpivot([], None, "label", "value").select(
            "label", F.lit(""), "value"
        ),
        "top": panels["top"].select("skill", F.lit(""), "total"),
        "trend": panels["trend"].select("skill", F.col("day").cast("string"), "total"),
        "matrix": panels["matrix"].select("skill", "role", "total"),
    }
    labelled_panels = [df.select(F.lit(name), "*") for name, df in long_panels.items()]
    return reduce(DataFrame.union, labelled_panels).toDF(
        "panel", "label", "series", "value"
    )
