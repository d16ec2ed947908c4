"""Rankings over the daily ``(skill, role, day, count)`` series.

Null counts are treated as 0, names are grouped by exact match, and ties are broken by skill name.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.roles import ALL_ROLES
from skilltide.functions.text import contains_pattern
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.calendars import build_run_calendar

TRENDING_LOOKBACK_DAYS = 4
TRENDING_LIMIT = 15
DASHBOARD_LOOKBACK_DAYS = 30
DASHBOARD_LIMIT = 20
SKILLS_PER_ROLE = 8

# Options for the dashboard's role filter.
ROLE_OPTIONS = (
    ALL_ROLES,
    "Data Engineer",
    "ML Engineer",
    "Data Scientist",
    "Data Analyst",
    "Backend Engineer",
    "Frontend Engineer",
    "DevOps",
)


def lookback_start(as_of: date, days: int) -> date:
    """Return the start of a lookback window. Both ends are inclusive, so 4 days span five dates."""
    if days < 1:
        raise ValueError(f"the lookback must be at least 1 day, not {days}")
    return as_of - timedelta(days=days)


def within_lookback(
    df: DataFrame, as_of: date, days: int, column: str = "day"
) -> DataFrame:
    """Return rows dated on or after the lookback start, including those after ``as_of``."""
    return df.filter(F.col(column) >= lookback_start(as_of, days))


def filter_contains(
    df: DataFrame, column: str, term: str | None, exact: bool = False
) -> DataFrame:
    """Return rows whose ``column`` contains ``term``, ignoring case, or all rows if there is no term.

    For example, ``java`` also matches ``javascript``. With ``exact``, the value must equal the term.
    """
    if not term:
        return df
    value = F.col(column)
    return df.filter(value == term if exact else contains_pattern(value, F.lit(term)))


def totals(
    counts: DataFrame, *group_columns: Column | str, name: str = "total"
) -> DataFrame:
    """Sum ``count`` for each group into the column ``name``."""
    return counts.groupBy(*group_columns).agg(F.zeroifnull(F.sum("count")).alias(name))


def ranked(
    df: DataFrame, order_by: str, limit: int | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` by ``order_by`` descending, and keep the top ``limit`` skills."""
    if limit is not None and limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    sort_order = (F.desc(order_by), F.asc("skill"))
    if limit and not within:
        df = df.orderBy(*sort_order).limit(limit)
    df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*within).orderBy(*sort_order))
    )
    return df.filter(F.col("rank") <= limit) if limit and within else df


def trending(
    counts: DataFrame,
    as_of: date,
    lookback_days: int = TRENDING_LOOKBACK_DAYS,
    limit: int = TRENDING_LIMIT,
    role: str | None = None,
) -> DataFrame:
    """Return the top skills in the lookback window, ordered by mention volume rather than growth."""
    recent = filter_contains(
        within_lookback(counts, as_of, lookback_days), "role", role
    )
    return ranked(totals(recent, "skill", name="count"), "count", limit)


def trending_history(
    counts: DataFrame,
    lookback_days: int = TRENDING_LOOKBACK_DAYS,
    limit: int = TRENDING_LIMIT,
) -> DataFrame:
    """Return the trending skills as of each stored day, with their rank on the previous stored day."""
    daily = totals(counts, "skill", "day", name="count")
    as_of_dates = F.transform(
        F.sequence(F.lit(0), F.lit(lookback_days)),
        lambda offset: F.date_add("day", offset),
    )
    windowed = daily.withColumn("day", F.explode(as_of_dates)).join(
        build_run_calendar(counts), "day"
    )
    rolling_totals = totals(windowed, "day", "day_no", "skill", name="count")
    skill_window = Window.partitionBy("skill").orderBy("day_no")
    was_ranked = F.lag("day_no").over(skill_window) == F.col("day_no") - 1
    return ranked(rolling_totals, "count", limit, within=["day"]).select(
        F.col("day").alias("as_of"),
        "skill",
        "count",
        "rank",
        F.when(was_ranked, F.lag("rank").over(skill_window)).alias("previous_rank"),
    )


def top_skills_by_role_option(
    counts: DataFrame,
    options: Sequence[str] = ROLE_OPTIONS,
    limit: int = DASHBOARD_LIMIT,
) -> DataFrame:
    """Return the top skills for each role option, with ``bar_position`` ordered by ascending total."""
    matches = [
        F.when(
            F.lit(option == ALL_ROLES) | contains_pattern(F.col("role"), F.lit(option)),
            option,
        )
        for option in options
    ]
    by_option = explode_non_null(counts, F.array(*matches), "role_option")
    top_skills = ranked(
        totals(by_option, "role_option", "skill"), "total", limit, ["role_option"]
    )
    ascending_window = Window.partitionBy("role_option").orderBy("total", "skill")
    return top_skills.withColumn("bar_position", F.row_number().over(ascending_window))


def rank_skills_by_role(counts: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank each role's skills by total mentions, keeping only the top ``limit`` if given."""
    return ranked(totals(counts, "role", "skill"), "total", limit, within=["role"])


def role_matrix(
    counts: DataFrame, roles: Sequence[str], limit: int = SKILLS_PER_ROLE
) -> DataFrame:
    """Pivot the top skills of ``roles`` into one column per role.

    The limit applies before the pivot, so 0 means "not a top skill for this role", not "no mentions".
    """
    top_skills = rank_skills_by_role(counts.filter(F.col("role").isin(*roles)), limit)
    role_columns = [
        F.sum(F.when(F.col("role") == role, F.col("total")).otherwise(0)).alias(
            role.replace(" ", "_")
        )
        for role in roles
    ]
    return top_skills.groupBy("skill").agg(*role_columns)


def role_matrix_cells(counts: DataFrame, limit: int = SKILLS_PER_ROLE) -> DataFrame:
    """Return :func:`role_matrix` for all roles present, as zero-filled ``(skill, role, total)`` rows."""
    roles = counts.agg(F.collect_set("role")).scalar()
    totals_by_role = F.map_from_entries(
        F.collect_list(F.struct("role", "total"))
    ).alias("cells")
    skills = (
        rank_skills_by_role(counts, limit)
        .groupBy("skill")
        .agg(totals_by_role)
        .withColumn("roles", roles)
    )
    return explode_non_null(skills, "roles", "role").select(
        "skill", "role", F.zeroifnull(F.try_element_at("cells", "role")).alias("total")
    )
