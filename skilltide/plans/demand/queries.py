"""Ranking, trend and dashboard queries on the daily skill counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skilltide.functions.roles import ALL_ROLES, RoleRules
from skilltide.operators import rankings, summary, trends
from skilltide.operators.rankings import DASHBOARD_LOOKBACK_DAYS, TRENDING_LOOKBACK_DAYS
from skilltide.plans.inputs import TODAY
from skilltide.sources.dictionaries import load_vocabulary
from skilltide.sources.readers import read_table
from skilltide.sources.schemas import SKILLS, STORED_TABLES
from skilltide.sources.store import Store
from skilltide.workflows import publishing
from skilltide.workspace import new_scratch_path


def trending_skills(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = TRENDING_LOOKBACK_DAYS,
    limit: int = rankings.TRENDING_LIMIT,
    role: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the lookback period's most mentioned skills to ``output`` as JSON, in rank order."""
    recent = lookback_filter(spark, folder, as_of, lookback_days)
    ranking = rankings.trending(recent, as_of, lookback_days, limit, role).orderBy(
        "rank"
    )
    return publishing.write_records(
        ranking, output or new_scratch_path(spark, "trending")
    )


def lookback_filter(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
) -> DataFrame:
    """Read daily counts starting ``lookback_days`` before ``as_of``. Older data is not scanned."""
    return read_table(
        spark, folder, SKILLS, rankings.lookback_start(as_of, lookback_days)
    )


def contains_filter(
    spark: SparkSession,
    folder: str,
    role: str | None = "Engineer",
    skill: str | None = None,
) -> DataFrame:
    """Return the daily counts whose role and skill contain the given terms, ignoring case."""
    counts = rankings.filter_contains(read_table(spark, folder, SKILLS), "role", role)
    return rankings.filter_contains(counts, "skill", skill)


def top_skills(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the top 20 skills and their chart positions for each dashboard role option."""
    return rankings.top_skills_by_role_option(
        lookback_filter(spark, folder, as_of, lookback_days)
    )


def top_skills_ascending(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
    role: str = ALL_ROLES,
) -> DataFrame:
    """Return the top 20 skills for one role option, in ascending order for the bar chart."""
    top = rankings.top_skills_by_role_option(
        lookback_filter(spark, folder, as_of, lookback_days), [role]
    )
    return top.select("skill", "total", "bar_position").orderBy("bar_position")


def skills_by_role(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
) -> DataFrame:
    """Return mention counts per role and skill, ordered by role and rank."""
    recent = lookback_filter(spark, folder, as_of, lookback_days)
    return rankings.rank_skills_by_role(recent).orderBy("role", "rank")


def top_skills_per_role(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
    limit: int = rankings.SKILLS_PER_ROLE,
) -> DataFrame:
    """Return the most mentioned skills for each role."""
    return rankings.rank_skills_by_role(
        lookback_filter(spark, folder, as_of, lookback_days), limit
    )


def skill_role_matrix(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the top eight skills for each standard role as a skill-by-role matrix."""
    recent = lookback_filter(spark, folder, as_of, lookback_days)
    return rankings.role_matrix(recent, RoleRules().roles)


def skill_daily_trend(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
    skill: str | None = None,
) -> DataFrame:
    """Return daily mentions of one skill or all tracked terms, by substring and exact match."""
    recent = lookback_filter(spark, folder, as_of, lookback_days)
    return trends.daily_trends(
        recent, [skill] if skill else load_vocabulary(spark, folder).terms
    )


def skill_weekly_trend(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    skill: str = "python",
    weeks: int = 12,
) -> DataFrame:
    """Return weekly mentions of the skills whose names contain ``skill``."""
    return trends.weekly_trend(lookback_filter(spark, folder, as_of, 7 * weeks), skill)


def trending_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trending skills as of each stored day, with their previous ranks."""
    return rankings.trending_history(read_table(spark, folder, SKILLS))


def skill_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a skill's mentions spike or drop relative to its recent baseline."""
    return trends.detect_spikes(read_table(spark, folder, SKILLS))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count postings, active keys, logged requests and tracked skills."""
    return summary.summary_counts(
        *(read_table(spark, folder, table) for table in STORED_TABLES)
    )


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = DASHBOARD_LOOKBACK_DAYS,
    role: str = ALL_ROLES,
    tracked_skill: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the dashboard panels under ``output`` and return their values in long format."""
    recent = lookback_filter(spark, folder, as_of, lookback_days)
    panels = publishing.build_dashboard_panels(
        summary_stats(spark, folder), recent, role, tracked_skill
    )
    destination = Store(spark, output or new_scratch_path(spark, "dashboard"))
    return publishing.to_long_format(publishing.publish_panels(panels, destination))
