"""Job market analytics over stored postings. Each query reads every description at most once."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.roles import ALL_ROLES, RoleRules
from skilltide.functions.text import normalize_company_name, distinct_words
from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators import quantiles
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.rankings import filter_contains
from skilltide.operators.tagging import Tagger, mentions_and_postings


def stated_pay() -> Column:
    """Return the midpoint of a posting's salary range, or null unless it is a valid USD range."""
    low = F.col("salary_min")
    high = F.col("salary_max")
    is_valid = (F.col("currency") == "USD") & (low > 0) & (low <= high)
    return F.when(is_valid, (low.cast("bigint") + high) / 2)


def get_latest_postings(
    jobs: DataFrame, tagger: Tagger, role: str | None, skill: str | None, limit: int
) -> DataFrame:
    """Return the latest postings whose role contains ``role`` and that mention the tracked ``skill``."""
    filtered = filter_contains(
        jobs.withColumn("role", tagger.rules.classify("title")), "role", role
    )
    if skill:
        skill_vocabulary = Vocabulary(
            tuple(term for term in tagger.vocabulary.terms if term == skill)
        )
        filtered = filtered.filter(skill_vocabulary.any_in("description"))
    sort_order = (F.desc_nulls_last("scraped_at"), F.asc("external_id"))
    output_columns = ("role", "title", "company", "location", "url", "scraped_at")
    latest = (
        filtered.select("external_id", *output_columns)
        .orderBy(*sort_order)
        .limit(limit)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return latest.select("external_id", rank.alias("rank"), *output_columns)


def postings_per_skill(jobs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the postings that mention each tracked skill, including skills with a count of 0."""
    mentions = explode_non_null(jobs, vocabulary.found_in("description"), "skill")
    tracked_skills = jobs.sparkSession.tvf.explode(vocabulary.as_array()).toDF("skill")
    return (
        mentions.select("skill", F.lit(1).alias("postings"))
        .unionByName(tracked_skills.withColumn("postings", F.lit(0)))
        .groupBy("skill")
        .agg(F.sum("postings").alias("postings"))
    )


def rule_overlaps(jobs: DataFrame, rules: RoleRules) -> DataFrame:
    """Count postings and titles by first matching role rule and each matching rule, itself included."""
    titles = jobs.groupBy(F.lower("title").alias("title")).agg(
        F.count("*").alias("postings")
    )
    matched = titles.withColumn("rules", rules.matching_rules(F.col("title")))
    return (
        explode_non_null(matched, "rules", "matching_rule")
        .groupBy(F.col("rules")[0].alias("winning_rule"), "matching_rule")
        .agg(
            F.sum("postings").alias("postings"),
            F.count("*").alias("titles"),
            F.min_by("title", F.struct(-F.col("postings"), "title")).alias("top_title"),
        )
    )


def emerging_words(
    jobs: DataFrame,
    vocabulary: Vocabulary,
    cutoff_date: date,
    min_postings: int = 5,
    min_share_denominator: int = 200,
    min_growth: int = 2,
) -> DataFrame:
    """Return untracked words whose share of postings has grown since ``cutoff_date``.

    Shares use add-one smoothing so that growth is finite for previously unseen words.
    """
    is_recent = F.col("is_recent")
    period_counts = (
        F.count_if(is_recent).alias("recent"),
        F.count_if(~is_recent).alias("earlier"),
    )
    dated_jobs = jobs.filter(F.col("scraped_at").isNotNull()).withColumn(
        "is_recent", F.col("scraped_at") >= cutoff_date
    )
    period_totals = dated_jobs.agg(F.struct(*period_counts)).scalar()
    word_counts = (
        dated_jobs.select(
            "is_recent", F.explode(distinct_words("description")).alias("word")
        )
        .groupBy("word")
        .agg(*period_counts)
        .withColumn("sizes", period_totals)
    )
    recent_scaled = (F.col("recent") + 1).cast("decimal(18,0)") * (
        F.col("sizes.earlier") + 1
    )
    earlier_scaled = (F.col("earlier") + 1).cast("decimal(18,0)") * (
        F.col("sizes.recent") + 1
    )
    is_rising = (
        (F.col("recent") >= min_postings)
        & (F.col("recent") * min_share_denominator >= F.col("sizes.recent"))
        & (recent_scaled >= earlier_scaled * min_growth)
    )
    is_candidate = F.col("word").rlike(r"\p{L}") & ~F.col("word").isin(
        *vocabulary.terms
    )
    # Prevent predicate pushdown: on its own, is_candidate would run on every word of every posting.
    return word_counts.filter(F.when(is_rising, is_candidate)).select(
        "word",
        "recent",
        "earlier",
        (recent_scaled.cast("double") / earlier_scaled.cast("double")).alias("growth"),
    )


def skill_momentum(
    jobs: DataFrame, tagger: Tagger, as_of: date, days: int
) -> DataFrame:
    """Compare each skill's share of a role's postings in the last ``days`` with the prior period."""
    period = timedelta(days=days)
    scraped_at = F.col("scraped_at")
    is_current = scraped_at > as_of - period
    jobs_in_range = jobs.filter(
        (scraped_at > as_of - 2 * period) & (scraped_at <= as_of)
    )
    counts = (
        mentions_and_postings(tagger.tag(jobs_in_range))
        .groupBy("role", "skill")
        .agg(
            F.count_if(is_current).alias("current_postings"),
            F.count_if(~is_current).alias("previous_postings"),
        )
    )
    shares = {
        f"{name}_share": F.try_divide(
            f"{name}_postings", _role_level_value(f"{name}_postings")
        )
        for name in ("current", "previous")
    }
    return (
        counts.withColumns(shares)
        .withColumn("growth", F.try_divide("current_share", "previous_share"))
        .filter(F.col("skill").isNotNull())
    )


def hiring_trends(jobs: DataFrame, rules: RoleRules) -> DataFrame:
    """Count new postings and hiring companies per week, for each role and across all roles."""
    postings = jobs.filter(F.col("scraped_at").isNotNull()).select(
        F.trunc("scraped_at", "week").alias("week_start"),
        normalize_company_name("company").alias("company"),
        "remote",
        F.array(rules.classify("title"), F.lit(ALL_ROLES)).alias("roles"),
    )
    weekly_counts = (
        explode_non_null(postings, F.array_distinct("roles"), "role")
        .groupBy("week_start", "role")
        .agg(
            F.count("*").alias("postings"),
            F.count_if("remote").alias("remote_postings"),
            F.count_distinct("company").alias("companies"),
        )
    )
    previous_week_window = (
        Window.partitionBy("role")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_counts.withColumn(
        "change",
        F.col("postings") - F.zeroifnull(F.sum("postings").over(previous_week_window)),
    )


def company_profiles(jobs: DataFrame, tagger: Tagger, max_skills: int = 5) -> DataFrame:
    """Return each company's posting count, first and last seen dates, main role and top skills.

    Postings are pre-aggregated by company and role or skill, so each sorted list is bounded by the
    number of known roles or skills, regardless of how many postings the company has.
    """
    jobs_with_company = jobs.withColumn(
        "company", normalize_company_name("company")
    ).dropna(subset=["company"])
    role = F.when(F.col("skill").isNull(), F.col("role")).alias("role")
    counts = (
        mentions_and_postings(tagger.tag(jobs_with_company))
        .groupBy("company", "skill", role)
        .agg(
            F.count("*").alias("postings"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
    )

    def collect_by_frequency(column: str) -> Column:
        entry = F.struct((-F.col("postings")).alias("rarity"), column)
        return F.sort_array(F.collect_list(F.when(F.col(column).isNotNull(), entry)))[
            column
        ]

    return counts.groupBy("company").agg(
        F.sum(F.when(F.col("skill").isNull(), F.col("postings"))).alias("postings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        collect_by_frequency("role")[0].alias("main_role"),
        F.slice(collect_by_frequency("skill"), 1, max_skills).alias("top_skills"),
    )


def salary_quartiles(jobs: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute exact pay quartiles per role and skill, and the skill's premium over the role median."""
    jobs_with_pay = jobs.withColumn("pay", stated_pay()).filter(
        F.col("pay").isNotNull()
    )
    group_columns = ["role", "skill"]
    histogram = quantiles.cumulative_histogram(
        mentions_and_postings(tagger.tag(jobs_with_pay)), group_columns, "pay"
    )
    return (
        histogram.groupBy(*group_columns)
        .agg(
            F.sum("weight").alias("postings"),
            quantiles.interpolated_quantile(0.25).alias("p25"),
            quantiles.interpolated_quantile(0.5).alias("median"),
            quantiles.interpolated_quantile(0.75).alias("p75"),
        )
        .withColumn("premium", F.col("median") / _role_level_value("median"))
        .filter(F.col("skill").isNotNull())
    )


def _role_level_value(column: str) -> Column:
    """Return ``column`` from the role's subtotal row, where ``skill`` is null."""
    return F.max(F.when(F.col("skill").isNull(), F.col(column))).over(
        Window.partitionBy("role")
    )
