"""Role, skill, employer and salary queries on the stored postings."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators import associations, custom_terms, market, reposts, sketches
from skilltide.operators.rankings import lookback_start
from skilltide.plans.inputs import TODAY, create_empty_store, load_tagger, read_postings
from skilltide.sources.dictionaries import load_role_rules, load_vocabulary
from skilltide.sources.readers import read_table
from skilltide.sources.schemas import CUSTOM_TERMS, JOBS, SKILLS

CUSTOM_SKILLS = replace(SKILLS, name="custom_skills")
RECENT_DAYS = 30


def classify_role(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each posting a role using the first rule that matches its title."""
    role = load_role_rules(spark, folder).classify("title")
    return read_table(spark, folder, JOBS).select("external_id", role.alias("role"))


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Extract tracked skills from each posting's description using whole-word matching."""
    skills = load_vocabulary(spark, folder).found_in("description")
    return read_postings(spark, folder).select("external_id", skills.alias("skills"))


def recent_jobs(
    spark: SparkSession,
    folder: str,
    role: str | None = "backend",
    skill: str | None = "rust",
    limit: int = 20,
) -> DataFrame:
    """Return the latest postings for a role and a skill."""
    jobs = read_table(spark, folder, JOBS)
    return market.get_latest_postings(
        jobs, load_tagger(spark, folder), role, skill, limit
    )


def jobs_count(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = RECENT_DAYS,
    skill: str | None = None,
) -> DataFrame:
    """Count recent postings that mention ``skill``, or each tracked skill if none is given."""
    recent_postings = read_postings(spark, folder, lookback_start(as_of, lookback_days))
    vocabulary = (
        Vocabulary((skill.lower(),)) if skill else load_vocabulary(spark, folder)
    )
    return market.postings_per_skill(recent_postings, vocabulary)


def role_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report which role rules shadow other rules, and the titles affected."""
    return market.rule_overlaps(
        read_table(spark, folder, JOBS), load_role_rules(spark, folder)
    )


def emerging_terms(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Find trending terms that are not yet in the vocabulary."""
    jobs = read_postings(spark, folder)
    vocabulary = load_vocabulary(spark, folder)
    return market.emerging_words(jobs, vocabulary, lookback_start(as_of, lookback_days))


def custom_vocabulary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill skill counts for a custom vocabulary into a table with the ``skills`` schema."""
    jobs = read_postings(spark, folder)
    terms = read_table(spark, folder, CUSTOM_TERMS)
    counts = custom_terms.count_custom_skills(
        jobs, terms, load_role_rules(spark, folder)
    )
    store = create_empty_store(spark)
    with store.update() as update:
        update.replace(CUSTOM_SKILLS, counts, regroup=True)
    return store.read(CUSTOM_SKILLS).select("skill", "role", "day", "count")


def skill_momentum(
    spark: SparkSession,
    folder: str,
    as_of: date = TODAY,
    period_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute the period-over-period change in each skill's share of new postings, by role."""
    jobs = read_postings(spark, folder, lookback_start(as_of, 2 * period_days))
    return market.skill_momentum(jobs, load_tagger(spark, folder), as_of, period_days)


def hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count new postings and hiring companies per week, by role and overall."""
    return market.hiring_trends(
        read_table(spark, folder, JOBS), load_role_rules(spark, folder)
    )


def company_hiring_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each employer's posting volume, first posting date, top role and skills."""
    return market.company_profiles(
        read_postings(spark, folder), load_tagger(spark, folder)
    )


def salary_by_role_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute salary quartiles per role and skill, and each skill's premium over its role."""
    return market.salary_quartiles(
        read_postings(spark, folder), load_tagger(spark, folder)
    )


def approx_employers_per_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct employers per skill and month."""
    jobs = read_postings(spark, folder)
    vocabulary = load_vocabulary(spark, folder)
    return sketches.employers_per_skill(jobs, vocabulary)


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return associations.cooccurrence(extract_skills(spark, folder))


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find common technology stacks as frequent itemsets of two to five skills."""
    return associations.find_frequent_itemsets(extract_skills(spark, folder))


def skill_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the custom vocabulary's skills by PageRank on their co-occurrence graph."""
    jobs = read_postings(spark, folder)
    terms = read_table(spark, folder, CUSTOM_TERMS)
    return associations.centrality(custom_terms.find_skills(jobs, terms))


def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group postings of the same vacancy under different ids, including transitive reposts."""
    return reposts.repost_groups(read_table(spark, folder, JOBS))


def vacancy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct vacancies per skill so that reposts do not inflate demand."""
    return reposts.vacancies_per_skill(
        repost_groups(spark, folder), extract_skills(spark, folder)
    )
