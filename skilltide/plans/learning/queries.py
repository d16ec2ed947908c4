"""Model training and scoring queries.

A query with a ``model_folder`` trains a model and saves it there. If the folder already contains a
model, the query skips training and scores with the saved model.
"""

from datetime import date, datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from skilltide.models import churn, forecast, roles, rule_discovery, salary, segments
from skilltide.models.saved import load_or_train, report_metrics
from skilltide.plans.inputs import load_tagger, read_postings
from skilltide.sources.dictionaries import load_role_rules, load_vocabulary
from skilltide.sources.readers import read_table
from skilltide.sources.schemas import SKILLS, USAGE_LOGS
from skilltide.workspace import materialize, new_scratch_path

# The default training cutoffs leave a holdout period for evaluating predictions.
TRAIN_BEFORE = date(2024, 1, 1)
LAST_KNOWN_DAY = date(2024, 1, 16)
CHURN_CUTOFF = datetime(2023, 12, 15, tzinfo=timezone.utc)


def role_from_description(
    spark: SparkSession,
    folder: str,
    train_before: date = TRAIN_BEFORE,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each posting's role from its description alone."""
    model_folder = model_folder or new_scratch_path(spark, "role-model")
    jobs = read_postings(spark, folder)
    rules = load_role_rules(spark, folder)
    examples = roles.examples(jobs, rules, train_before)
    model = load_or_train(
        spark, model_folder, roles.WordWeights, lambda: roles.train(examples)
    )
    scored = materialize(roles.score(model, examples))
    report_metrics(model_folder, roles.evaluate(scored))
    return scored


def salary_estimate(
    spark: SparkSession,
    folder: str,
    train_before: date = TRAIN_BEFORE,
    model_folder: str | None = None,
) -> DataFrame:
    """Estimate a salary for every posting, mainly to cover the many that do not list one."""
    model_folder = model_folder or new_scratch_path(spark, "salary-model")
    jobs = read_postings(spark, folder)
    tagger = load_tagger(spark, folder)
    examples = materialize(salary.examples(jobs, tagger, train_before))
    model = load_or_train(
        spark, model_folder, salary.TraitEffects, lambda: salary.train(examples)
    )
    scored = materialize(salary.score(model, examples))
    report_metrics(model_folder, salary.evaluate(scored))
    return scored


def key_churn_scores(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = CHURN_CUTOFF,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the churn probability and actual outcome for each recently active key."""
    model_folder = model_folder or new_scratch_path(spark, "churn-model")
    activity = materialize(
        churn.daily_activity(read_table(spark, folder, USAGE_LOGS), cutoff)
    )
    model = load_or_train(
        spark, model_folder, LogisticRegressionModel, lambda: churn.train(activity)
    )
    return churn.score(model, activity)


def posting_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign postings to market segments and write segment sizes and means to ``output``."""
    output = output or new_scratch_path(spark, "segments")
    vocabulary = load_vocabulary(spark, folder)
    postings = segments.get_postings_with_skills(
        read_postings(spark, folder), vocabulary
    )
    assignments = segments.assign(segments.train(postings, vocabulary), postings)
    profiles = segments.compute_segment_profiles(assignments)
    profiles.write.parquet(output)
    return segments.with_distances(
        assignments, spark.read.schema(profiles.schema).parquet(output)
    )


def skill_demand_forecast(
    spark: SparkSession, folder: str, last_known: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast two weeks of mentions per skill and role, and add the actual counts."""
    counts = read_table(spark, folder, SKILLS)
    return forecast.with_actuals(forecast.forecast(counts, last_known), counts)


def role_rule_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Propose new roles and title rules for postings currently classified as ``other``."""
    return rule_discovery.propose_rules(
        read_postings(spark, folder), load_tagger(spark, folder)
    )
