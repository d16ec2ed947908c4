"""Predict the churn probability of recently active API keys.

Training data comes from the historical logs: features describe each key at the end of every period
in which it was active, and the label is whether it made no calls in the following period.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.dates import as_utc, time_bucket_index
from skilltide.operators.usage import filter_attributed_calls
from skilltide.workspace import materialize

PERIOD_DAYS = 30


def daily_activity(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Count calls per key and ``day``. Day 0 starts at the cutoff; day -1 ends just before it."""
    cutoff = as_utc(cutoff)
    event_time = F.col("timestamp")
    since_cutoff = F.timestamp_micros(
        F.unix_micros(event_time) - F.unix_micros(F.lit(cutoff))
    )
    return (
        filter_attributed_calls(logs)
        .filter(event_time < cutoff + timedelta(days=PERIOD_DAYS))
        .groupBy(
            "key_id", time_bucket_index(since_cutoff, timedelta(days=1)).alias("day")
        )
        .agg(F.count("*").alias("calls"))
    )


def train(activity: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on the activity before the cutoff; return None if there is too little history."""
    train_df = materialize(
        _build_period_features(activity).filter(F.col("period") < -1)
    )
    if train_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=20, tol=1e-4
    )
    return estimator.fit(train_df.withColumn("label", F.col("churned").cast("double")))


def score(model: LogisticRegressionModel | None, activity: DataFrame) -> DataFrame:
    """Return ``churn_score`` and the actual outcome for keys active in the last pre-cutoff period.

    Without a model, every key scores 0.5.
    """
    keys = _build_period_features(activity).filter(F.col("period") == -1)
    probability = F.lit(0.5)
    if model:
        keys = model.transform(keys)
        probability = vector_to_array(F.col("probability"))[1]
    return keys.select(
        "key_id",
        "recent_calls",
        "churned",
        F.round(probability, 6).alias("churn_score"),
    )


def _build_period_features(activity: DataFrame) -> DataFrame:
    """Build features and labels per key and active ``period``. Period -1 ends at the cutoff."""
    window = Window.partitionBy("key_id").orderBy("period")
    all_prior_days = F.sum("recent_days").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    prev_period_days = F.sum("recent_days").over(window.rangeBetween(-1, -1))
    days_inactive = (F.col("period") + 1) * PERIOD_DAYS - F.col("last_day")
    counts = (
        "recent_calls",
        "recent_days",
        prev_period_days,
        all_prior_days,
        days_inactive,
    )
    features = F.array(
        *(F.log1p(F.zeroifnull(n)) for n in counts), days_inactive / PERIOD_DAYS
    )
    is_retained = F.lead("period").over(window).eqNullSafe(F.col("period") + 1)
    return (
        activity.groupBy("key_id", F.floor(F.col("day") / PERIOD_DAYS).alias("period"))
        .agg(
            F.sum("calls").alias("recent_calls"),
            F.count("*").alias("recent_days"),
            F.max("day").alias("last_day"),
        )
        .withColumns({"churned": ~is_retained, "features": features})
        .withColumn("features", array_to_vector(F.col("features")))
    )
