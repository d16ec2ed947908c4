"""Estimate a posting's pay from its title, role, skills, location and employer.

These features affect pay multiplicatively, so the model is a ridge regression on log pay. Every
feature is kept, however rare. The model is a table with one row per feature, and scoring is a join.

The model is fitted by backfitting, which alternates between two steps. The most frequent features
are too correlated to fit independently, so they are solved jointly from a fixed-size Gram matrix.
Each remaining feature is then fitted to the residuals of its own postings with an aggregation.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.text import normalize_company_name, distinct_words
from skilltide.operators import quantiles
from skilltide.operators.joins import join_dimension
from skilltide.operators.market import stated_pay
from skilltide.operators.tagging import Tagger
from skilltide.workspace import materialize

JOINT_FEATURES = 512
BACKFIT_ITERATIONS = 2
RIDGE_PENALTY = 1.0
# Log pay this many IQRs beyond a quartile is treated as an outlier (an hourly rate or a typo).
OUTLIER_IQR_MULTIPLIER = 2.0


@dataclass(frozen=True)
class TraitEffects:
    """The log-pay coefficient (``effect``) of each feature (``trait``).

    The empty feature is present in every posting and acts as the intercept.
    """

    table: DataFrame

    def save(self, path: str) -> None:
        """Save the model as Parquet."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "TraitEffects":
        """Load a saved model."""
        return cls(SparkSession.active().read.parquet(path))


def examples(jobs: DataFrame, tagger: Tagger, train_before: date) -> DataFrame:
    """Build each posting's features as ``traits``.

    Postings with stated pay that were scraped before ``train_before`` form the training set.
    """
    features = F.concat(
        F.transform(
            distinct_words("title"), lambda word: _categorical_feature("title", word)
        ),
        F.transform("skills", lambda skill: _categorical_feature("skill", skill)),
        F.array(
            F.lit(""),
            _categorical_feature("role", F.col("role")),
            _categorical_feature("location", F.trim(F.lower("location"))),
            _categorical_feature("company", normalize_company_name("company")),
        ),
    )
    is_training = stated_pay().isNotNull() & (F.col("scraped_at") < train_before)
    return tagger.tag(jobs).select(
        "external_id",
        stated_pay().alias("stated_pay"),
        is_training.eqNullSafe(True).alias("is_training"),
        features.alias("traits"),
    )


def train(
    examples: DataFrame,
    joint_traits: int = JOINT_FEATURES,
    sweeps: int = BACKFIT_ITERATIONS,
) -> TraitEffects | None:
    """Fit a model on the training set, excluding pay outliers. Return None if the set is empty."""
    training = examples.filter(F.col("is_training")).withColumn(
        "label", F.log("stated_pay")
    )
    # One-percent buckets limit the histogram to about two thousand distinct values.
    buckets = training.select(F.round("label", 2).alias("step"))
    [(posting_count, q1, q3)] = (
        quantiles.cumulative_histogram(buckets, [], "step")
        .agg(F.sum("weight"), quantiles.nearest_rank(25), quantiles.nearest_rank(75))
        .collect()
    )
    if not posting_count:
        return None
    margin = OUTLIER_IQR_MULTIPLIER * max(q3 - q1, 0.01)
    inliers = training.filter(F.col("label").between(q1 - margin, q3 + margin))
    return TraitEffects(_backfit(inliers, joint_traits, sweeps))


def score(model: TraitEffects | None, examples: DataFrame) -> DataFrame:
    """Predict ``estimated_pay``, which is null without a model. Unseen features are ignored."""
    output_cols = ("external_id", "stated_pay", "is_training")
    prediction = F.lit(None).cast("double")
    if model:
        examples = _with_effect_sum(
            examples.select(*output_cols, "traits"), model.table
        )
        prediction = F.exp("explained")
    return examples.select(*output_cols, prediction.alias("estimated_pay"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the count and median absolute error of held-out postings with pay."""
    held_out = scored.filter(~F.col("is_training") & F.col("stated_pay").isNotNull())
    error = F.abs(F.col("estimated_pay") - F.col("stated_pay"))
    return held_out.agg(
        F.count("*").alias("postings"),
        F.percentile_approx(error, 0.5).alias("median_error"),
    )


def _categorical_feature(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value)


def _backfit(training: DataFrame, joint_traits: int, sweeps: int) -> DataFrame:
    """Fit the coefficients and return them as ``(trait, effect)`` rows.

    Only the top ``joint_traits`` features and their aggregates are collected to the driver.
    """
    counts = (
        training.select(F.explode("traits").alias("trait")).groupBy("trait").count()
    )
    top_features = materialize(
        counts.orderBy(F.desc("count"), "trait").limit(joint_traits)
    )
    ranked = sorted(
        top_features.select(-F.col("count"), "trait", F.xxhash64("trait")).collect()
    )
    feature_hashes = _array_literal(
        [feature_hash for *_, feature_hash in ranked], "bigint"
    )

    def feature_index(feature: Column) -> Column:
        return (F.array_position(feature_hashes, F.xxhash64(feature)) - 1).cast("int")

    joint_indices = F.array_remove(F.transform("traits", feature_index), -1).alias(
        "joint"
    )
    rare_features = F.filter(
        "traits", lambda feature: feature_index(feature) < 0
    ).alias("traits")
    postings = materialize(
        training.select("external_id", "label", joint_indices, rare_features)
    )
    pairs = postings.withColumn("one", F.explode("joint")).withColumn(
        "two", F.explode("joint")
    )
    # The intercept (the empty feature) sorts first and is the only unregularized coefficient.
    gram_matrix = np.diag([0.0] + [RIDGE_PENALTY] * (len(ranked) - 1))
    for i, j, count in pairs.groupBy("one", "two").count().collect():
        gram_matrix[i, j] += count

    fitted = postings.withColumn("explained", F.lit(0.0))
    effects = None
    for _ in range(sweeps):
        if effects is not None:
            fitted = materialize(_with_effect_sum(postings, effects))
        partial_residual = F.col("label") - F.col("explained")
        sums = (
            fitted.withColumn("one", F.explode("joint"))
            .groupBy("one")
            .agg(F.sum(partial_residual))
        )
        solution = np.linalg.solve(
            gram_matrix, [total for _, total in sorted(sums.collect())]
        )
        weights = _array_literal(solution.tolist(), "double")
        residual = F.aggregate(
            "joint", partial_residual, lambda acc, index: acc - weights[index]
        )
        effects = _update_effects(fitted.withColumn("misfit", residual), effects)
    return materialize(
        effects.union(
            top_features.select("trait", weights[feature_index(F.col("trait"))])
        )
    )


def _update_effects(postings: DataFrame, effects: DataFrame | None) -> DataFrame:
    """Update each feature's coefficient from the residuals of its postings.

    The step is damped by the number of features per posting, since they share one residual.
    """
    feature = F.explode("traits").alias("trait")
    feature_count = F.size("traits").alias("load")
    contributions = postings.select(
        feature, "misfit", feature_count, F.lit(0.0).alias("effect")
    )
    if effects is not None:
        contributions = contributions.unionByName(effects, allowMissingColumns=True)
    effect = F.sum("effect")
    step = (F.sum("misfit") - RIDGE_PENALTY * effect) / (F.sum("load") + RIDGE_PENALTY)
    return materialize(
        contributions.groupBy("trait").agg((effect + step).alias("effect"))
    )


def _with_effect_sum(postings: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``explained``, the sum of the coefficients of a posting's ``traits``."""
    # The id may be null, so also group by a feature hash. Duplicate rows are counted and restored.
    group_cols = [*postings.drop("traits").columns, "digest"]
    df = postings.withColumn("digest", F.xxhash64("traits"))
    df = df.select(*group_cols, F.posexplode_outer("traits").alias("place", "trait"))
    row_count = F.count_if(F.zeroifnull("place") == 0)
    summed = (
        join_dimension(df, effects, "trait")
        .groupBy(*group_cols)
        .agg(
            F.collect_set("trait").alias("traits"),
            F.array_repeat(
                F.zeroifnull(F.sum("effect")) / row_count, row_count.cast("int")
            ).alias("sums"),
        )
    )
    return summed.select(*postings.columns, F.explode("sums").alias("explained"))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(
        f"array<{element_type}>"
    )
