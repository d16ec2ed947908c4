"""Predict roles from descriptions, for postings that the title rules cannot classify.

The title rules supply the labels, and the model is naive Bayes over all words. It needs only the
posting count per role and word, so training scans the text once. The model is a table with one row
per word and scoring is a join, so the vocabulary never has to fit on one machine.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.roles import OTHER_ROLE, RoleRules
from skilltide.functions.text import distinct_words
from skilltide.operators.joins import join_dimension
from skilltide.workspace import materialize

# Smoothing pseudocount added to every word, split across roles in proportion to their priors.
PRIOR_POSTINGS = 4.0

# Weights are stored as fixed-point integers so that sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class WordWeights:
    """The contribution of each ``word`` to each role's log odds, in the ``weights`` array.

    Every posting gets an empty-string token, whose row holds the log priors and the ``roles`` list.
    """

    table: DataFrame

    def save(self, path: str) -> None:
        """Save the model as Parquet."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "WordWeights":
        """Load a saved model."""
        return cls(SparkSession.active().read.parquet(path))


def examples(jobs: DataFrame, rules: RoleRules, train_before: date) -> DataFrame:
    """Label postings with ``rule_role``; flag classified ones before the cutoff for training."""
    is_training = (F.col("rule_role") != OTHER_ROLE) & (
        F.col("scraped_at") < train_before
    )
    return jobs.withColumn("rule_role", rules.classify("title")).select(
        "external_id",
        "rule_role",
        is_training.eqNullSafe(True).alias("is_training"),
        distinct_words("description").alias("words"),
    )


def train(examples: DataFrame) -> WordWeights | None:
    """Fit a model on the training examples; return None if there are none.

    Most words are uninformative, and their noise would dominate the signal. James-Stein shrinkage
    therefore reduces each word's weights by the fraction of its chi-squared expected by chance.
    """
    train_df = _explode_words(examples.filter(F.col("is_training")))
    counts = materialize(train_df.groupBy("rule_role", "word").count())
    class_sizes = dict(
        sorted(counts.filter(F.col("word") == "").drop("word").collect())
    )
    if not class_sizes:
        return None
    priors = F.lit([size / sum(class_sizes.values()) for size in class_sizes.values()])
    count, role = F.col("count"), F.col("rule_role")
    by_role = F.array(
        *(F.sum(F.when(role == name, count).otherwise(0)) for name in class_sizes)
    )
    words = counts.groupBy("word").agg(
        by_role.alias("seen"), F.sum(count).alias("total")
    )

    total = F.col("total")
    is_prior = F.col("word") == ""
    terms = F.zip_with(
        "seen", priors, lambda freq, prior: (freq - total * prior) ** 2 / prior
    )
    chi_squared = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) / total
    shrinkage = F.greatest(
        1 - F.try_divide(F.lit(len(class_sizes) - 1), chi_squared), F.lit(0.0)
    )
    log_odds = F.zip_with(
        "seen",
        priors,
        lambda freq, prior: F.when(is_prior, F.log(prior)).otherwise(
            F.col("trust")
            * F.log((freq / prior + PRIOR_POSTINGS) / (total + PRIOR_POSTINGS))
        ),
    )
    weights = F.transform(
        log_odds, lambda weight: F.round(weight * _FIXED_POINT_SCALE).cast("bigint")
    )
    roles = F.when(is_prior, F.lit(list(class_sizes))).alias("roles")
    weighted = words.withColumn("trust", shrinkage).select(
        "word", weights.alias("weights"), roles
    )
    return WordWeights(materialize(weighted))


def score(model: WordWeights | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_role`` and its probability, ``confidence``; both are null without a model."""
    key_cols = ("external_id", "rule_role", "is_training")
    role = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if model:
        roles = model.table.filter(F.col("word") == "").first().roles
        weighted = join_dimension(
            _explode_words(examples), model.table.drop("roles"), "word"
        )
        sums = (
            F.sum(F.col("weights")[i]) / _FIXED_POINT_SCALE for i in range(len(roles))
        )
        examples = weighted.groupBy(*key_cols).agg(F.array(*sums).alias("log_odds"))
        max_logit = F.array_max("log_odds")
        role = F.element_at(
            F.lit(roles), F.array_position("log_odds", max_logit).cast("int")
        )
        sum_exp = F.aggregate(
            "log_odds", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        confidence = 1 / sum_exp
    return examples.select(
        *key_cols, role.alias("predicted_role"), confidence.alias("confidence")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the accuracy on held-out postings that have a rule-assigned role."""
    held_out = scored.filter(~F.col("is_training") & (F.col("rule_role") != OTHER_ROLE))
    accuracy = F.avg((F.col("predicted_role") == F.col("rule_role")).cast("int"))
    return held_out.agg(F.count("*").alias("postings"), accuracy.alias("accuracy"))


def _explode_words(examples: DataFrame) -> DataFrame:
    return examples.withColumn("word", F.explode(F.array_append("words", ""))).drop(
        "words"
    )
