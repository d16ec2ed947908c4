"""Cluster postings into market segments using k-means on their skills."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators.associations import build_baskets
from skilltide.operators.tagging import mentions_and_postings
from skilltide.workspace import materialize


def get_postings_with_skills(jobs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the id and ``skills`` of every posting with at least one skill.

    Matches are materialized before filtering so that descriptions are searched only once.
    """
    tagged = jobs.select(
        "external_id", vocabulary.found_in("description").alias("skills")
    )
    return materialize(tagged).filter(F.size("skills") > 0)


def train(
    postings: DataFrame, vocabulary: Vocabulary, num_segments: int = 12, seed: int = 0
) -> PipelineModel | None:
    """Cluster distinct skill sets weighted by posting count. Return None for fewer than two sets."""
    baskets = materialize(build_baskets(postings))
    if baskets.count() < 2:
        return None
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary.terms), "skills", "features"
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="postings",
        predictionCol="segment",
        maxIter=10,
        seed=seed,
    )
    return Pipeline(stages=[vectorizer, kmeans]).fit(baskets)


def assign(model: PipelineModel | None, postings: DataFrame) -> DataFrame:
    """Add each posting's ``segment``. Without a model, all postings are assigned to segment 0."""
    if not model:
        return postings.withColumn("segment", F.lit(0))
    return model.transform(postings).drop("features")


def compute_segment_profiles(assigned: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid, ``mean_skills``, a sparse map of skill to share."""
    segment_size = F.max("count").over(Window.partitionBy("segment"))
    skill_share = F.struct("skill", F.col("count") / F.col("postings"))
    return (
        mentions_and_postings(assigned)
        .groupBy("segment", "skill")
        .count()
        .withColumn("postings", segment_size)
        .filter(F.col("skill").isNotNull())
        .groupBy("segment", "postings")
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(skill_share))).alias(
                "mean_skills"
            )
        )
    )


def with_distances(assigned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each posting's squared distance to its segment centroid.

    ``profiles`` has only a few rows, so it is broadcast.
    """
    zero = F.lit(0.0)
    squared_norm = F.aggregate(
        F.map_values("mean_skills"), zero, lambda acc, x: acc + x * x
    )
    dot_product = F.aggregate(
        "skills", zero, lambda acc, skill: acc + F.col("mean_skills")[skill]
    )
    distance = F.greatest(
        F.size("skills") - 2 * dot_product + F.col("squared_length"), zero
    )
    centroids = F.broadcast(profiles.withColumn("squared_length", squared_norm))
    return assigned.join(centroids, "segment").select(
        "external_id",
        F.size("skills").alias("skill_count"),
        "segment",
        distance.alias("distance"),
    )
