"""Skill co-occurrence and frequent itemset mining.

Postings are never self-joined. Those with the same skills are aggregated into one weighted
*basket*, and combinations are generated within each basket, whose size is bounded by the
vocabulary. Combinations are aggregated map-side, so only partial sums are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.operators.graphs import page_rank
from skilltide.operators.joins import broadcast_if_small
from skilltide.workspace import materialize


def build_baskets(tagged: DataFrame) -> DataFrame:
    """Count ``postings`` for each distinct, sorted set of ``skills``."""
    skills = F.sort_array("skills").alias("skills")
    return tagged.groupBy(skills).agg(F.count("*").alias("postings"))


def count_skill_pairs(baskets: DataFrame) -> DataFrame:
    """Count postings for each co-occurring skill pair, where ``skill_a`` < ``skill_b``."""
    return (
        baskets.select("*", F.posexplode("skills").alias("position", "skill_a"))
        .withColumn("skill_b", F.explode(_slice_after("skills", "position")))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("postings").alias("postings"))
    )


def cooccurrence(tagged: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift of each co-occurring skill pair."""
    baskets = materialize(build_baskets(tagged))
    skill_counts = (
        baskets.select(F.explode("skills").alias("skill"), "postings")
        .groupBy("skill")
        .sum("postings")
    )
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("postings", "a", "b")
    )
    total_postings = baskets.agg(F.sum("postings")).scalar()
    return (
        count_skill_pairs(baskets)
        .join(skill_counts.toDF("skill_a", "a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "b"), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "postings",
            (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
            (count_ab * total_postings / (count_a * count_b)).alias("lift"),
        )
    )


def find_frequent_itemsets(
    tagged: DataFrame,
    max_size: int = 5,
    min_postings: int = 5,
    inverse_min_support: int = 100,
) -> DataFrame:
    """Find all frequent itemsets of 2 to ``max_size`` skills, with their exact support.

    Itemsets grow one skill at a time, and only frequent ones are extended (Apriori). Unlike
    FP-growth, this stops at ``max_size``, so a heavily duplicated posting that lists every skill
    cannot trigger an exponential search.
    """
    baskets = materialize(build_baskets(tagged))
    total_postings = baskets.agg(F.sum("postings")).collect()[0][0] or 0
    postings = F.col("postings")
    is_frequent = (postings >= min_postings) & (
        postings * inverse_min_support >= total_postings
    )

    candidates = baskets.withColumn("bundle", F.array().cast("array<string>"))
    levels = []
    for _ in range(max_size):
        if levels:
            frequent = broadcast_if_small(levels[-1].select("bundle"))
            candidates = materialize(candidates.join(frequent, "bundle", "left_semi"))
        candidates = candidates.select(
            "*", F.posexplode("skills").alias("position", "skill")
        ).select(
            F.array_append("bundle", F.col("skill")).alias("bundle"),
            _slice_after("skills", "position").alias("skills"),
            "postings",
        )
        support = candidates.groupBy("bundle").agg(F.sum("postings").alias("postings"))
        levels.append(materialize(support.filter(is_frequent)))

    itemsets = reduce(DataFrame.unionByName, levels).select(
        F.array_join("bundle", ",").alias("bundle"),
        F.size("bundle").alias("size"),
        "postings",
        F.try_divide(postings, F.lit(total_postings)).alias("support"),
    )
    return itemsets.filter(F.col("size") >= 2)


def centrality(
    tagged: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each skill's PageRank, with edges weighted by co-occurrence count."""
    edges = count_skill_pairs(build_baskets(tagged)).toDF("a", "b", "weight")
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "skill")


def _slice_after(array_col: str, position_col: str) -> Column:
    """Return the elements after the zero-based index in ``position_col``."""
    return F.slice(array_col, F.col(position_col) + 2, F.size(array_col))
