"""Propose title rules for the postings that the current rules classify as ``other``.

1. A unigram or bigram is a candidate if it rarely occurs in already classified titles. This
   excludes words such as "senior" and "engineer" in any language, without a stop word list.
2. Every unclassified title votes for its highest-scoring candidate, so proposals do not overlap.
3. A pattern whose postings have a skill vector similar to an existing role's extends that role.
   Any other pattern is proposed as a new role named after the pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.functions.roles import OTHER_ROLE
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.joins import join_dimension
from skilltide.operators.tagging import Tagger, mentions_and_postings
from skilltide.workspace import materialize

# Rule patterns ignore word boundaries, so words need a minimum length to avoid false matches.
_WORD_PATTERN = r"\p{L}{4,}"
_BIGRAM_PATTERN = r"(?<!\p{L})(?=(\p{L}+ \p{L}+))"


def propose_rules(
    jobs: DataFrame,
    tagger: Tagger,
    min_postings: int = 3,
    min_share: float = 0.005,
    min_precision: float = 0.95,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Return proposed ``role_rules`` rows and supporting metrics, numbered by descending coverage.

    Each proposal covers at least ``min_share`` of unclassified postings, which bounds the row count.
    """
    tagged = tagger.tag(jobs).withColumn("title", F.lower("title"))
    counts = materialize(
        mentions_and_postings(tagged).groupBy("title", "role", "skill").count()
    )
    titles = counts.filter(F.col("skill").isNull())
    votes = materialize(_assign_patterns_by_vote(titles, min_postings, min_precision))

    num_unclassified = (
        titles.filter(F.col("role") == OTHER_ROLE).agg(F.sum("count")).scalar()
    )
    proposals = (
        votes.groupBy("pattern")
        .agg(
            F.sum("count").alias("postings"),
            F.count("*").alias("titles"),
            F.min_by("title", F.struct(-F.col("count"), "title")).alias("top_title"),
        )
        .filter(
            (F.col("postings") >= min_postings)
            & (F.col("postings") >= num_unclassified * min_share)
        )
    )
    nearest_roles = _find_nearest_roles(
        _build_skill_vectors(counts.join(votes.drop("count"), "title"), "pattern"),
        _build_skill_vectors(counts.filter(F.col("role") != OTHER_ROLE), "role"),
    )

    is_new = F.zeroifnull("similarity") < min_similarity
    max_rule_no = max((rule.rule_no for rule in tagger.rules.rules), default=0)
    rank = F.row_number().over(Window.orderBy(F.desc("postings"), "pattern"))
    return proposals.join(nearest_roles, "pattern", "left").select(
        (rank.cast("bigint") + max_rule_no).alias("rule_no"),
        F.when(is_new, F.col("pattern")).otherwise(F.col("nearest_role")).alias("role"),
        "pattern",
        is_new.alias("is_new_role"),
        "postings",
        "titles",
        "top_title",
        "nearest_role",
        "similarity",
    )


def _assign_patterns_by_vote(
    titles: DataFrame, min_postings: int, min_precision: float
) -> DataFrame:
    """Pick each unclassified title's best ``pattern``. Bigrams are more specific, so score double."""
    ngrams = explode_non_null(titles, _extract_ngrams("title"), "pattern")
    is_unclassified = F.col("role") == OTHER_ROLE
    support = F.col("support")
    candidates = (
        ngrams.groupBy("pattern")
        .agg(
            F.sum(F.when(is_unclassified, F.col("count"))).alias("support"),
            F.sum("count").alias("matches"),
        )
        .filter(
            (support >= min_postings) & (support >= F.col("matches") * min_precision)
        )
    )
    score = support * F.size(F.split("pattern", " "))
    return (
        join_dimension(
            ngrams.filter(is_unclassified), materialize(candidates), "pattern"
        )
        .filter(support.isNotNull())
        .groupBy("title", "count")
        .agg(F.min_by("pattern", F.struct(-score, "pattern")).alias("pattern"))
    )


def _extract_ngrams(title_col: str) -> Column:
    unigrams = F.regexp_extract_all(title_col, F.lit(_WORD_PATTERN), 0)
    return F.array_union(
        unigrams, F.regexp_extract_all(title_col, F.lit(_BIGRAM_PATTERN), 1)
    )


def _build_skill_vectors(df: DataFrame, group_col: str) -> DataFrame:
    """Build an L2-normalized vector of skill counts for each value of ``group_col``."""
    counts = (
        df.dropna(subset=["skill"])
        .groupBy(group_col, "skill")
        .agg(F.sum("count").alias("n"))
    )
    norm = F.sqrt(F.sum(F.pow("n", 2)).over(Window.partitionBy(group_col)))
    return counts.select(
        group_col, "skill", (F.col("n") / norm).alias(f"{group_col}_weight")
    )


def _find_nearest_roles(patterns: DataFrame, roles: DataFrame) -> DataFrame:
    """Find each pattern's nearest role by cosine similarity.

    ``roles`` has at most one row per rule and term, so it is small enough to broadcast.
    """
    product = F.col("pattern_weight") * F.col("role_weight")
    return (
        patterns.join(F.broadcast(roles), "skill")
        .groupBy("pattern", "role")
        .agg(F.round(F.sum(product), 6).alias("similarity"))
        .groupBy("pattern")
        .agg(
            F.min_by("role", F.struct(-F.col("similarity"), "role")).alias(
                "nearest_role"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
