"""Group duplicate postings that advertise the same vacancy under different IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.operators.arrays import explode_non_null
from skilltide.operators.graphs import connected_components
from skilltide.operators.joins import fits_broadcast, join_dimension
from skilltide.operators.tagging import mentions
from skilltide.workspace import materialize


def repost_groups(jobs: DataFrame) -> DataFrame:
    """Return each posting with its repost group's smallest ID, size and first seen date.

    Postings match on URL, or on company, title and description, and groups are the transitive
    closure of those matches. To avoid pairwise comparison, each posting gets a URL fingerprint and
    a content fingerprint, and all postings that share one belong to the same group. Only a posting
    that shares both with others can merge two such sets, so connected components runs on just
    those few, with fingerprints as nodes. Any number of copies of a posting collapse into one edge.
    """
    postings = materialize(
        jobs.select(
            "external_id",
            "scraped_at",
            _fingerprint("url").alias("a"),
            _fingerprint("company", "title", "description").alias("b"),
        )
    )
    fingerprint_counts = (
        explode_non_null(postings, F.array("a", "b"), "mark").groupBy("mark").count()
    )
    duplicates = materialize(fingerprint_counts.filter(F.col("count") > 1))
    is_small = fits_broadcast(duplicates)
    for endpoint in ("a", "b"):
        postings = join_dimension(
            postings, duplicates.toDF(endpoint, "uses"), endpoint, is_small=is_small
        )
        postings = postings.withColumn(
            endpoint, F.when(F.col("uses") > 1, F.col(endpoint))
        ).drop("uses")

    components = connected_components(postings.select("a", "b"))
    with_components = join_dimension(
        postings.withColumn("node", F.coalesce("a", "b")), components, "node"
    )
    members = materialize(
        with_components.select(
            "external_id", "scraped_at", F.coalesce("component", "node").alias("group")
        )
    )
    groups = (
        members.dropna(subset=["group"])
        .groupBy("group")
        .agg(
            F.min("external_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.min("scraped_at").alias("first_seen"),
        )
    )
    return join_dimension(members, materialize(groups), "group").select(
        "external_id",
        F.coalesce("group_id", "external_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("first_seen", "scraped_at").alias("first_seen"),
    )


def vacancies_per_skill(groups: DataFrame, tagged_postings: DataFrame) -> DataFrame:
    """Count postings and vacancies per skill, treating each repost group as one vacancy."""
    return (
        mentions(tagged_postings.join(groups, "external_id"))
        .groupBy("skill")
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("group_id").alias("vacancies"),
        )
    )


def _fingerprint(*columns: str) -> Column:
    """Return the SHA-256 hash of ``columns``, or null if any of them is null or empty."""
    is_complete = (
        F.array_min(F.array(*(F.zeroifnull(F.octet_length(c)) for c in columns))) > 0
    )
    return F.when(is_complete, F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)))
