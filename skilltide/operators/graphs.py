"""Iterative algorithms on undirected graphs, represented as DataFrames of edges ``(a, b)``."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.operators.joins import fits_broadcast, join_dimension
from skilltide.workspace import cached, materialize, scratch_tables

_ITERATIONS_PER_CHECKPOINT = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour`` columns."""
    forward = F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour"))
    reverse = F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour"))
    return edges.select("*", F.inline(F.array(forward, reverse))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every connected node, using a member as the component ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each pass assigns every node
    a leader, the node with the smallest hash among itself and its neighbours, then relabels the
    edges to connect those leaders. Regardless of topology, the graph is expected to shrink by a
    constant factor per pass, so even a long chain takes O(log n) progressively cheaper passes.
    """
    passes = list(_contraction_passes(edges))
    labels, is_small = passes.pop()
    for leaders, leaders_are_small in reversed(passes):
        labels = materialize(_relabel_nodes(leaders, "leader", labels, is_small))
        is_small = leaders_are_small
    return labels.select("node", F.col("leader").alias("component"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over edges with a ``weight`` column.

    Returns each node's ``neighbours`` (degree), ``strength`` (weighted degree) and ``score``.
    Edges are partitioned by destination node once, so iterations need no shuffle as long as the
    scores are small enough to broadcast.
    """
    degrees = (F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
    with cached(
        materialize(symmetrize_edges(edges)).repartition("node")
    ) as directed_edges:
        nodes = materialize(directed_edges.groupBy("node").agg(*degrees))
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", F.lit(uniform_score))
        join_hint = "broadcast" if fits_broadcast(scores) else "merge"
        next_score = (1 - damping) * uniform_score + damping * F.sum(
            F.col("flow") * F.col("weight")
        )
        for remaining in reversed(range(iterations)):
            outflow = scores.select(
                F.col("node").alias("neighbour"),
                (F.col("score") / F.col("strength")).alias("flow"),
            )
            inflow = directed_edges.join(outflow.hint(join_hint), "neighbour")
            scores = inflow.groupBy("node").agg(*degrees, next_score.alias("score"))
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
    return scores


def _contraction_passes(edges: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
    """Yield each pass's ``(node, leader)`` mapping and whether it is small enough to broadcast."""
    edges = materialize(_simplify_edges(edges))
    is_small = False
    with scratch_tables(edges.sparkSession) as write_scratch:
        for seed in count():
            candidate = F.least(
                _hash_order_key("node", seed), _hash_order_key("neighbour", seed)
            )
            leader = F.min(candidate)["node"].alias("leader")
            leaders = materialize(symmetrize_edges(edges).groupBy("node").agg(leader))
            is_small = is_small or fits_broadcast(leaders)
            yield leaders, is_small
            for endpoint in ("a", "b"):
                edges = _relabel_nodes(edges, endpoint, leaders, is_small)
            edges = write_scratch(_simplify_edges(edges))
            if edges.isEmpty():
                return


def _hash_order_key(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(column, F.lit(seed)).alias("hash"), F.col(column).alias("node")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    endpoints = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, is_small: bool
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    mapping = leaders.select(F.col("node").alias(column), F.col("leader").alias("next"))
    joined = join_dimension(df, mapping, column, is_small=is_small)
    return joined.withColumn(column, F.coalesce("next", column)).drop("next")
