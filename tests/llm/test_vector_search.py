"""Tests that ball-tree search returns the same results as brute-force search."""

import math

import numpy as np
import pytest

from skilltide.llm.ball_tree import BallNode, TopKResults, search
from skilltide.llm.vector_search import top_inner_products
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int, exclude_own: bool
) -> list:
    result = []
    for query_id, query in queries:
        candidates = (row for row in vectors if not exclude_own or row[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("exclude_own", [False, True])
def test_sharded_search_matches_brute_force_with_ties_and_skew(spark, exclude_own):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 5)).astype(float)
    matrix[::3] = 2
    rows = list(enumerate(matrix.tolist(), -100))
    queries = table(spark, rows[::20], VECTOR_SCHEMA)
    vectors = table(spark, rows, VECTOR_SCHEMA)
    size_options = {"shard_bytes": 45 * 512, "block_bytes": 16 * 512}
    result = top_inner_products(queries, vectors, 7, exclude_own, **size_options)
    assert collect_tuples(result) == brute_force_top_k(rows[::20], rows, 7, exclude_own)


def test_bounds_prune_clustered_vectors_and_initial_threshold_improves_pruning():
    rng = np.random.default_rng(1)
    vectors = np.round(
        rng.normal(0, 50, (40, 8)).repeat(100, 0) + rng.normal(0, 2, (4000, 8))
    )
    tree = BallNode(np.arange(4000), vectors, leaf_size=16)
    queries = vectors[::200]
    scores = queries @ vectors.T
    baseline = TopKResults(np.full(len(queries), -math.inf), 5)
    product_count = search(tree, queries, baseline, None)
    assert (baseline.ids == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert product_count < scores.size / 3

    with_threshold = TopKResults(baseline.scores[:, -1], 5)
    assert search(tree, queries, with_threshold, None) < product_count
    assert (with_threshold.ids == baseline.ids).all()


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**27, 0]), (2, [2**27, 1]), (3, [-(2**62), 5]), (4, [2**62, 0])]
    vectors = table(spark, rows, "vec_id long, embedding array<long>")
    result = top_inner_products(vectors.filter("vec_id = 2"), vectors, 4)
    expected = [(1, 4, 2**63 - 1), (2, 2, 2**54 + 1), (3, 1, 2**54), (4, 3, 1 - 2**63)]
    assert collect_tuples(result, "rank", "vec_id", "score") == expected


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, 0.0, 5.0]),
        (2**63 - 1, [-1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
    ]
    df = table(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [-3.0])], VECTOR_SCHEMA
    )
    df = with_conflicting_columns(df, "score", "floor", "shard", "query_id")
    assert collect_tuples(top_inner_products(df, df, 20, True)) == brute_force_top_k(
        valid_rows, valid_rows, 20, True
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert top_inner_products(empty_df, single_row_df, 3).isEmpty()
    assert top_inner_products(single_row_df, empty_df, 3).isEmpty()
