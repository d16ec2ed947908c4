"""Maximum inner product search within one shard of vectors.

Uses branch and bound on a ball tree (Ram and Gray, KDD 2012).
"""

import heapq
from itertools import count

import numpy as np

from skilltide.llm.tasks import run_starts

LEAF_SIZE = 256

NO_ID = np.iinfo(np.int64).max
# Relative tolerance added to bounds so that rounding errors never prune a tie.
_TOLERANCE = 1e-9
_FLOAT64_EXACT_LIMIT = 2.0**52


class BallNode:
    """Ball tree node whose vectors lie within ``radius`` of ``centre``.

    Internal nodes split their vectors in half along the direction of greatest spread.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self.centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = distances.max() * (1 + _TOLERANCE) + _TOLERANCE * np.linalg.norm(
            self.centre
        )
        self.halves: list[BallNode] = []
        if len(ids) <= leaf_size:
            self.ids, self.vectors = ids, vectors
            return
        pivot_a = vectors[distances.argmax()].astype(float)
        pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
        for indices in np.array_split(np.argsort(vectors @ (pivot_a - pivot_b)), 2):
            self.halves.append(BallNode(ids[indices], vectors[indices], leaf_size))


class TopKResults:
    """Running top-``k`` results per query, ordered by score descending, then id ascending.

    Each slot is initialized with the query's minimum score and the id ``NO_ID``.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.is_taken = np.zeros(self.scores.shape, bool)

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray | bool,
    ) -> None:
        """Merge candidates into the top ``k``. ``scores`` is a ``query_idx`` by ``ids`` matrix."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        rows, columns = np.nonzero(is_better & allowed)
        updated_idx = query_idx[rows[run_starts(rows)]]
        k = self.scores.shape[1]
        all_query_idx = np.append(np.repeat(updated_idx, k), query_idx[rows])
        all_scores = np.append(self.scores[updated_idx], scores[rows, columns])
        all_ids = np.append(self.ids[updated_idx], ids[columns])
        is_taken = np.append(self.is_taken[updated_idx], np.ones(len(rows), bool))
        order = np.lexsort((~is_taken, all_ids, -all_scores, all_query_idx))
        top_k = order[run_starts(all_query_idx[order])[:, None] + np.arange(k)]
        self.scores[updated_idx], self.ids[updated_idx] = (
            all_scores[top_k],
            all_ids[top_k],
        )
        self.is_taken[updated_idx] = is_taken[top_k]


def search(
    root: BallNode,
    queries: np.ndarray,
    top_k: TopKResults,
    exclude_ids: np.ndarray | None,
) -> int:
    """Search the tree, update ``top_k`` in place, and return the number of query-vector pairs scored.

    A node's scores are bounded above by ``dot(query, centre) + |query| * radius``. Nodes are visited
    best-first by this bound, and pruned for queries whose current ``k``-th score exceeds it.
    Each query skips the vector identified by its entry in ``exclude_ids``, to avoid self-matches.
    """
    norms = np.linalg.norm(queries, axis=1)
    tiebreaker = count()
    num_products = 0

    def make_heap_entry(node: BallNode, query_idx: np.ndarray) -> tuple:
        bounds = queries[query_idx] @ node.centre + norms[query_idx] * node.radius
        if queries.dtype == np.int64:
            bounds = np.maximum(bounds, -NO_ID)
        return -bounds.max(), next(tiebreaker), node, query_idx, bounds

    heap = [make_heap_entry(root, np.arange(len(queries)))]
    while heap:
        *_, node, query_idx, bounds = heapq.heappop(heap)
        query_idx = query_idx[bounds >= top_k.scores[query_idx, -1]]
        if not len(query_idx):
            continue
        for child in node.halves:
            heapq.heappush(heap, make_heap_entry(child, query_idx))
        if not node.halves:
            scores = _inner_products(queries[query_idx], node.vectors)
            allowed = exclude_ids is None or exclude_ids[query_idx, None] != node.ids
            top_k.offer(query_idx, node.ids, scores, allowed)
            num_products += scores.size
    return num_products


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integer inputs use float64 only when guaranteed exact."""
    if queries.dtype != np.int64:
        return queries @ vectors.T
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        < _FLOAT64_EXACT_LIMIT
    ):
        return (left @ right.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-NO_ID, NO_ID)
        .astype(np.int64)
    )
