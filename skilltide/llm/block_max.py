"""Exact nearest-neighbour search over sparse vectors with a block-max index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from skilltide.llm.tasks import lengths_to_offsets, run_starts, expand_ranges

BLOCK_SIZE = 256

# The longest posting lists are stored densely, within a budget of this many cells per posting.
_DENSE_SHARE = 2
# Dot products are rounded so that equal scores tie regardless of summation order.
_DECIMAL_PLACES = 12
# Added to upper bounds so that rounding never prunes a block that contains a tie.
_TOLERANCE = 1e-9


class SparseVectors(NamedTuple):
    """``count`` sparse vectors in COO format: the row, term and positive weight of each entry."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class _Block:
    """Posting lists for a contiguous range of examples, with the maximum weight of each list."""

    def __init__(self, start: int, dense: np.ndarray, sparse: SparseVectors):
        self.examples = slice(start, start + len(dense))
        self.dense = dense.T
        self.dense_maxima = dense.max(axis=0)
        in_block = (sparse.rows >= start) & (sparse.rows < self.examples.stop)
        self.places = (sparse.rows[in_block] - start).astype(np.int32)
        self.weights = sparse.weights[in_block]
        self.starts = run_starts(sparse.terms[in_block])
        self.terms = sparse.terms[in_block][self.starts]
        self.lengths = np.diff(self.starts, append=len(self.places))
        self.maxima = np.maximum.reduceat(self.weights, self.starts)

    def products(self, dense: np.ndarray, hits: SparseVectors) -> np.ndarray:
        """Return the query-by-example matrix of dot products for this block.

        ``dense`` is the dense part of the queries, and ``hits`` holds their weights for this
        block's posting lists.
        """
        lengths = self.lengths[hits.terms]
        size = self.dense.shape[1]
        postings = expand_ranges(self.starts[hits.terms], lengths)
        flat_indices = np.repeat(hits.rows * size, lengths) + self.places[postings]
        partial_scores = np.repeat(hits.weights, lengths) * self.weights[postings]
        return dense @ self.dense + np.bincount(
            flat_indices, partial_scores, hits.count * size
        ).reshape(-1, size)


class BlockMaxIndex:
    """Inverted index over ``terms`` terms, split into blocks that store per-term maximum weights.

    The dot product of a query with a block's maxima is an upper bound on every score in that block.
    Queries are searched in batches. The longest posting lists are stored as a dense matrix, because
    their terms occur in nearly every query and example.
    """

    def __init__(
        self, examples: SparseVectors, terms: int, block_size: int = BLOCK_SIZE
    ):
        self.size, self._terms = examples.count, terms
        top_terms = np.argsort(
            -np.bincount(examples.terms, minlength=terms), kind="stable"
        )
        top_terms = top_terms[: _DENSE_SHARE * len(examples.terms) // max(self.size, 1)]
        self._columns = np.full(terms, -1, np.int32)
        self._width = len(top_terms)
        self._columns[top_terms] = np.arange(len(top_terms))
        dense, sparse = self._split(examples)
        block_starts = range(0, self.size, block_size)
        self._blocks = [
            _Block(start, dense[start : start + block_size], sparse)
            for start in block_starts
        ]

    def nearest(
        self, queries: SparseVectors, k: int, barred: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(query, example, score)`` for each query's top ``k`` positive dot products.

        Results are in rank order, with ties broken by lowest example index. ``barred`` holds the
        example to exclude for each query. The most promising blocks are visited first, and each is
        scored only for queries whose upper bound reaches their current ``k``-th best score.
        """
        dense, sparse = self._split(queries)
        term_offsets = lengths_to_offsets(
            np.bincount(sparse.terms, minlength=self._terms)
        )
        scores = np.zeros((queries.count, self.size))
        top_scores = np.zeros((queries.count, k))
        total_weights = dense.sum(axis=0)
        for block in sorted(
            self._blocks, key=lambda block: -total_weights @ block.dense_maxima
        ):
            counts = term_offsets[block.terms + 1] - term_offsets[block.terms]
            entries = expand_ranges(term_offsets[block.terms], counts)
            rows = sparse.rows[entries]
            weights = sparse.weights[entries]
            list_ids = np.repeat(np.arange(len(counts)), counts)
            sparse_bounds = np.bincount(
                rows, weights * block.maxima[list_ids], queries.count
            )
            is_active = (
                dense @ block.dense_maxima + sparse_bounds + _TOLERANCE
                >= top_scores[:, 0]
            )
            active = np.flatnonzero(is_active)
            mask = is_active[rows]
            hits = SparseVectors(
                len(active),
                lengths_to_offsets(is_active)[rows[mask]],
                list_ids[mask],
                weights[mask],
            )
            block_scores = block.products(dense[active], hits).round(_DECIMAL_PLACES)
            block_scores[
                barred[active, None] == np.arange(self.size)[block.examples]
            ] = 0
            scores[active, block.examples] = block_scores
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], block_scores]), -k
            )[:, -k:]
        rows, examples = np.nonzero(
            scores >= np.maximum(top_scores[:, :1], np.finfo(float).tiny)
        )
        order = np.lexsort((-scores[rows, examples], rows))
        top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
        return rows[top_k], examples[top_k], scores[rows[top_k], examples[top_k]]

    def _split(self, vectors: SparseVectors) -> tuple[np.ndarray, SparseVectors]:
        """Split vectors into a dense matrix of frequent terms and sparse entries sorted by term."""
        columns = self._columns[vectors.terms]
        dense = np.zeros((vectors.count, self._width))
        is_dense = columns >= 0
        dense[vectors.rows[is_dense], columns[is_dense]] = vectors.weights[is_dense]
        sparse_indices = np.flatnonzero(~is_dense)
        sparse_indices = sparse_indices[np.argsort(vectors.terms[sparse_indices])]
        return dense, SparseVectors(
            vectors.count, *(values[sparse_indices] for values in vectors[1:])
        )
