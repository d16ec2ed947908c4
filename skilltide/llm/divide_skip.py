"""T-occurrence search over the posting lists of one shard (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np

from skilltide.llm.tasks import lengths_to_offsets, expand_ranges

# DivideSkip probes T / (MU * log2(longest list) + 1) lists, and merges the others.
MU = 0.0085

_PROBE_BATCH_SIZE = 1 << 14


class InvertedIndex:
    """Maps each shingle to the sorted ids of the sets that contain it.

    Sets must be ordered by ascending size, so those that pass a query's length filter form a
    contiguous range of each posting list. All postings are stored in one sorted array, encoded as
    ``list_id * num_sets + set_id``.
    """

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self._threshold = threshold
        self.sizes = np.array([len(shingles) for shingles in sets])
        self._shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._postings = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)
        )

    def search(
        self, query: np.ndarray, start: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of eligible sets similar to ``query``, from id ``start`` on."""
        no_matches = np.empty(0, np.int64), np.empty(0, np.int64)
        start = max(
            start, self.sizes.searchsorted(math.ceil(len(query) * self._threshold))
        )
        stop = self.sizes.searchsorted(len(query) // self._threshold, "right")
        if not is_eligible[start:stop].any():
            return no_matches
        is_indexed, list_ids = _search_sorted(self._shingles, query)
        bases = list_ids[is_indexed] * len(self.sizes)
        starts = self._postings.searchsorted(bases + start)
        lengths = self._postings.searchsorted(bases + stop) - starts
        by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
        min_overlap = int(self._required_overlap(len(query), self.sizes[start]))
        if len(by_length) < min_overlap:
            return no_matches

        num_long = min(
            min_overlap - 1, int(min_overlap / (MU * math.log2(lengths.max()) + 1))
        )
        short, long = np.split(by_length, [len(by_length) - num_long])
        short_lists = self._read(starts[short], lengths[short], is_eligible)
        candidates = list(merge_skip(short_lists, min_overlap - num_long))
        if not candidates:
            return no_matches
        return self._probe(len(query), *np.array(candidates).T, bases[long])

    def _required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        numer, denom = self._threshold.as_integer_ratio()
        return -(-numer * (size + other_sizes) // (numer + denom))

    def _read(
        self, starts: np.ndarray, lengths: np.ndarray, is_eligible: np.ndarray
    ) -> Counter:
        """Filter posting lists to eligible sets and count duplicate lists (from shared text)."""
        set_ids = self._postings[expand_ranges(starts, lengths)] % len(self.sizes)
        mask = is_eligible[set_ids]
        set_ids, offsets = (
            set_ids[mask].tolist(),
            lengths_to_offsets(mask)[lengths_to_offsets(lengths)].tolist(),
        )
        return Counter(
            tuple(set_ids[a:b]) for a, b in zip(offsets, offsets[1:]) if a < b
        )

    def _probe(
        self, size: int, set_ids: np.ndarray, overlaps: np.ndarray, bases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search the long lists for candidates, pruning those that can no longer match."""
        while True:
            can_match = overlaps + len(bases) >= self._required_overlap(
                size, self.sizes[set_ids]
            )
            set_ids = set_ids[can_match]
            overlaps = overlaps[can_match]
            if not len(bases) or not len(set_ids):
                return set_ids, overlaps
            batch, bases = np.split(
                bases, [math.ceil(_PROBE_BATCH_SIZE / len(set_ids))]
            )
            overlaps = overlaps + _search_sorted(
                self._postings, batch[:, None] + set_ids
            )[0].sum(axis=0)


def merge_skip(
    lists: Mapping[tuple[int, ...], int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id that occurs at least ``min_count`` times in sorted lists.

    ``lists`` maps each list to its multiplicity. When the smallest id on the heap is too rare,
    lists are popped while their combined weight stays below ``min_count``, then advanced to the
    head of the next list.
    """
    heap = [
        (ids[0], list_id, weight, ids)
        for list_id, (ids, weight) in enumerate(lists.items())
    ]
    heapq.heapify(heap)
    while heap:
        min_id, popped, count = heap[0][0], [], 0
        while heap and (heap[0][0] == min_id or count + heap[0][2] < min_count):
            popped.append(heapq.heappop(heap))
            count += popped[-1][2]
        if count >= min_count:
            yield min_id, count
        elif not heap:
            return
        target = min_id + 1 if count >= min_count else heap[0][0]
        for _, list_id, weight, ids in popped:
            position = bisect_left(ids, target)
            if position < len(ids):
                heapq.heappush(heap, (ids[position], list_id, weight, ids))


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a membership mask and the position of each value in a sorted array."""
    positions = np.minimum(sorted_array.searchsorted(values), len(sorted_array) - 1)
    return sorted_array[positions] == values, positions
