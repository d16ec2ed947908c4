"""Convert texts to sets of word n-grams (shingles), each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from skilltide.llm.tasks import run_starts
from skilltide.llm.words import split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    ngram_hashes = hash_ngrams(word_hashes, width)
    offsets = words.offsets.tolist()
    sets = []
    for start, stop in zip(offsets, offsets[1:]):
        if stop - start >= width:
            shingles = np.sort(ngram_hashes[start : stop - width + 1])
            sets.append(shingles[run_starts(shingles)])
        else:
            sets.append(hash_ngrams(word_hashes[start:stop], max(stop - start, 1)))
    return sets


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` word hashes into one n-gram hash."""
    ngram_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes.view(np.int64)
