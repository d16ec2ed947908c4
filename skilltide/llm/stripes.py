"""Build and merge stripes, which map each prefix to its next-word counts (Lin and Dyer, 2010).

Most stripes are smaller than Spark's per-row overhead, so those in the same shuffle bucket are
serialized into one string. Each line is one stripe: the prefix, a tab, and entries such as
``york:7 car``, where a count of 1 is omitted. Words cannot contain any of these separators.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from skilltide.llm.abbreviations import NO_ABBREVIATIONS, Abbreviations
from skilltide.llm.shingles import hash_ngrams
from skilltide.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    iter_chunks,
    lengths_to_offsets,
    run_starts,
)

PIECE_BREAKS = b".,;:!?\n\v\f\r"
# Sentinel for the end of a segment and for all rare next words, so stripe totals stay exact.
OTHER = ""

_ENTRY_KEY = ["share", "lang", "prefix", "word"]
# Abbreviated stripes have about twice as many entries per byte, and memory scales with entry count.
_MERGE_CHUNK_BYTES = CHUNK_BYTES // 2
# Lowercases ASCII letters, and maps word separators to spaces and segment delimiters to newlines.
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + PIECE_BREAKS, b" " + b"\n" * len(PIECE_BREAKS)
).lower()


class PrefixFilter(NamedTuple):
    """A fixed-size summary of the frequent phrases of one length, for use in tasks.

    ``bits`` is a Bloom filter containing every such phrase. ``shares`` is the number of shuffle
    buckets. For each Bloom filter word, ``spans`` gives the number of buckets that the stripes of
    its phrases are salted across.
    """

    length: int
    bits: np.ndarray
    spans: np.ndarray
    shares: int


class Tokens:
    """The flattened words of a batch of texts, each with the number of words left in its segment."""

    def __init__(self, langs: pa.StringArray, texts: pa.StringArray):
        joined = b"\n".join(
            [b"", *texts.cast(pa.binary()).to_numpy(zero_copy_only=False), b""]
        )
        text_bytes = np.frombuffer(joined.translate(_NORMALIZATION_TABLE), np.uint8)
        is_separator = (text_bytes == ord(" ")) | (text_bytes == ord("\n"))
        sep_indices = np.flatnonzero(is_separator)
        lengths = np.diff(sep_indices) - 1
        offsets = lengths_to_offsets(lengths[lengths > 0]).astype(np.int32)
        buffers = map(pa.py_buffer, (offsets, text_bytes[~is_separator]))
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        self.codes = words.indices.to_numpy()
        self.spellings = pa.concat_arrays([words.dictionary, pa.array([OTHER])])
        self.spelling_hashes = _hash_texts(self.spellings)

        words_before = lengths_to_offsets(lengths > 0)
        segment_bounds = words_before[text_bytes[sep_indices] == ord("\n")]
        self.words_left = np.repeat(
            segment_bounds[1:], np.diff(segment_bounds)
        ) - np.arange(len(words))
        text_bounds = sep_indices.searchsorted(
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        langs = langs.dictionary_encode()
        self.lang_codes = np.repeat(
            langs.indices.to_numpy(), np.diff(words_before[text_bounds])
        )
        self.langs = langs.dictionary

    def phrase_hashes(self, length: int) -> np.ndarray:
        """Hash the ``length``-word phrase starting at each position, together with its language."""
        hashes = (
            self.spelling_hashes[self.codes] + _hash_texts(self.langs)[self.lang_codes]
        )
        return hash_ngrams(np.append(hashes, np.zeros(length, np.uint64)), length)[
            : len(hashes)
        ]

    def abbreviate(
        self, starts: np.ndarray, length: int, abbreviations: Abbreviations
    ) -> None:
        """Abbreviate the vocabulary entries used by the ``length``-word phrases at ``starts``."""
        is_used = np.zeros(len(self.spellings), bool)
        for offset in range(length):
            is_used[self.codes[starts + offset]] = True
        abbreviated = abbreviations.shortened(self.spellings.filter(is_used))
        self.spellings = pc.replace_with_mask(self.spellings, is_used, abbreviated)

    def phrases(self, starts: np.ndarray, length: int) -> pa.StringArray:
        """Return the text of the ``length``-word phrase at each position in ``starts``."""
        words = [
            self.spellings.take(self.codes[starts + offset]) for offset in range(length)
        ]
        return pc.binary_join_element_wise(*words or [pa.repeat("", len(starts))], " ")


def bloom_filter_entries(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and three-bit mask for each phrase hash."""
    bit1, bit2, bit3 = (1 << (hashes >> shift & 63) for shift in (40, 46, 52))
    return hashes % num_words, bit1 | bit2 | bit3


def build_local_stripes(
    langs: pa.StringArray,
    texts: pa.StringArray,
    prefix_filter: PrefixFilter,
    abbreviations: Abbreviations = NO_ABBREVIATIONS,
) -> pa.RecordBatch:
    """Build ``(lang, share, stripes)`` rows for the potentially frequent prefixes in ``texts``.

    A phrase can only be frequent if its suffix (all but the first word) is also frequent. Next
    words that fail this check are counted as :data:`OTHER`. Hashes are used only for filtering and
    partitioning; words are compared by their text or dictionary code.
    """
    tokens = Tokens(langs, texts)
    hashes = tokens.phrase_hashes(prefix_filter.length)
    slots, masks = bloom_filter_entries(hashes, len(prefix_filter.bits))
    is_candidate = (prefix_filter.bits[slots] & masks == masks) & (
        tokens.words_left >= prefix_filter.length
    )
    starts = np.flatnonzero(is_candidate)
    # Any next word except OTHER also ends the following prefix, so it is abbreviated here too.
    tokens.abbreviate(starts, prefix_filter.length, abbreviations)
    can_extend = (
        (tokens.words_left > prefix_filter.length) & np.roll(is_candidate, -1)
    )[starts]
    other_code = len(tokens.spellings) - 1
    next_codes = np.where(
        can_extend, np.roll(tokens.codes, -prefix_filter.length)[starts], other_code
    )
    salts = (
        tokens.spelling_hashes.view(np.int64)[next_codes]
        % prefix_filter.spans[slots[starts]]
    )
    buckets = ((hashes[starts] >> 1) + salts) % prefix_filter.shares
    stripe_ids = group_keys = (
        tokens.lang_codes[starts].astype(np.int64) * prefix_filter.shares + buckets
    )
    for offset in range(prefix_filter.length):
        stripe_ids = _factorize(stripe_ids) << 32 | tokens.codes[starts + offset]
    stripe_ids = _factorize(stripe_ids)

    entry_keys, counts = np.unique(stripe_ids << 32 | next_codes, return_counts=True)
    count_strings = pa.array(counts, mask=counts == 1).cast(pa.string())
    words = tokens.spellings.take(entry_keys & 0xFFFFFFFF)
    entries = pc.coalesce(pc.binary_join_element_wise(words, count_strings, ":"), words)
    _, counters = _concat_by_key(entry_keys >> 32, entries, " ")
    sample_indices = np.empty(len(counters), np.int64)
    sample_indices[stripe_ids] = np.arange(len(stripe_ids))
    prefixes = tokens.phrases(starts[sample_indices], prefix_filter.length)
    order = np.argsort(group_keys[sample_indices])
    lines = pc.binary_join_element_wise(prefixes, counters, "\t")
    group_keys, payloads = _concat_by_key(
        group_keys[sample_indices[order]], lines.take(order), "\n"
    )
    columns = [
        tokens.langs.take(group_keys // prefix_filter.shares),
        group_keys % prefix_filter.shares,
        payloads,
    ]
    return pa.record_batch(columns, ["lang", "share", "stripes"])


def merge_stripes(batches: Batches, min_count: int) -> Iterator[pa.RecordBatch]:
    """Aggregate :func:`build_local_stripes` output into ``(lang, prefix, word, count)`` rows.

    Input must be sorted by bucket (``share``), as only one bucket's partial sums are carried
    between chunks. Words with a final count below ``min_count`` are merged into :data:`OTHER`.
    """

    def finalize_counts(entries: pa.Table) -> list[pa.RecordBatch]:
        words = pc.if_else(pc.less(entries["count"], min_count), OTHER, entries["word"])
        relabelled = entries.drop_columns("word").append_column("word", words)
        return _sum_counts(relabelled).drop_columns("share").to_batches()

    pending = []
    for chunk in iter_chunks(batches, "stripes", _MERGE_CHUNK_BYTES):
        entries = _sum_counts(pa.concat_tables([*pending, _unpack_stripes(chunk)]))
        in_last_bucket = pc.equal(entries["share"], chunk["share"][-1])
        pending = [entries.filter(in_last_bucket)]
        yield from finalize_counts(entries.filter(pc.invert(in_last_bucket)))
    for entries in pending:
        yield from finalize_counts(entries)


def _unpack_stripes(batch: pa.RecordBatch) -> pa.Table:
    lines = pc.split_pattern(batch["stripes"], "\n")
    fields = pc.split_pattern(lines.flatten(), "\t")
    entries = pc.split_pattern(pc.list_element(fields, 1), " ")
    parts = pc.split_pattern(entries.flatten(), ":")
    stripe_ids = pc.list_parent_indices(entries)
    offsets = parts.offsets.to_numpy()
    counts = np.ones(len(parts), np.int64)
    has_count = np.diff(offsets) > 1
    counts[has_count] = parts.values.take(offsets[:-1][has_count] + 1).cast(pa.int64())
    group_keys = batch.select(["share", "lang"]).take(
        pc.list_parent_indices(lines).take(stripe_ids)
    )
    prefixes = pc.list_element(fields, 0).take(stripe_ids)
    words = parts.values.take(offsets[:-1])
    return pa.table(
        [*group_keys.columns, prefixes, words, counts], [*_ENTRY_KEY, "count"]
    )


def _sum_counts(entries: pa.Table) -> pa.Table:
    sums = entries.group_by(_ENTRY_KEY, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"})


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as dense, zero-based integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _concat_by_key(
    keys: np.ndarray, texts: pa.StringArray, sep: str
) -> tuple[np.ndarray, pa.StringArray]:
    """Return each distinct key and its ``texts`` joined by ``sep``. ``keys`` must be sorted."""
    starts = run_starts(keys)
    groups = pa.ListArray.from_arrays(np.append(starts, len(keys)), texts)
    return keys[starts], pc.binary_join(groups, sep)


def _hash_texts(texts: pa.StringArray) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64)
