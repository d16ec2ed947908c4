"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skilltide.llm import jaccard
from skilltide.llm.divide_skip import merge_skip
from skilltide.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpus import random_words, table, with_conflicting_columns
from tests.support import collect_tuples


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_pairs(sets: dict[int, frozenset], threshold: str) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    ]


def brute_force_clusters(sets: dict[int, frozenset], threshold: str) -> list[tuple]:
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in brute_force_pairs(sets, threshold):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets)


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate a large near-duplicate cluster, near misses, edit chains, a shared passage and short texts."""
    rng, texts = random.Random(seed), []

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(3)
            )
        return words

    template = random_words(rng, 90)
    passage = random_words(rng, 60)
    texts += [apply_random_edits(template, rng.randrange(4)) for _ in range(130)]
    texts += [passage + random_words(rng, rng.randrange(25)) for _ in range(50)]
    texts += [random_words(rng, rng.randrange(12), vocabulary=2) for _ in range(80)]
    for length in (20, 40, 70, 110, 300):
        texts.append(random_words(rng, length))
        for _ in range(25):
            texts.append(apply_random_edits(texts[-1], rng.randrange(1, 3)))
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), max_size=12), st.integers(1, 8)
)
def test_merge_skip_finds_all_ids_meeting_min_count(id_sets, min_count):
    posting_lists = [tuple(sorted(ids)) for ids in id_sets + id_sets[::3]]
    counts = Counter(doc_id for ids in posting_lists for doc_id in ids)
    expected = sorted(pair for pair in counts.items() if pair[1] >= min_count)
    assert list(merge_skip(Counter(posting_lists), min_count)) == expected


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.5")])
def test_cross_shard_groups_match_brute_force(spark, width, threshold):
    rows = make_near_duplicate_corpus(width)
    groups = near_duplicate_groups(
        table(spark, rows), width, float(threshold), shard_shingles=3000
    )
    assert collect_tuples(groups) == brute_force_clusters(
        {n: shingles(text, width) for n, text in rows}, threshold
    )


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_pairs_of_distinct_shingle_sets_match_brute_force(spark):
    rows = sorted(make_near_duplicate_corpus(0))
    min_id_by_set = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    members, pairs = similar_pairs(table(spark, rows), shard_shingles=3000)
    representatives = [
        (doc_id, min_id_by_set[shingles(text, 5)]) for doc_id, text in rows
    ]
    assert collect_tuples(members, "doc_id", "representative_id") == representatives
    distinct_sets = {
        doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()
    }
    assert collect_tuples(pairs, "a", "b", "overlap") == brute_force_pairs(
        distinct_sets, "0.8"
    )


def test_link_counts_include_duplicates_of_document_and_its_neighbours(spark):
    texts = [text for _, text in make_near_duplicate_corpus(1)[::4]]
    rows = list(enumerate([*texts, *texts[::3], *[texts[0]] * 60, None, "", " "]))
    sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    degrees = Counter(
        doc_id for pair in brute_force_pairs(sets, "0.8") for doc_id in pair[:2]
    )
    link_counts = similar_pairs(table(spark, rows)).link_counts()
    assert collect_tuples(link_counts, "doc_id", "n_links") == [
        (doc_id, degrees[doc_id]) for doc_id in sets
    ]


def test_groups_handle_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{n}" for n in range(23)]
    long_doc_words = random_words(random.Random(0), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, " \t"),
        (5, "A b"),
        (6, " a\vB\n"),
        (7, "a\u00a0b"),
    ]
    rows += [(8, "É"), (9, "é"), (10, " ".join(words)), (11, " ".join(words[:20]))]
    rows += [
        (12, " ".join(words[4:])),
        (13, " ".join(long_doc_words)),
        (14, " ".join(long_doc_words[20_000:])),
    ]
    rows += [(15, " ".join(long_doc_words[:100_000]))]
    docs = table(spark, [*rows, rows[9], (None, "a b"), (8, "ö comes later")])
    groups = near_duplicate_groups(
        with_conflicting_columns(docs, "label", "shard", "least"), 4, 0.85
    )
    expected = brute_force_clusters(
        {doc_id: shingles(text, 4) for doc_id, text in rows}, "0.85"
    )
    assert [row[2] for row in expected] == [
        1,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        13,
        15,
    ]
    assert collect_tuples(groups) == [
        (None, 1, 5),
        *sorted([*expected, expected[9], (8, 1, 8)]),
    ]


def test_deduplicates_by_text_not_doc_id(spark):
    text_a, text_b, text_c, text_d = (
        " ".join(random_words(random.Random(seed), 40)) for seed in range(4)
    )
    expected = [
        (None, text_d),
        *sorted([(1, text_a), (1, text_b)]),
        (2, text_c),
        (3, None),
    ]
    duplicates = [(1, text_a), (None, text_c), (4, f"{text_b} more"), (None, text_d)]
    docs = with_conflicting_columns(
        table(spark, duplicates + expected), "number", "key", "component_id"
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert collect_tuples(result, "doc_id", "text") == expected


def test_below_threshold_template_variants_do_not_probe_each_other(spark, monkeypatch):
    rng = random.Random(0)
    build_probes = jaccard._travellers
    probe_counts = []
    template = random_words(rng, 103)
    rows = [
        (n, " ".join(template + random_words(rng, 12, vocabulary=10**9)))
        for n in range(600)
    ]

    def build_probes_spy(prefixes):
        probe_counts.append(build_probes(prefixes).count())
        return build_probes(prefixes)

    monkeypatch.setattr(jaccard, "_travellers", build_probes_spy)
    docs = table(spark, [*rows, (-1, " ".join(template))])
    pairs = similar_pairs(docs, 4, 0.85, shard_shingles=3000).pairs
    assert collect_tuples(pairs, "a", "b") == [(-1, n) for n in range(600)]
    assert probe_counts[0] < 1.1 * len(rows)
