"""Tests for collocation mining against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skilltide.llm import collocations
from skilltide.llm.abbreviations import MAX_CODES, Abbreviations
from skilltide.llm.collocations import FILTER_WORDS, mine_collocations, top_collocations
from skilltide.llm.stripes import (
    OTHER,
    PrefixFilter,
    build_local_stripes,
    merge_stripes,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

TEXT_SCHEMA = "lang string, text string"


def expected_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, *words[start:stop]] += 1
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= min_count
    }
    subsumed = {
        (lang, *words[start:stop])
        for (lang, *words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + bool(start))
        if 100 * count >= 80 * counts[lang, *words[start:stop]]
    }
    result = []
    for lang, *words in candidates.keys() - subsumed:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        score = 2_000_000 * count // sum(weakest_split)
        result.append(
            (lang, " ".join(words), count, *weakest_split, counts[lang,], score)
        )
    return sorted(result)


def make_edge_case_texts() -> list[tuple]:
    rng = random.Random(0)
    words = ["the"] * 8 + [
        "New York",
        "new york city hall",
        "ha ha ha",
        "É",
        "é",
        "a\u00a0b",
        "🚀",
    ]
    words += ["\uffff", "\0", *(f"w{n}" for n in range(12))]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r"]

    def make_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, 60))
        )

    rows = [
        (rng.choice(["en", "en", "de", "und", "", None]), make_text().strip())
        for _ in range(300)
    ]
    return (
        rows
        + rows[:10]
        + [("en", None), ("fr", ""), ("es", " . "), ("it", "x y " * 100_000)]
    )


@pytest.mark.parametrize(("max_words", "filter_words"), [(4, FILTER_WORDS), (3, 2)])
@pytest.mark.usefixtures("nothing_is_broadcast")
def test_counts_scores_and_ranks_are_exact_even_with_saturated_filter(
    spark, max_words, filter_words
):
    rows = make_edge_case_texts()
    docs = with_conflicting_columns(
        table(spark, rows, TEXT_SCHEMA), "phrase", "count", "prefix", "word"
    )
    result = mine_collocations(
        docs.repartition(5), max_words, 4, filter_words=filter_words
    )
    expected = expected_collocations(rows, max_words, 4)
    assert collect_tuples(result) == expected
    ranks, expected_top = Counter(), []
    for lang, phrase, *_ in sorted(
        expected, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        expected_top += [(lang, ranks[lang], phrase)] * (ranks[lang] <= 40)
    assert collect_tuples(
        top_collocations(result, 40), "lang", "rank", "phrase"
    ) == sorted(expected_top)


def test_subsumption_starts_at_80_percent_and_chains_through_dropped_phrases(spark):
    rows = [("at", "a b c")] * 8 + [("at", "a b. b c")] * 2
    rows += [("below", "a b c")] * 7 + [("below", "a b")] * 2
    rows += (
        [("chain", "a b c d")] * 16 + [("chain", "a b c")] * 4 + [("chain", "a b")] * 5
    )
    result = mine_collocations(table(spark, rows, TEXT_SCHEMA), min_count=2)
    assert collect_tuples(result, "lang", "phrase") == [
        ("at", "a b c"),
        ("below", "a b"),
        ("below", "a b c"),
        ("chain", "a b c d"),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    left_count = 2**62 - 1
    right_count = 2**62 - 3
    pair_count = 2**62 - 4
    entries = [("", "a", left_count), ("", "b", right_count), ("a", "b", pair_count)]
    entries += [("a", OTHER, left_count - pair_count), ("b", OTHER, right_count)]
    schema = "lang string, prefix string, word string, count long"
    stripes = table(spark, [("en", *entry) for entry in entries], schema)
    monkeypatch.setattr(collocations, "_all_stripes", lambda *_: stripes)
    result = mine_collocations(table(spark, [], TEXT_SCHEMA))
    assert collect_tuples(result) == [
        (
            "en",
            "a b",
            pair_count,
            left_count,
            right_count,
            left_count + right_count,
            999_999,
        )
    ]


def test_hot_prefix_is_sharded_by_next_word_and_preserves_counts():
    text = ". ".join(f"the w{n % 400}" for n in range(1200)) + ". the"
    match_all_filter = PrefixFilter(1, np.array([-1]), spans=np.array([8]), shares=64)
    payloads = build_local_stripes(
        pa.array(["en"]), pa.array([text]), match_all_filter
    )["stripes"].to_pylist()
    shards = [
        stripe.split(" ")
        for stripe in re.findall("(?m)^the\t(.*)", "\n".join(payloads))
    ]
    assert len(shards) == 8 and max(map(len, shards)) < 100
    assert sorted(sum(shards, [])) == sorted([OTHER, *(f"w{n}:3" for n in range(400))])


def test_merge_sums_shard_across_batches_before_collapsing_rare_words():
    rows = [(0, "a\tb:2 c"), (0, "a\tb :4\nx\t"), (1, "a\td"), (1, "a\td"), (1, "a\td")]
    batches = [
        pa.record_batch({"lang": ["en"], "share": [shard], "stripes": [stripes]})
        for shard, stripes in rows
    ]
    merged = pa.Table.from_batches(merge_stripes(batches, min_count=3)).drop_columns(
        "lang"
    )
    entries = sorted(tuple(entry.values()) for entry in merged.to_pylist())
    assert entries == [("a", OTHER, 5), ("a", "b", 3), ("a", "d", 3), ("x", OTHER, 1)]


def test_abbreviating_common_words_more_than_halves_stripe_size():
    rng = random.Random(1)
    words = [f"longword{n}" for n in range(3000)]
    columns = pa.array(["en"]), pa.array([" ".join(rng.choices(words, k=20_000))])
    match_all_filter = PrefixFilter(2, np.array([-1]), spans=np.array([1]), shares=64)
    encoded = build_local_stripes(
        *columns, match_all_filter, Abbreviations(pa.array(words))
    )
    assert encoded.nbytes < build_local_stripes(*columns, match_all_filter).nbytes / 2


def test_codes_are_bounded_and_do_not_collide_with_words_or_separators():
    words = pa.array([f"w{n}" for n in range(MAX_CODES + 2)] + ["É", "\0", OTHER])
    abbreviations = Abbreviations(pa.concat_arrays([words[:5], words]))
    encoded = abbreviations.shortened(words)
    assert all(
        re.fullmatch(r"[A-Z][^\s:]{0,2}", code)
        for code in encoded[:MAX_CODES].to_pylist()
    )
    assert encoded[MAX_CODES:] == words[MAX_CODES:]
    assert abbreviations.spelled_out(encoded) == words


def test_edge_case_counts_are_exact_with_partially_encoded_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(collocations, "MAX_CODES", 12)
    rows = make_edge_case_texts()
    result = mine_collocations(table(spark, rows, TEXT_SCHEMA), min_count=4)
    assert collect_tuples(result) == expected_collocations(rows, 4, 4)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "alone")]])
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert (
        collect_tuples(
            top_collocations(mine_collocations(table(spark, rows, TEXT_SCHEMA)), 5)
        )
        == []
    )
