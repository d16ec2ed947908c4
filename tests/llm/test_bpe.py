"""Tests that BPE encoding and decoding match the tokenizers library run on the full text."""

import hashlib
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skilltide.llm import bpe, encoder, queries
from tests.llm.corpus import (
    random_words,
    load_sample_rows,
    table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import sample_tables_dir, collect_tuples

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    "a",
    "ab",
    "the ",
    " ",
    "\n",
    "\u00a0",
    "'s",
    "'",
    "7",
    ".",
    "Σ",
    "İ",
    "🙂",
    "語",
]
FRAGMENTS += [
    "\u1100",
    "\u1161",
    "\u0301",
    "\u0323",
    "<|endoftext|>",
    "<|",
    "\x00",
    "\x1c",
    "\v",
]
repeated_fragments = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 90, 301])
)
edge_case_texts = st.lists(repeated_fragments, max_size=25).map("".join)


@cache
def library(name: str = TOKENIZERS[0]) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def own(name: str) -> encoder.Encoder:
    return encoder.Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def ids_of(text: str | None, name: str = TOKENIZERS[0]) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(text=edge_case_texts, cuts=st.lists(st.floats(0, 1), min_size=1, max_size=5))
def test_concatenated_chunks_match_full_text_encoding(name, text, cuts):
    offsets = [0, *sorted(int(cut * len(text)) for cut in cuts), len(text)]
    chunks = [text[start:stop] for start, stop in zip(offsets, offsets[1:])]
    pieces = [bpe._Piece(chunk, own(name).encode(chunk)) for chunk in chunks]
    assert bpe._concatenate(own(name), pieces).ids.tolist() == ids_of(text, name)


def test_concatenating_prose_reencodes_only_a_small_window(monkeypatch):
    bpe_encoder = own(TOKENIZERS[0])
    text = " ".join(random_words(random.Random(0), 5000))
    windows = []
    pieces = [
        bpe._Piece(chunk, bpe_encoder.encode(chunk))
        for chunk in (text[:9001], text[9001:])
    ]
    encode = bpe_encoder.encode
    monkeypatch.setattr(
        bpe_encoder, "encode", lambda window: windows.append(window) or encode(window)
    )
    assert bpe._concatenate(bpe_encoder, pieces).ids.tolist() == ids_of(text)
    assert sum(map(len, windows)) < 1000


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=3))
def test_word_cache_eviction_does_not_change_token_ids(texts):
    encoded = own(TOKENIZERS[0]).encode_all(
        pa.array(["unused", *texts]).slice(1), memory=10
    )
    assert encoded.to_pylist() == [ids_of(text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_on_edge_case_rows(spark, name):
    long_text = " ".join(random_words(random.Random(1), 9000))
    unspaced_text = "é🙂a" * 2500
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, long_text),
        (4, long_text),
        (4, long_text),
        (4, unspaced_text),
    ]
    rows += [(5, "It's<|endoftext|>42"), (5, "It's<|endoftext|>42")]
    docs = with_conflicting_columns(
        table(spark, rows), "token_ids", "digest", "place", "repeats"
    )
    encoded = bpe.encode(docs, tokenizer_path(name), piece_bytes=700)
    expected = [(doc_id, ids_of(text, name)) for doc_id, text in rows]
    expected = [
        (*row, library(name).decode(row[1], skip_special_tokens=False))
        for row in expected
    ]
    decoded = bpe.decode(
        with_conflicting_columns(encoded, "text"), tokenizer_path(name)
    )
    assert sorted(collect_tuples(decoded), key=repr) == sorted(expected, key=repr)


def test_decode_skips_null_and_invalid_token_ids(spark):
    rows = [(1, None), (2, [None, -1, 10**6, *ids_of("a")])]
    encoded = table(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_tuples(bpe.decode(encoded, tokenizer_path()), "text") == [
        ("",),
        ("a</w>",),
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(
        bpe.encode(table(spark, []), tokenizer_path()), tokenizer_path()
    ).isEmpty()


def test_round_trip_digests_match_reference_on_sample_documents(spark):
    expected = []
    for doc in load_sample_rows("documents", "sf0.001"):
        ids = ids_of(doc["text"])
        texts = " ".join(map(str, ids)), library().decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_tuples(
        queries.bpe_round_trip(spark, sample_tables_dir("sf0.001"))
    ) == sorted(expected)
