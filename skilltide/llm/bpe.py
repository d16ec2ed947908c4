"""BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is bisected into short pieces without regard to token boundaries, and the pieces are
encoded in parallel. Adjacent pieces are then merged bottom-up: a window around each boundary is
re-encoded, and doubled in size until its tokens exactly match those on both sides.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.encoder import Encoder, broadcast_tokenizer, encoder_for
from skilltide.llm.tasks import (
    Batches,
    to_list_array,
    iter_chunks,
    map_batches,
    map_groups,
)
from skilltide.llm.words import select_id_and_text

PIECE_BYTES = 32 * 1024

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_PIECES_SCHEMA = "doc_id long, digest string, place int, text string, repeats long, token_ids array<int>"
_INITIAL_WINDOW_SIZE = 128
_MIN_MATCHING_TOKENS = 16
_IDS_PER_CHUNK = 500_000


class _Piece(NamedTuple):
    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    piece_bytes: int = PIECE_BYTES,
    and_decode: bool = False,
) -> DataFrame:
    """Return ``(doc_id, token_ids)`` per row, matching the tokenizer's output for the full ``text``.

    Texts longer than ``piece_bytes`` are split, encoded and merged; the rest are encoded without a
    shuffle. ``and_decode`` also applies :func:`decode`, without a second Python worker per task.

    A null or empty text yields no token ids. Null document ids and duplicate rows are encoded
    normally, extra columns are ignored, and empty input yields empty output.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def add_token_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            ids = encoder_for(tokenizer_bc.value).encode_all(chunk["text"])
            yield chunk.append_column("token_ids", ids)

    def encode_short_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        return maybe_decode(
            chunk.drop_columns("text") for chunk in add_token_ids(batches)
        )

    def maybe_decode(encoded: Batches) -> Batches:
        return _decode_batches(tokenizer_bc, encoded) if and_decode else encoded

    def merge_pieces(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("place")
        ids = (piece.values.to_numpy() for piece in pieces["token_ids"])
        leaves = list(map(_Piece, pieces["text"].to_pylist(), ids))
        root = _concatenate(encoder_for(tokenizer_bc.value), leaves)
        row = pieces.select(["repeats", "doc_id"]).slice(0, 1)
        row = row.append_column("token_ids", to_list_array([root.ids], np.int32))
        return pa.Table.from_batches(maybe_decode(row.to_batches()))

    texts = select_id_and_text(docs)
    is_long = F.octet_length("text") > piece_bytes
    pieces = texts.filter(is_long).withColumn("digest", F.sha2("text", 256))
    pieces = pieces.select(
        "doc_id",
        "digest",
        F.posexplode(_bisect_text(F.col("text"), piece_bytes)).alias("place", "text"),
    )
    pieces = pieces.groupBy(*pieces.columns).agg(F.count("*").alias("repeats"))
    pieces, schema = map_batches(pieces, add_token_ids, _PIECES_SCHEMA), (
        _DECODED_SCHEMA if and_decode else _ENCODED_SCHEMA
    )
    merged = map_groups(
        pieces, ["doc_id", "digest"], merge_pieces, f"repeats long, {schema}"
    )
    merged = merged.withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
    return map_batches(texts.filter(~is_long), encode_short_texts, schema).union(
        merged.drop("repeats")
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode token ids, including special tokens, and return ``(doc_id, token_ids, text)``.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary token ids are
    skipped. Duplicate rows are preserved, and extra columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    normalized = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), ids)
    return map_batches(
        normalized,
        lambda batches: _decode_batches(tokenizer_bc, batches),
        _DECODED_SCHEMA,
    )


def _decode_batches(
    tokenizer_bc: Broadcast, encoded: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(encoded, "token_ids", _IDS_PER_CHUNK):
        decode_ids = encoder_for(tokenizer_bc.value).tokenizer.decode
        id_arrays = (ids.values.drop_null().to_numpy() for ids in chunk["token_ids"])
        texts = [
            decode_ids(ids[ids >= 0].tolist(), skip_special_tokens=False)
            for ids in id_arrays
        ]
        yield chunk.append_column("text", pa.array(texts, pa.string()))


def _bisect_text(text: Column, piece_bytes: int) -> Column:
    """Repeatedly bisect ``text`` until the average piece is at most ``piece_bytes`` long."""

    def split_in_half(piece: Column) -> Column:
        middle = F.shiftright(F.length(piece), 1)
        return F.array(F.left(piece, middle), F.substr(piece, middle + 1))

    levels = F.sequence(F.lit(1), F.ceil(F.log2(F.octet_length(text) / piece_bytes)))
    return F.aggregate(
        levels,
        F.array(text),
        lambda pieces, _: F.flatten(F.transform(pieces, split_in_half)),
    )


def _concatenate(encoder: Encoder, pieces: list[_Piece]) -> _Piece:
    if len(pieces) == 1:
        return pieces[0]
    middle = len(pieces) // 2
    left = _concatenate(encoder, pieces[:middle])
    right = _concatenate(encoder, pieces[middle:])
    return _Piece(left.text + right.text, _merge_token_ids(encoder, left, right))


def _merge_token_ids(encoder: Encoder, left: _Piece, right: _Piece) -> np.ndarray:
    """Return the token ids for the concatenated text of two adjacent pieces.

    A token sequence is a text's BPE encoding if and only if every adjacent pair is the encoding of
    its own text. Two encodings can therefore be spliced wherever they have the same tokens at the
    same position. The matching run must be long enough to cover any added token, because added
    tokens are matched before BPE is applied.
    """
    min_overlap = max(_MIN_MATCHING_TOKENS, encoder.longest_added_token)

    def find_splice_point(
        piece_ids: np.ndarray, shared_ids: np.ndarray, window_ids: np.ndarray
    ) -> tuple[int, int] | None:
        """Return how many ids to take from the piece and how many to skip in the window.

        Returns ``None`` if too few tokens match. All arrays are ordered towards the boundary.

        ``shared_ids`` encodes the text common to the piece and the window. That text is a suffix of
        the piece and a prefix of the window, which aligns their tokens without character offsets.
        """
        prefix_length = _common_prefix_length(shared_ids, window_ids)
        suffix_length = _common_prefix_length(shared_ids[::-1], piece_ids[::-1])
        if prefix_length + suffix_length - len(shared_ids) < min_overlap:
            return None
        return len(piece_ids) - len(shared_ids) + prefix_length, prefix_length

    window_size = _INITIAL_WINDOW_SIZE
    while True:
        tail = left.text[-window_size:]
        head = right.text[:window_size]
        window_ids = encoder.encode(tail + head)
        left_splice = right_splice = (0, 0)
        if window_size < len(left.text):
            left_splice = find_splice_point(left.ids, encoder.encode(tail), window_ids)
        if window_size < len(right.text):
            right_splice = find_splice_point(
                right.ids[::-1], encoder.encode(head)[::-1], window_ids[::-1]
            )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            middle_ids = window_ids[left_splice[1] : len(window_ids) - right_splice[1]]
            suffix_ids = right.ids[len(right.ids) - right_splice[0] :]
            return np.concatenate([left.ids[: left_splice[0]], middle_ids, suffix_ids])
        window_size *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
