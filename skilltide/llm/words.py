"""Tokenize text into words by splitting on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.llm.tasks import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so expensive work runs once per distinct word.

    Text ``i`` has the words ``spellings[codes[offsets[i]:offsets[i + 1]]]``.
    """

    spellings: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def replaced_by(self, replacements: pa.ListArray) -> pa.ListArray:
        """Look up each word's replacement list by its code and concatenate the lists per text."""
        per_word = replacements.take(self.codes)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(self.offsets), per_word.values
        )


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts into dictionary-encoded words. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`text_or_empty` to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
