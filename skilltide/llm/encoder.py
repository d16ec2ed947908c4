"""Wrapper for using a BPE tokenizer from the ``tokenizers`` library in Spark tasks."""

import json
import os
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skilltide.llm.tasks import to_list_array
from skilltide.llm.words import split_words

MAX_DEFINITION_BYTES = 64 * 1024 * 1024
WORD_CACHE_SIZE = 500_000

_WORDS_PER_CALL = 256
_WHITE_SPACE = " \t\n\v\f\r"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer file at the local ``path`` for use with :func:`encoder_for`."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    definition = Path(path).read_text(encoding="utf-8")
    model = json.loads(definition)["model"]
    if "merges" not in model or model.get("dropout"):
        raise ValueError(f"{path} is not a deterministic BPE tokenizer")
    return spark.sparkContext.broadcast(definition)


class Encoder:
    """Encodes text like ``tokenizers``, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self.tokenizer = _load_tokenizer(definition)
        self._definition = definition
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_added_token = max(
            (len(token.encode()) for token in added), default=0
        )
        self._by_word = self._drops_white_space() and set(_WHITE_SPACE).isdisjoint(
            "".join(added)
        )

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self.tokenizer.get_vocab().values())

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory(self._definition)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return _ids(self.tokenizer, text)

    def encode_all(
        self, texts: pa.StringArray, memory: int = WORD_CACHE_SIZE
    ) -> pa.ListArray:
        """Return the token ids of each text in a batch.

        If no token depends on whitespace, a text's ids are the concatenation of its words' ids.
        In that case, only words missing from this worker's cache of size ``memory`` are tokenized.
        """
        if not self._by_word:
            return to_list_array(
                [self.encode(text) for text in texts.to_pylist()], np.int32
            )
        words = split_words(texts)
        return words.replaced_by(self._memory.ids_of(words.spellings, memory))

    def _drops_white_space(self) -> bool:
        words = ["It", "'s", "1", "2", "\u0301", ".", ".", "é"]
        per_word_ids = np.concatenate([self.encode(word) for word in words])
        return bool(self.tokenizer.model.end_of_word_suffix) and all(
            np.array_equal(self.encode(space.join(["", *words, "", ""])), per_word_ids)
            for space in _WHITE_SPACE
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, cached across tasks."""
    # Spark gives each task one core, but tokenizers would start a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class _WordMemory:
    """LFU cache of token ids by word. On overflow, it evicts down to half its capacity."""

    def __init__(self, definition: str):
        # Words are tokenized in batches, each followed by a separator token that no word contains.
        self._tokenizer = _load_tokenizer(definition)
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.string())
        self._ids = to_list_array([], np.int32)
        self._uses = np.empty(0, np.int64)

    def ids_of(self, unique_words: pa.StringArray, capacity: int) -> pa.ListArray:
        if len(self._words) > capacity:
            most_used = np.argsort(self._uses, kind="stable")[-capacity // 2 :]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used] // 2
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(unique_words.take(misses).cast(pa.string()))
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.StringArray) -> None:
        values = words.to_numpy(zero_copy_only=False)
        batches = (
            values[i : i + _WORDS_PER_CALL]
            for i in range(0, len(values), _WORDS_PER_CALL)
        )
        encoded = [_ids(self._tokenizer, "\n".join(batch) + "\n") for batch in batches]
        ids = np.concatenate([np.empty(0, np.int32), *encoded])
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        new_ids = pa.ListArray.from_arrays(
            np.append(0, ends), ids[ids != self._separator]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.append(self._uses, np.zeros(len(words), np.int64))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )
