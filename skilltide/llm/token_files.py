"""Read and write tokenized training data as Arrow IPC files of fixed-length sequences.

Token ids are concatenated across documents and packed into sequences, one per row:

``input_ids``       fixed-size list of uint16, or of uint32 for a larger vocabulary
``attention_mask``  fixed-size list of booleans, false for the padding at the end of a file
``doc_ids``         ids of the documents that start in this sequence
``doc_starts``      start offsets of those documents within the sequence

Every record batch in a file except the last has the same row count, so a sequence can be located
directly from its index and read zero-copy from the memory-mapped file.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skilltide.llm.encoder import Encoder, broadcast_tokenizer, encoder_for
from skilltide.llm.shard_files import (
    new_file,
    open_file,
    read_manifest,
    shard_name,
    write_shards,
)
from skilltide.llm.tasks import Batches, iter_chunks, map_batches
from skilltide.llm.words import select_id_and_text
from skilltide.sources.files import Location

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
TEXT_BYTES_PER_FILE = 256 * 1024 * 1024

# Token ids are not sent back to the JVM here, which leaves more memory to speed up encoding.
_CHUNK_BYTES = 4 * 1024 * 1024
_WORD_CACHE_SIZE = 1_000_000
# Range partitions are balanced by row count, not bytes, so use several per core to reduce skew.
_FILES_PER_CORE = 8
_MANIFEST_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the tokens in ``doc_id`` order.

    Documents are range-partitioned by id, with one file per partition in the new ``folder``. The
    partition count keeps the average input size per file within ``text_bytes_per_file``. Returns
    the manifest, with columns ``file``, ``n_documents``, ``n_sequences`` and ``n_tokens``.

    A null or empty text is written as a single EOS token, and a long text spans multiple
    sequences. Rows are not deduplicated. Null ids sort last, and ties on id are broken by a hash
    of the text. Extra columns are ignored, and empty input produces no files.
    """
    if eos_id < 0 or sequence_length < 1 or text_bytes_per_file < 1:
        raise ValueError(
            "the end id must not be negative, and sequences and files not empty"
        )
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, "text", _CHUNK_BYTES)
        if first := next(chunks, None):
            encoder = encoder_for(tokenizer_bc.value)
            packed = _pack_sequences(
                chain([first], chunks), encoder, eos_id, sequence_length
            )
            yield pa.RecordBatch.from_pylist(
                [_store(packed, uri, shard_name(".arrow"))]
            )

    sort_keys = (F.asc_nulls_last("doc_id"), F.col("tie"))
    texts = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    num_files = _file_count(texts, text_bytes_per_file)
    sorted_texts = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return write_shards(sorted_texts, folder, write_partition, _MANIFEST_SCHEMA)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, token_ids)`` for each stored document, including its EOS token.

    ``start`` is the document's global token offset, excluding padding. With ``as_bytes``, the
    token ids are packed into one binary value as little-endian unsigned 32-bit integers.
    """
    uri = Location(spark, folder).qualified_uri

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{uri}/{entry['file']}") as token_file:
                start = entry["start"]
                for doc_ids, offsets, ids in token_file.documents():
                    values = (
                        _as_binary(offsets, ids) if as_bytes else _as_list(offsets, ids)
                    )
                    columns = {"doc_id": doc_ids, "start": start + offsets[:-1]}
                    yield pa.record_batch({**columns, "token_ids": values})
                    start += len(ids)

    manifest = read_manifest(spark, uri, _MANIFEST_SCHEMA)
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files = manifest.select("file", start.alias("start")).repartition(
        max(manifest.count(), 1)
    )
    data_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        files, read_partition, f"doc_id long, start long, token_ids {data_type}"
    )


class TokenFile:
    """Random-access reader for the sequences in one file, for use in a training data loader."""

    def __init__(self, uri: str):
        self._source = open_file(uri)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])
        last_batch = self._reader.num_record_batches - 1
        self._length = (
            last_batch * self._batch_rows + self._reader.get_batch(last_batch).num_rows
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the file."""
        batch_index, row = divmod(range(self._length)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Int64Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as document ids, offsets and flattened token ids."""
        buffer = _TokenBuffer()
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ids = batch["input_ids"]
            starts = batch["doc_starts"]
            sequence_indices = pc.list_parent_indices(starts).to_numpy()
            buffer.add(
                batch["doc_ids"].flatten(),
                sequence_indices * ids.type.list_size + starts.flatten().to_numpy(),
                ids.flatten().to_numpy()[
                    : batch["attention_mask"].flatten().true_count
                ],
            )
            is_last = batch_index == self._reader.num_record_batches - 1
            if end_offset := buffer.size if is_last else buffer.starts[-1]:
                doc_ids, starts, ids = buffer.take(end_offset)
                yield doc_ids, np.append(starts, end_offset), ids


class _TokenBuffer:
    """FIFO buffer of token ids that tracks document start offsets."""

    def __init__(self):
        self.size = 0
        self.starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._ids: list[np.ndarray] = []

    def add(self, doc_ids: pa.Int64Array, starts: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.starts = np.append(self.starts, self.size + starts)
        self._ids.append(ids)
        self.size += len(ids)

    def take(self, count: int) -> tuple[pa.Int64Array, np.ndarray, np.ndarray]:
        ids = np.concatenate(self._ids) if len(self._ids) > 1 else self._ids[0]
        num_docs = np.searchsorted(self.starts, count)
        result = self._doc_ids[:num_docs], self.starts[:num_docs], ids[:count]
        self._doc_ids, self.starts = (
            self._doc_ids[num_docs:],
            self.starts[num_docs:] - count,
        )
        self._ids, self.size = [ids[count:]], self.size - count
        return result


def _file_count(texts: DataFrame, bytes_per_file: int) -> int:
    """Compute the file count from the total text size, raising it if needed to use all cores."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    min_files = max(
        num_cores, min(num_cores * _FILES_PER_CORE, total_bytes // _CHUNK_BYTES)
    )
    return max(math.ceil(total_bytes / bytes_per_file), min_files)


def _pack_sequences(
    chunks: Batches, encoder: Encoder, eos_id: int, seq_len: int
) -> Iterator[pa.RecordBatch]:
    fits_uint16 = max(encoder.largest_id, eos_id) <= np.iinfo(np.uint16).max
    buffer = _TokenBuffer()
    tokens_per_batch = SEQUENCES_PER_BATCH * seq_len
    for chunk in chunks:
        encoded = encoder.encode_all(chunk["text"], _WORD_CACHE_SIZE)
        offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy().astype(np.uint16 if fits_uint16 else np.uint32)
        starts = offsets[:-1] + np.arange(len(chunk))
        buffer.add(chunk["doc_id"], starts, np.insert(ids, offsets[1:], eos_id))
        while buffer.size >= tokens_per_batch:
            yield _build_sequence_batch(*buffer.take(tokens_per_batch), seq_len)
    if buffer.size:
        yield _build_sequence_batch(*buffer.take(buffer.size), seq_len)


def _build_sequence_batch(
    doc_ids: pa.Int64Array, starts: np.ndarray, ids: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    mask = np.arange(len(padded)) < len(ids)
    list_offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len))
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_len),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
        "doc_starts": _as_list(list_offsets, starts % seq_len),
    }
    return pa.record_batch(
        columns, metadata={"sequences_per_batch": str(SEQUENCES_PER_BATCH)}
    )


def _store(batches: Iterator[pa.RecordBatch], folder: str, file_name: str) -> dict:
    entry = {"file": file_name, "n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    first = next(batches)
    with new_file(f"{folder}/{file_name}") as sink, pa.ipc.new_file(
        sink, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            entry["n_documents"] += len(batch["doc_ids"].flatten())
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
    return entry


def _as_list(offsets: Iterable[int], values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _as_binary(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    byte_offsets = pa.array(4 * offsets, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
