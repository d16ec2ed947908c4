"""Tests that token files store all token IDs in document order and support random access to sequences."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from skilltide.llm import queries
from skilltide.llm.token_files import TokenFile, read_token_files, write_token_files
from skilltide.session import overriding
from tests.llm.corpus import (
    load_sample_rows,
    table,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.llm.test_bpe import ids_of
from tests.support import sample_tables_dir, collect_tuples

ROWS = [
    (-3, "First"),
    (1, None),
    (2, ""),
    (3, "long text " * 3000),
    (4, "twice"),
    (4, "twice"),
]
ROWS += [(n, f"document {n} " * n) for n in range(5, 40)] + [(None, "no id")]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_round_trip_preserves_document_order_across_files(spark, tmp_path, end_id):
    docs = with_conflicting_columns(table(spark, ROWS[::-1]), "tie", "start")
    output_dir = str(tmp_path / "a b")
    size_options = {"sequence_length": 8, "text_bytes_per_file": 5000}
    manifest = write_token_files(
        docs, output_dir, tokenizer_path(), end_id, **size_options
    )
    token_ids = [[*ids_of(text), end_id] for _, text in ROWS]
    expected = list(
        zip(
            accumulate(map(len, token_ids), initial=0),
            (row[0] for row in ROWS),
            token_ids,
        )
    )
    assert (
        collect_tuples(
            read_token_files(spark, output_dir), "start", "doc_id", "token_ids"
        )
        == expected
    )

    files = collect_tuples(manifest, "file", "n_sequences")
    unmasked_ids = []
    assert len(files) > 3
    for name, sequence_count in files:
        with TokenFile(f"{output_dir}/{name}") as token_file:
            assert len(token_file) == sequence_count
            for sequence, mask in token_file:
                assert len(sequence) == len(mask) == 8
                unmasked_ids += sequence[np.array(mask)].tolist()
    assert unmasked_ids == sum(token_ids, [])


def test_file_count_scales_with_text_bytes(spark, tmp_path):
    file_count = spark.sparkContext.defaultParallelism + 4
    docs = table(spark, [(n, "five " * 20) for n in range(10 * file_count)])
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        manifest = write_token_files(docs, str(tmp_path), tokenizer_path(), 1, 8, 1000)
    assert collect_tuples(manifest, "n_documents") == [(10,)] * file_count


def test_sequences_are_zero_copy_views_of_arrow_file(spark, tmp_path):
    write_token_files(
        table(spark, [(1, "a b c " * 1000)]), str(tmp_path), tokenizer_path(), 1, 3
    )
    [path] = tmp_path.glob("*.arrow")
    assert pa.ipc.open_file(path).schema.field("input_ids").type == pa.list_(
        pa.uint16(), 3
    )
    with TokenFile(str(path)) as token_file:
        allocated_before = pa.total_allocated_bytes()
        (middle, _), (last, mask) = token_file[700], token_file[-1]
        assert pa.total_allocated_bytes() <= allocated_before
        assert middle.tolist() == ids_of("a b c")
        assert (last.tolist(), mask.to_pylist()) == ([1, 0, 0], [True, False, False])


def test_empty_input_writes_no_files_and_existing_output_is_rejected(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), tokenizer_path(), 1
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, ROWS), str(tmp_path), tokenizer_path(), 1)


def test_round_trip_checksums_match_sample_documents(spark):
    expected, start = [], 0
    for doc in sorted(
        load_sample_rows("documents", "sf0.001"), key=lambda doc: doc["doc_id"]
    ):
        token_ids = np.array([*ids_of(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        collect_tuples(
            queries.token_file_round_trip(spark, sample_tables_dir("sf0.001"))
        )
        == expected
    )
