"""Tests for tree-merge exact deduplication against a dict-based reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skilltide.llm import exact_dedup
from skilltide.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (2**63 - 1, ""),
    (None, ""),
    (None, "no id"),
    (None, "no id"),
    (-1, "A"),
]
EDGE_CASE_ROWS += [
    (-2, "a"),
    (-3, "a "),
    (-4, "twice"),
    (-4, "twice"),
    (-5, LONG_TEXT + "1"),
    (-6, LONG_TEXT + "2"),
]


def expected_groups(rows: list[tuple], choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    result = []
    for ids in groups.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        result += [(doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids]
    return sorted(result, key=repr)


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 4)]
)
def test_multi_round_merge_handles_hot_key_and_edge_case_rows(
    spark, keep, choose, fan_in
):
    rng = random.Random(fan_in)
    rows = EDGE_CASE_ROWS + [
        (n, f"text {rng.randrange(900) if n % 3 else 'hot'}") for n in range(4000)
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "fingerprint", "keep_id"
    ).repartition(11)
    groups = exact_duplicates(docs, keep, fan_in=fan_in).drop("text_sha256")
    assert sorted(collect_tuples(groups), key=repr) == expected_groups(rows, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.sha2(F.left(text, F.lit(1)), 256)
    )
    rows = [(n, f"text {n % 5}") for n in range(20)]
    groups = exact_duplicates(table(spark, rows)).drop("text_sha256")
    assert sorted(collect_tuples(groups), key=repr) == expected_groups(rows, min)


def test_run_is_partitioned_evenly_across_peer_nodes_only():
    run = np.zeros(3000, exact_dedup._ENTRY_DTYPE)
    run["fingerprint"] = sorted(random.Random(n).randbytes(40) for n in range(len(run)))
    partitions = exact_dedup._partition_run(
        run, node=14, nodes=27, stride=9
    ).to_pydict()
    assert partitions["node"] == [5, 14, 23]
    assert all(900 < len(part) // run.itemsize < 1100 for part in partitions["run"])


def test_deduplication_keeps_one_full_row_per_normalised_text(spark):
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_ROWS), "fingerprint", "keep_id", "group_size"
    )
    deduped = drop_exact_duplicates(docs, text=F.lower(F.trim("text")))
    assert deduped.columns == docs.columns
    expected_ids = [None, -(2**63), -6, -5, -4, -3]
    assert collect_tuples(deduped, "doc_id", "keep_id") == [
        (doc_id, "own keep_id") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(table(spark, [])).isEmpty()
