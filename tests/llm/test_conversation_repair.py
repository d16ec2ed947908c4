"""Tests for conversation repair against brute-force search, using deliberately corrupted synthetic turns."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from skilltide.llm import turn_alignment
from skilltide.llm.conversation_repair import repair_conversations
from skilltide.llm.queries import repair_audits
from skilltide.session import overriding
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Find the lowest-cost valid repair of ``(role, text, fault)`` turns by best-first search."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, output = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in output)
        if not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, output
        if (position, role_codes[-1:], audit[-1:] == "I") in visited:
            continue
        visited.add((position, role_codes[-1:], audit[-1:] == "I"))
        edits = [(2, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            edits.append((3, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((bool(fault), "K", 1, [(role, text)]))
                edits += [
                    (2 + bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + step,
                    (*output, *new_turns),
                ),
            )


def expected_audit(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Compute the audit for one conversation's ``(turn, role, text)`` rows in plain Python."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns, seen = [], set()
    for *_, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        turns.append(
            (role, text, next((name for name in checks if checks[name]), None))
        )
        seen.add((role, text))
    turn_numbers = {row[1] for row in rows} - {None}
    gap_count = (
        len(set(range(min(turn_numbers), max(turn_numbers))) - turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(turn[2] == name for turn in turns)
        for name in ("blank", "duplicate", "truncated")
    ]
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, output = brute_force_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, output)).encode()).hexdigest()
    return conv_id, gap_count, *fault_counts, invalid_transitions, cost, audit, digest


def make_edge_case_turns(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "", None]
    texts = [None, "", " \t\n", "\u00a0", "Again.", "Again.", "é🚀? \r\n"]
    for conv_id in [None, *range(60)]:
        for position in range(rng.choice([1, 2, 3, 5, 8, 13, 45])):
            turn = rng.choice([position * 2] * 6 + [None, position, -1])
            text = rng.choice(
                [f"Text {position}!"] * 3 + [f"Cut {position}", rng.choice(texts)]
            )
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rows


def test_short_patterns_get_min_cost_audit_with_lexicographic_tie_break():
    turn_types = [*product("suat", (None, "truncated")), ("u", "blank")]
    for length in range(5):
        for pattern in product(turn_types, repeat=length):
            signatures = tuple(
                turn_alignment.TurnSignature(*turn_type) for turn_type in pattern
            )
            repairs = turn_alignment.cheapest_repairs(
                signatures, turn_alignment.START_STATE
            )
            best = min(
                turn_alignment.ended(repair, state) for state, repair in repairs.items()
            )
            assert (
                best
                == brute_force_repair([(role, "", fault) for role, fault in pattern])[
                    :2
                ]
            )


@pytest.mark.parametrize("section_turns", [1, 4, 1000])
def test_audits_match_brute_force_for_any_section_size(
    spark, monkeypatch, section_turns
):
    monkeypatch.setattr(repair_conversations, "__defaults__", (section_turns,))
    rows = make_edge_case_turns(section_turns)
    turns = with_conflicting_columns(
        table(spark, rows, TURN_SCHEMA), "key", "place", "said", "audit", "cost"
    )
    expected = table(spark, [*rows, (99, None, None, None)], TURN_SCHEMA)
    assert collect_tuples(repair_audits(turns, expected)) == [
        *(
            expected_audit(conv_id, [row[1:] for row in group])
            for conv_id, group in groupby(rows, lambda row: row[0])
        ),
        (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()),
    ]


@pytest.mark.parametrize("section_turns", [2, 32])
def test_repaired_turns_are_renumbered_and_reference_source_turn(spark, section_turns):
    long_text = "x" * 3_000_000 + "."
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (4, "user", long_text),
    ]
    rows += [(5, "user", "Why?"), (6, "assistant", None)]
    turns = table(spark, [(None, *row) for row in rows], TURN_SCHEMA)
    assert collect_tuples(repair_conversations(turns, section_turns).turns()) == [
        (None, 0, "system", "Be brief.", 0),
        (None, 1, "user", "Hi.", 1),
        (None, 2, "assistant", "", None),
        (None, 3, "user", long_text, 4),
        (None, 4, "assistant", "Why?", 5),
    ]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_null_turn_numbers_do_not_cause_partition_skew(spark):
    rows = [
        (7, None, ("user", "assistant")[n % 2], f"Text {n % 900}.") for n in range(1200)
    ]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sections = repair_conversations(
            table(spark, rows, TURN_SCHEMA), section_turns=8
        ).sections
    partition_counts = sections.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in collect_tuples(partition_counts)) < 1200 / 8 / 3
    section_rows = collect_tuples(sections, "section", "cost", "audit")
    assert [section for section, *_ in section_rows] == list(range(len(section_rows)))
    actual = sum(cost for _, cost, _ in section_rows), "".join(
        audit for *_, audit in section_rows
    )
    assert actual == expected_audit(7, [row[1:] for row in rows])[6:8]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], TURN_SCHEMA)
    assert collect_tuples(repair_conversations(empty_df).turns()) == []
    assert collect_tuples(repair_audits(empty_df, empty_df)) == []
