"""Round-trip tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skilltide.llm.chat import (
    format_conversations,
    parse_conversations,
    split_by_conversation_length,
    with_offsets,
)
from skilltide.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from skilltide.llm.queries import conversation_digests
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
HASH_DELIMITED_TEMPLATE = ChatTemplate(
    "^", {"user": ("@U", "##"), "assistant": ("@A", "##")}, ("@R", "::", "##")
)
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[/ROLE]",
    "<<SYS>>",
    "[",
    "<",
    "/s>",
    "\\",
]
FRAGMENTS += ["u005b", "\\u005c", "\\u003c", "#", ":", "@", "U", "^", "\n", " ", "🙂"]
contents = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | contents


@pytest.mark.parametrize("template", [INSTRUCT, HASH_DELIMITED_TEMPLATE])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(turns=st.lists(st.builds(Turn, roles, contents), max_size=4))
def test_arbitrary_turns_round_trip(template, turns):
    assert template.parse(template.format(turns)[0]).turns == turns


def test_escapes_only_text_that_conflicts_with_delimiters():
    turns = [
        Turn("user", r"a[0] < b\n"),
        Turn("assistant", "</s>[INST] ok [x]"),
        Turn("tool", ""),
    ]
    expected = r"<s>[INST]a[0] < b\n[/INST][ANSWER]\u003c/s>\u005bINST] ok [x]</s>"
    assert INSTRUCT.format(turns)[0] == expected + "[ROLE]tool[/ROLE][/TURN]"


@pytest.mark.parametrize(
    "text", ["", "x<s>", "<s>x", "<s>[INST]a", "<s>[INST]a</s>", "<s></s>"]
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        INSTRUCT.parse(text)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="beginning of another"):
        ChatTemplate("<", {"user": ("<u>", "</u>")}, ("[", "|", "]"))


def test_long_conversation_is_split_into_parts_without_data_loss(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"🙂 {n} </s>") for n in range(100)]
    turns = table(spark, rows[::-1], TURN_SCHEMA)
    formatted = format_conversations(turns, section_turns=30, part_chars=99)
    parts = collect_tuples(
        parse_conversations(formatted), "section", "part", "turns", "loss_text"
    )
    assert len(parts) > 12
    assert [tuple(turn.values()) for part in parts for turn in part[2]] == [
        row[2:] for row in rows
    ]
    assert "".join(part[3] for part in parts) == "".join(row[3] for row in rows[1::2])


@pytest.mark.parametrize(("section_turns", "part_chars"), [(256, 10**6), (2, 1)])
def test_concatenated_parts_match_full_formatted_conversation(
    spark, section_turns, part_chars
):
    turn_numbers = {None: [255, 256], 1: [-900, -1, 0, 3, 3, 700, None], 2: [None]}
    turns = [Turn(("user", "assistant")[n % 2], f"🙂 {n} </s>") for n in range(7)]
    rows = [
        (n, number, *turn)
        for n in turn_numbers
        for number, turn in zip(turn_numbers[n], turns)
    ]
    size_limits = {"section_turns": section_turns, "part_chars": part_chars}
    formatted = with_offsets(
        format_conversations(table(spark, rows, TURN_SCHEMA), **size_limits)
    )
    parts = collect_tuples(formatted, "conv_id", "offset", "text", "loss_spans")
    for conv_id in turn_numbers:
        conv_parts = [part[1:] for part in parts if part[0] == conv_id]
        expected_text, parsed = INSTRUCT.format(turns[: len(turn_numbers[conv_id])])
        assert "".join(text for _, text, _ in conv_parts) == expected_text
        masks = [
            (offset + span["start"], offset + span["stop"])
            for offset, _, spans in conv_parts
            for span in spans
        ]
        assert masks == parsed.spans[1::2]


def test_null_text_and_loss_spans_are_parsed_as_empty(spark):
    formatted = format_conversations(
        table(spark, [(1, 0, "assistant", "a")], TURN_SCHEMA)
    )
    with_nulls = formatted.withColumns(
        {name: F.nullif(name, name) for name in ("text", "loss_spans")}
    )
    assert collect_tuples(parse_conversations(with_nulls), "turns", "loss_text") == [
        ([], "")
    ]


def test_only_multi_section_conversations_are_classified_as_long(spark):
    short_rows = [(1, 0), (1, 9), (2, 10), (2, 10), (3, None), (3, None)]
    long_rows = [(None, 0), (None, 10), (4, None), (4, 0), (5, 9), (5, 10)]
    turns = with_conflicting_columns(
        table(spark, short_rows + long_rows, "conv_id long, turn long"), "conversation"
    )
    splits = split_by_conversation_length(turns, section_turns=10)
    assert [df.columns for df in splits] == [turns.columns] * 2
    assert [collect_tuples(df, "conv_id", "turn") for df in splits] == [
        short_rows,
        long_rows,
    ]


def test_conversation_digests_handle_edge_case_rows(spark):
    long_text = "[INST]é" * 200_000
    rows = [(None, 0, "user", "no id"), (1, -1, None, None), (1, 0, "assistant", "a")]
    rows += [(1, 0, "assistant", "b"), (1, 0, "assistant", "b"), (1, 0, "user", "")]
    rows += [
        (1, 700, "assistant", long_text),
        (1, 701, "user", "?"),
        (1, None, "assistant", "last"),
    ]
    turns = with_conflicting_columns(
        table(spark, rows[::-1], TURN_SCHEMA), "section", "part", "loss_spans"
    )

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows[1:])
    assert collect_tuples(conversation_digests(turns).drop("formatted_chars")) == [
        (None, 1, sha256_hex("user\nno id\n"), 0, sha256_hex("")),
        (
            1,
            8,
            sha256_hex(transcript),
            len(long_text) + 7,
            sha256_hex(f"abb{long_text}last"),
        ),
    ]
    assert conversation_digests(turns.limit(0)).isEmpty()
