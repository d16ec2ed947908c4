"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from skilltide.llm.tasks import map_rows
from skilltide.llm.words import text_or_empty
from skilltide.operators.joins import semi_join, anti_join, unique_column_name
from skilltide.workspace import materialize

SECTION_TURNS = 256
PART_CHARS = 1 << 20

_PART_KEY_FIELDS = {"conv_id": pa.int64(), "section": pa.int64(), "part": pa.int32()}
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_FORMATTED_SCHEMA = pa.schema(
    {
        **_PART_KEY_FIELDS,
        "is_first": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        **_PART_KEY_FIELDS,
        "turns": pa.list_(_TURN_TYPE),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as ``(conv_id, section, part, text, ...)``.

    ``loss_spans`` holds the ``start`` and ``stop``, in code points, of the text of each turn whose
    role is in ``loss_roles``. Most conversations produce one row. So that no conversation has to
    fit in a single task, every ``section_turns`` turn numbers form a ``section``, which is split at
    turn boundaries into parts of about ``part_chars`` characters. Only the part flagged
    ``is_first`` has the begin marker, so concatenating the parts gives exactly the full rendering.
    Use :func:`with_offsets` to get the offset of each part.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns with a null number come last, in a null section. Ties are ordered by role and text, and
    duplicate rows become repeated turns. Extra columns are ignored, and empty input yields empty
    output.
    """

    def format_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first_row = next(section_rows)
            is_first_section = first_row["role"] is None
            section_rows = (
                section_rows if is_first_section else chain([first_row], section_rows)
            )
            for part_index, part in enumerate(
                _split_into_parts(section_rows, part_chars)
            ):
                (text, parsed), is_first = (
                    template.format(part),
                    is_first_section and part_index == 0,
                )
                skip_chars = 0 if is_first else len(template.begin)
                loss_spans = (
                    span for turn, span in zip(*parsed) if turn.role in loss_roles
                )
                spans = [
                    (start - skip_chars, stop - skip_chars)
                    for start, stop in loss_spans
                ]
                part_key = {"conv_id": conv_id, "section": section, "part": part_index}
                yield {
                    **part_key,
                    "is_first": is_first,
                    "text": text[skip_chars:],
                    "loss_spans": spans,
                }

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        _section_index(section_turns).alias("section"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty(),
    )
    # A sentinel row with a null role sorts before all turns and marks the first section.
    sentinels = rows.groupBy("conv_id").agg(F.min("section").alias("section"))
    rows = rows.unionByName(sentinels, allowMissingColumns=True)
    ordered = rows.repartition("conv_id", "section").sortWithinPartitions(*rows.columns)
    return map_rows(ordered, format_partition, _FORMATTED_SCHEMA)


def with_offsets(formatted: DataFrame) -> DataFrame:
    """Add each stored part's ``offset`` within its conversation, in code points."""
    part_key = F.struct(*_PART_KEY_FIELDS)
    join_key = unique_column_name("place", formatted)
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("section"), "part")
    sizes = formatted.select(*_PART_KEY_FIELDS, F.length(text_or_empty()).alias("size"))
    offset = (F.sum("size").over(window) - F.col("size")).alias("offset")
    offsets = sizes.select(part_key.alias(join_key), offset)
    return (
        formatted.drop("offset")
        .join(offsets, part_key == F.col(join_key))
        .drop(join_key)
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted rows into ``turns``, ``formatted_chars`` and ``loss_text``.

    ``loss_text`` is the unescaped text covered by the loss mask. A null text yields no turns, and
    null spans are ignored. A text that violates the grammar fails the job.
    """

    def parse_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            text, spans = row["text"] or "", filter(None, row["loss_spans"] or ())
            loss_texts = (text[span["start"] : span["stop"]] for span in spans)
            prefixed_text = text if text and row["is_first"] else template.begin + text
            yield {
                **{name: row[name] for name in _PART_KEY_FIELDS},
                "turns": template.parse(prefixed_text).turns,
                "loss_text": "".join(map(template.unescape, loss_texts)),
                "formatted_chars": len(text),
            }

    return map_rows(
        formatted.select(*_FORMATTED_SCHEMA.names), parse_partition, _PARSED_SCHEMA
    )


def split_by_conversation_length(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> tuple[DataFrame, DataFrame]:
    """Split ``turns`` into single-section and multi-section conversations.

    A single-section conversation is formatted by one task into consecutive rows, so steps that need
    whole conversations in order only have to reshuffle the long ones. The split shuffles only ids.
    """
    join_key = unique_column_name("conversation", turns)
    # Wrap the id in a struct to make the join null-safe.
    keyed = turns.withColumn(join_key, F.struct("conv_id"))
    section = F.coalesce(_section_index(section_turns), F.lit(2**63 - 1))
    flagged = keyed.groupBy(join_key).agg(
        (F.min(section) < F.max(section)).alias("is_long")
    )
    long_conv_keys = materialize(flagged.filter("is_long").select(join_key))
    return anti_join(keyed, long_conv_keys).drop(join_key), semi_join(
        keyed, long_conv_keys
    ).drop(join_key)


def _section_index(section_turns: int) -> Column:
    return F.expr(f"turn div {int(section_turns)}")


def _split_into_parts(rows: Iterable[dict], part_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for row in rows:
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append(Turn(row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + 1
    yield part
