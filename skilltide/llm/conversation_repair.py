"""Repair conversations with minimum-cost edits, and audit the faults found and edits applied.

Spark detects the faults, and :mod:`skilltide.llm.turn_alignment` computes the edits. Nearly all
conversations are short and are repaired whole after a single shuffle. A long conversation is split
into sections, which are aligned in parallel from every grammar state. A backward and a forward pass
over their costs then select the repair for each section that gives the globally optimal result.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm import turn_alignment as alignment
from skilltide.llm.tasks import map_rows
from skilltide.llm.words import text_or_empty
from skilltide.operators.joins import semi_join, anti_join
from skilltide.workspace import materialize

SECTION_TURNS = 32
REPAIR_METRICS = ("gaps", *alignment.FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SIGNATURE_TYPE = pa.struct(
    {"turn": pa.int64(), "initial": pa.string(), "fault": pa.string()}
)
_OPTION_TYPE = pa.struct(
    {
        "before": pa.string(),
        "after": pa.string(),
        "cost": pa.int64(),
        "audit": pa.string(),
    }
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string(), "turn": pa.int64()})
_SECTION_KEY_FIELDS = {"conv_id": pa.int64(), "start": pa.int64()}
_OPTIONS_SCHEMA = pa.schema(
    {**_SECTION_KEY_FIELDS, "last": _SIGNATURE_TYPE, "options": pa.list_(_OPTION_TYPE)}
)
_CHOICES_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "section": pa.int64(),
        "previous": _SIGNATURE_TYPE,
        "choice": _OPTION_TYPE,
    }
)
_REPAIRED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "section", *REPAIR_METRICS), pa.int64()),
        "audit": pa.string(),
        "turns": pa.list_(_TURN_TYPE),
    }
)


class RepairResults(NamedTuple):
    """Repaired conversations with their metrics and audits.

    Both DataFrames have the schema
    ``(conv_id, section, gaps, blank, duplicate, truncated, illegal, cost, audit, turns)``.

    ``whole`` has one row per short conversation. ``sections`` has several rows per long one,
    numbered from 0; their metrics are additive, and their audits and turns concatenate in order.
    ``turns`` holds the repaired ``(role, text, turn)``, with the original turn number, if any.
    """

    whole: DataFrame
    sections: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired ``(conv_id, turn, role, text, source_turn)``, renumbered from 0."""
        window = Window.partitionBy("conv_id").orderBy("section")
        sizes = self.sections.select(
            "conv_id", "section", F.size("turns").alias("size")
        )
        offsets = sizes.select(
            F.struct("conv_id", "section").alias("place"),
            (F.sum("size").over(window) - F.col("size")).alias("offset"),
        )
        joined = self.sections.join(
            offsets, F.struct("conv_id", "section") == F.col("place")
        )
        all_sections = joined.drop("place").union(
            self.whole.withColumn("offset", F.lit(0))
        )
        exploded = all_sections.select("conv_id", "offset", F.posexplode("turns"))
        turn_number = (F.col("offset") + F.col("pos")).alias("turn")
        source_turn = F.col("col.turn").alias("source_turn")
        return exploded.select(
            "conv_id", turn_number, "col.role", "col.text", source_turn
        )


def repair_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> RepairResults:
    """Repair ``(conv_id, turn, role, text)`` rows into complete exchanges after any system turn.

    Each turn is assigned the first matching fault: *blank*, *duplicate* (same role and text as an
    earlier turn) or *truncated* (does not end in ``.``, ``!`` or ``?``). ``gaps`` counts missing
    turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns. Roles are
    identified by their first character.

    ``audit`` is the edit script. Keep costs 0, Rerole 2, Insert (an empty turn) 2, and Delete 3.
    Blank and duplicate turns must be deleted, and retaining a truncated turn costs 1 more. Cost
    ties go to the alphabetically first audit. ``section_turns`` never affects the result.

    A null role or text is treated as empty, and texts are never shortened. Turns with a null number
    come first, and ties are ordered by role and text, so a repeated row is a duplicate. Rows with a
    null ``conv_id`` form one conversation. Extra columns are ignored, and empty input yields empty
    output.
    """
    if section_turns < 1:
        raise ValueError("a section must have room for a turn")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty(),
    )
    # Wrap the id in a struct to make the join null-safe.
    keyed = rows.withColumn("key", F.struct("conv_id"))
    long_conv_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > section_turns)[["key"]]
    )
    if long_conv_keys.isEmpty():
        repaired = _repair_short_conversations(rows)
        return RepairResults(repaired, repaired.limit(0))
    return RepairResults(
        _repair_short_conversations(anti_join(keyed, long_conv_keys).drop("key")),
        _repair_long_conversations(
            semi_join(keyed, long_conv_keys).drop("key"), section_turns
        ),
    )


def _repair_short_conversations(turns: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = turns.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(duplicate_window) > 1
    )
    return map_rows(
        flagged.groupBy("conv_id").agg(_collect_sorted_turns()),
        _apply_repairs,
        _REPAIRED_SCHEMA,
    )


def _repair_long_conversations(turns: DataFrame, section_turns: int) -> DataFrame:
    # Break ties by source partition id, so that even identical rows can be split across partitions.
    sort_cols = (*turns.columns, "reader")
    partitioned = turns.withColumn("reader", F.spark_partition_id()).repartitionByRange(
        *sort_cols
    )
    row_id = F.monotonically_increasing_id().alias("place")
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_cols).select(*turns.columns, row_id)
    )
    first_occurrences = indexed.groupBy("conv_id", "role", F.sha2("text", 256))
    first_occurrences = first_occurrences.agg(F.min("place").alias("first")).select(
        "first"
    )
    joined = indexed.join(first_occurrences, F.col("place") == F.col("first"), "left")
    sections = materialize(
        joined.withColumn("is_repeat", F.isnull("first"))
        .groupBy("conv_id", F.expr(f"place div {section_turns}"))
        .agg(F.min("place").alias("start"), _collect_sorted_turns())
        .select(*_SECTION_KEY_FIELDS, "said")
    )

    signatures = F.transform("said", lambda turn: turn.dropFields("role", "text"))
    options = map_rows(
        sections.withColumn("said", signatures), _align_sections, _OPTIONS_SCHEMA
    )
    reversed_options = options.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("start")
    )
    best_options = map_rows(
        reversed_options, _run_backward_pass, _OPTIONS_SCHEMA
    ).sortWithinPartitions(*_SECTION_KEY_FIELDS)
    choices = map_rows(best_options, _trace_best_path, _CHOICES_SCHEMA)
    return materialize(
        map_rows(sections.join(choices, "start"), _apply_repairs, _REPAIRED_SCHEMA)
    )


def _collect_sorted_turns() -> Column:
    """Collect a group's turns and their faults into a sorted array. Group size must be bounded."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", alignment.BLANK)
        .when(F.col("is_repeat"), alignment.DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), alignment.TRUNCATED)
    )
    role_initial = F.left("role", F.lit(1)).alias("initial")
    turn = F.struct(
        "turn", "role", "text", "is_repeat", role_initial, fault.alias("fault")
    )
    return F.sort_array(F.collect_list(turn)).alias("said")


def _get_turn_signatures(section: dict) -> tuple[alignment.TurnSignature, ...]:
    return tuple(
        alignment.TurnSignature(turn["initial"], turn["fault"])
        for turn in section["said"]
    )


def _align_sections(sections: Iterable[dict]) -> Iterator[dict]:
    """Compute each section's minimum-cost repair for every pair of start and end states."""
    for section in sections:
        options = [
            (start_state, end_state, *repair)
            for start_state in alignment.CLOSING_EDITS
            for end_state, repair in alignment.cheapest_repairs(
                _get_turn_signatures(section), start_state
            ).items()
        ]
        yield {**section, "last": section["said"][-1], "options": options}


def _run_backward_pass(sections: Iterable[dict]) -> Iterator[dict]:
    """Scan sections last to first, keeping the option with the lowest total cost per start state."""
    for _, conv_sections in groupby(sections, itemgetter("conv_id")):
        cost_to_go = None
        for section in conv_sections:
            best = {}
            for option in section["options"]:
                start_state, end_state, cost, audit = option.values()
                if cost_to_go is None:
                    cost, audit = alignment.ended(
                        alignment.Repair(cost, audit), end_state
                    )
                total_cost = cost + (cost_to_go[end_state] if cost_to_go else 0)
                candidate = (total_cost, audit, (start_state, end_state, cost, audit))
                best[start_state] = min(best.get(start_state, candidate), candidate)
            cost_to_go = {
                start_state: total_cost
                for start_state, (total_cost, *_) in best.items()
            }
            yield {**section, "options": [option for *_, option in best.values()]}


def _trace_best_path(sections: Iterable[dict]) -> Iterator[dict]:
    """Scan sections first to last, selecting the option that starts from the previous end state."""
    for _, conv_sections in groupby(sections, itemgetter("conv_id")):
        state, previous_turn = alignment.START_STATE, None
        for section_index, section in enumerate(conv_sections):
            choice = next(
                option for option in section["options"] if option["before"] == state
            )
            yield {
                **section,
                "section": section_index,
                "previous": previous_turn,
                "choice": choice,
            }
            state, previous_turn = choice["after"], section["last"]


def _apply_repairs(sections: Iterable[dict]) -> Iterator[dict]:
    """Apply each section's ``choice``. A row without one is repaired as a whole conversation."""
    for section in sections:
        turns, state = section["said"], alignment.START_STATE
        if choice := section.get("choice"):
            state = choice["before"]
            cost = choice["cost"]
            audit = choice["audit"]
        else:
            repairs = alignment.cheapest_repairs(_get_turn_signatures(section), state)
            cost, audit = min(map(alignment.ended, repairs.values(), repairs))
        context = [turn for turn in (section.get("previous"), *turns) if turn]
        turn_numbers = {turn["turn"] for turn in context} - {None}
        transitions = (
            prev["initial"] + curr["initial"] for prev, curr in pairwise(context)
        )
        faults = [turn["fault"] for turn in turns]
        yield {
            "conv_id": section["conv_id"],
            "section": section.get("section", 0),
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{fault: faults.count(fault) for fault in alignment.FAULTS},
            "illegal": sum(
                transition not in _VALID_ROLE_TRANSITIONS for transition in transitions
            ),
            "cost": cost,
            "audit": audit,
            "turns": list(_apply_edits(iter(turns), audit, state)),
        }


def _apply_edits(turns: Iterator[dict], audit: str, state: str) -> Iterator[tuple]:
    for edit in audit:
        turn = {"text": "", "turn": None} if edit == alignment.INSERT else next(turns)
        if edit != alignment.DELETE:
            role = (
                turn["role"] if edit == alignment.KEEP else alignment.next_role(state)
            )
            yield role, turn["text"], turn["turn"]
            state = role[0]
