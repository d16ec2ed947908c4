"""Find minimum-cost edits that make turns alternate (Wagner and Fischer, 1974; Ukkonen, 1985).

The role initials of a well-formed conversation match ``(s?(ua)+)?``. This grammar has at most one
string of each length, so turns are aligned against each candidate length. The best cost so far
prunes both the candidate lengths and the diagonals to search. The next valid role depends only on
the last initial, so that initial is the *state* carried between segments of a conversation.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

START_STATE = ""
# Insertions required to complete a conversation from each state.
CLOSING_EDITS = {START_STATE: "", "s": INSERT * 2, "u": INSERT, "a": ""}

_UNUSABLE_FAULTS = (BLANK, DUPLICATE)
# Minimum extra cost of an insertion or deletion compared with keeping a turn.
_MIN_INDEL_COST = min(COSTS[INSERT], COSTS[DELETE] - TRUNCATED_COST)


class TurnSignature(NamedTuple):
    """The fields of a turn used for alignment: its role initial and its fault, if any."""

    initial: str
    fault: str | None


class Repair(NamedTuple):
    """An edit script and its cost. Better repairs sort first."""

    cost: int
    audit: str


def next_role(state: str) -> str:
    """Return the role for an inserted or reassigned turn that follows ``state``."""
    return "assistant" if state == "u" else "user"


def ended(repair: Repair, state: str) -> Repair:
    """Extend ``repair`` with the insertions that complete the conversation from ``state``."""
    return Repair(
        repair.cost + COSTS[INSERT] * len(CLOSING_EDITS[state]),
        repair.audit + CLOSING_EDITS[state],
    )


@lru_cache(maxsize=1 << 14)
def cheapest_repairs(
    shapes: tuple[TurnSignature, ...], before: str
) -> dict[str, Repair]:
    """Return the minimum-cost repair for each end state reachable from state ``before``.

    An insertion is attached to the turn that follows it, so no repair ends with an insertion.
    """
    usable = [turn for turn in shapes if turn.fault not in _UNUSABLE_FAULTS]
    base_cost = TRUNCATED_COST * sum(turn.fault == TRUNCATED for turn in usable)
    best: dict[str, Repair] = {}
    for target in _candidate_role_sequences(before, len(usable)):
        end_state, max_indels = (before + target)[-1:], len(usable) + len(target)
        if end_state in best:
            max_indels = (best[end_state].cost - base_cost) // _MIN_INDEL_COST
        if repair := _align(usable, target, max_indels):
            best[end_state] = min(best.get(end_state, repair), repair)
    return {
        end_state: _add_forced_deletions(shapes, repair)
        for end_state, repair in best.items()
    }


def _candidate_role_sequences(before: str, num_turns: int) -> Iterator[str]:
    """Yield the role sequences that can follow ``before``, closest in length to ``num_turns`` first."""
    alternating = ("au" if before == "u" else "ua") * num_turns
    for length in sorted(
        range(2 * num_turns + 1), key=lambda length: abs(length - num_turns)
    ):
        yield alternating[:length]
        if before == START_STATE and length:
            yield "s" + alternating[: length - 1]


def _align(
    shapes: Sequence[TurnSignature], target: str, max_indels: int
) -> Repair | None:
    """Find the best alignment in the band reachable with ``max_indels`` insertions and deletions.

    Each cell stores the minimum remaining cost and the lexicographically smallest edit that
    achieves it. Tracing from the first cell therefore gives the minimum-cost edit script, with
    ties broken lexicographically.
    """
    end = (len(shapes), len(target))
    length_diff = len(target) - len(shapes)
    margin = (max_indels - abs(length_diff)) // 2
    if margin < 0:
        return None
    table = {end: (0, "", end)}
    for row in reversed(range(len(shapes))):
        initial, fault = shapes[row]
        penalty = TRUNCATED_COST * (fault == TRUNCATED)
        band_start = row + min(length_diff, 0) - margin
        band_end = row + max(length_diff, 0) + margin
        for column in range(min(band_end, len(target)), max(band_start, 0) - 1, -1):
            expected = target[column : column + 1]
            diagonal = (row + 1, column + 1)
            moves = [(DELETE, 0, (row + 1, column))]
            if expected and expected == initial:
                moves.append((KEEP, penalty, diagonal))
            if expected in ("u", "a"):
                moves += [(INSERT, 0, (row, column + 1)), (REROLE, penalty, diagonal)]
            if candidates := [
                (COSTS[edit] + extra_cost + table[cell][0], edit, cell)
                for edit, extra_cost, cell in moves
                if cell in table
            ]:
                table[row, column] = min(candidates)
    if (0, 0) not in table:
        return None
    cell, edit_script = (0, 0), ""
    while cell != end:
        _, edit, cell = table[cell]
        edit_script += edit
    return Repair(table[0, 0][0], edit_script)


def _add_forced_deletions(shapes: Sequence[TurnSignature], repair: Repair) -> Repair:
    """Add deletions for blank and duplicate turns, before any insertion at the same position."""
    cost = repair.cost
    edit_script = ""
    edits = iter(repair.audit)
    for turn in shapes:
        if turn.fault in _UNUSABLE_FAULTS:
            cost = cost + COSTS[DELETE]
            edit_script = edit_script + DELETE
            continue
        for edit in edits:
            edit_script += edit
            if edit != INSERT:
                break
    return Repair(cost, edit_script)
