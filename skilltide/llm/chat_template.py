"""Chat template grammar, with a parser that verifies that every rendering round-trips.

    conversation = begin turn*
    turn         = opener text closer              (a role with dedicated markers)
                 | opener role separator text closer        (any other role)

Within a text or role, escape sequences such as ``\\u005b`` represent a backslash or the first
character of a marker. All other text is left unchanged.
"""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

_ESCAPE_CHARACTERS = "\\u0123456789abcdef"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedConversation(NamedTuple):
    """Turns parsed from a formatted text, with the span of each turn's text in code points."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


class ChatTemplate:
    """Formats and parses conversations using a fixed set of markers.

    ``roles`` maps each role to its opener and closer. ``other`` holds the opener, separator and
    closer for any other role.
    """

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
    ):
        self.begin = begin
        self._roles = dict(roles)
        self._other = other
        self._role_opened_by = {opener: role for role, (opener, _) in roles.items()}
        markers = {
            begin,
            *other,
            *(marker for pair in roles.values() for marker in pair),
        }
        if len({other[0], *self._role_opened_by}) <= len(roles):
            raise ValueError("every role needs an opener of its own")
        if any(
            prefix != marker and marker.startswith(prefix)
            for prefix in markers
            for marker in markers
        ):
            raise ValueError("no marker may be empty or the beginning of another")
        if any(marker[0] in _ESCAPE_CHARACTERS for marker in markers):
            raise ValueError(f"no marker may begin with one of {_ESCAPE_CHARACTERS}")

        special_chars = sorted({"\\", *(marker[0] for marker in markers)})
        self._escapes = {char: f"\\u{ord(char):04x}" for char in special_chars}
        self._marker, self._escape = _compile_alternation(
            markers
        ), _compile_alternation(self._escapes.values())
        # Escape levels, tried in order: nothing; the first character of complete markers and escape
        # sequences; every character that could start one when combined with what follows the text.
        conflicts = re.compile(
            f"(?={self._marker.pattern}|{self._escape.pattern}).", re.DOTALL
        )
        self._attempts = (None, conflicts, _compile_alternation(special_chars))

    def format(self, turns: list[Turn]) -> tuple[str, ParsedConversation]:
        """Render ``turns``, raising the escape level of conflicting turns until all round-trip."""
        escape_levels = [0] * len(turns)
        while True:
            text = self._render(turns, escape_levels)
            if parsed := self._round_trip(text, turns):
                return text, parsed
            next_levels = [
                level + (not self._round_trip(self._render([turn], [level]), [turn]))
                for turn, level in zip(turns, escape_levels)
            ]
            if next_levels == escape_levels or max(next_levels) == len(self._attempts):
                raise ValueError("the template's markers run into each other")
            escape_levels = next_levels

    def parse(self, formatted: str) -> ParsedConversation:
        """Parse a text from left to right; raise ``ValueError`` if it violates the grammar."""
        markers, position = self._marker.finditer(formatted), 0

        def consume_until(expected: str) -> tuple[int, int]:
            nonlocal position
            match = next(markers, None)
            if not match or match[0] != expected:
                raise ValueError(f"expected {expected!r} after position {position}")
            span, position = (position, match.start()), match.end()
            return span

        def read_span(span: tuple[int, int]) -> str:
            return self.unescape(formatted[span[0] : span[1]])

        if consume_until(self.begin) != (0, 0):
            raise ValueError("text before the beginning")
        parsed = ParsedConversation([], [])
        while position < len(formatted):
            opener = next(markers, None)
            if not opener or opener.start() > position:
                raise ValueError(f"text between turns at position {position}")
            position = opener.end()
            if opener[0] in self._role_opened_by:
                role = self._role_opened_by[opener[0]]
                span = consume_until(self._roles[role][1])
            elif opener[0] == self._other[0]:
                role, span = read_span(consume_until(self._other[1])), consume_until(
                    self._other[2]
                )
            else:
                raise ValueError(
                    f"{opener[0]!r} opens no turn at position {opener.start()}"
                )
            parsed.turns.append(Turn(role, read_span(span)))
            parsed.spans.append(span)
        return parsed

    def unescape(self, content: str) -> str:
        """Restore the original text or role by decoding its escape sequences."""
        return self._escape.sub(lambda match: chr(int(match[0][2:], 16)), content)

    def _round_trip(self, text: str, turns: list[Turn]) -> ParsedConversation | None:
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return parsed if parsed.turns == turns else None

    def _render(self, turns: list[Turn], escape_levels: list[int]) -> str:
        pieces = [self.begin]
        for (role, text), level in zip(turns, escape_levels):
            if role in self._roles:
                opener, closer = self._roles[role]
            else:
                opener = self._other[0] + self._escaped(role, level) + self._other[1]
                closer = self._other[2]
            pieces += [opener, self._escaped(text, level), closer]
        return "".join(pieces)

    def _escaped(self, content: str, level: int) -> str:
        pattern = self._attempts[level]
        return (
            pattern.sub(lambda match: self._escapes[match[0]], content)
            if pattern
            else content
        )


def _compile_alternation(literals: Iterable[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, sorted(literals))))


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
