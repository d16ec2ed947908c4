"""Extract JSON values as raw text, preserving their original representation.

Spark's JSON types lose number formatting and reject a whole document if it has a duplicate key or
a value that exceeds their limits, so Spark's parser is used only to validate syntax. Valid text is
then split in a single pass by regular expressions that only match up quotes and brackets.

The patterns support a fixed nesting depth. In the rare document that exceeds it, inner brackets are
masked with control characters that valid JSON cannot contain. :func:`restore_raw_json` unmasks them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING = r'"(?:[^"\\]++|\\.)*+"'
# Options that make Spark's parser accept all standard JSON and reject everything else.
STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_DEPTH = 6
_BRACKETS, _MASKS = "[{]}", "\x01\x02\x03\x04"
_SEPARATOR = "\x1e"
_NON_BRACKET_TOKEN = rf'[^"\[\]{{}}]++|{STRING}'
_CONTAINER = (
    "|".join([rf"[\[{{](?:{_NON_BRACKET_TOKEN}"] * _DEPTH) + r")*+[\]}]" * _DEPTH
)
_VALUE = rf"{STRING}|[\w.+-]++|{_CONTAINER}"
# Matches the next array element, or the closing bracket followed by trailing content.
_ELEMENT = rf"\G(?:\A\s*+\[|(?!\A)[\s,]*+)\s*+({_VALUE}|\]\s*+,(?s:.*+))"
_NEXT_VALID_STRING = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
)
# Randomized per process so it cannot collide with input data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def elements(text: Column) -> Column:
    """Split an array into raw JSON elements. Return null unless ``text`` is exactly one array."""

    def reject_trailing_content(matches: Column) -> Column:
        has_trailing_content = F.get(matches, F.size(matches) - 1).startswith("]")
        return F.when(~has_trailing_content.eqNullSafe(True), matches)

    matches = F.regexp_extract_all(prepare_json(text), F.lit(_ELEMENT), 1)
    return F.when(
        F.ltrim(text, F.lit(" \t\r\n")).startswith("["),
        _let(matches, reject_trailing_content),
    )


class JsonFields:
    """Single-pass extractor for selected JSON object keys. Duplicate keys use the last value."""

    def __init__(self, *keys: str):
        self._places = {key: index for index, key in enumerate(dict.fromkeys(keys), 1)}
        captures = "".join(
            rf'"{_build_key_pattern(key)}"[\s:]++({_VALUE})|' for key in self._places
        )
        member = rf"{captures}{STRING}[\s:]++(?:{_VALUE})"
        self._object = rf"\A\s*+\{{(?:[\s,]*+(?:{member}))*+\s*+\}}\s*+\z"

    def read(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``fields`` column containing the values extracted from ``text``.

        ``text`` must be an item from :func:`elements` or the output of :func:`prepare_json`.
        """
        replacement = "".join(
            f"{_SEPARATOR}${index}" for index in self._places.values()
        )
        values = F.split(F.regexp_replace(text, self._object, replacement), _SEPARATOR)
        # A generator is evaluated once; the optimizer would inline a plain column in every filter.
        return df.withColumn("fields", F.explode_outer(F.array(values)))

    @property
    def is_object(self) -> Column:
        """Whether the parsed text is a single JSON object."""
        return F.get("fields", 1).isNotNull()

    def __getitem__(self, key: str) -> Column:
        """Return the raw JSON value for ``key``, or null if the key is missing."""
        value = F.get("fields", self._places[key])
        return F.when(value != "", value)


def prepare_json(text: Column) -> Column:
    """Validate JSON text and mask deeply nested brackets in preparation for extraction.

    Return null unless the text before any top-level comma is a single valid JSON value.
    """
    # Blank out strings because the parser's key length limit is not configurable.
    without_strings = F.regexp_replace(text, _NEXT_VALID_STRING, '$1""')
    is_shallow = _is_valid_json(text, maxNestingDepth=str(_DEPTH + 1))
    return F.when(is_shallow, text).when(
        _is_valid_json(without_strings), _mask_deep_nesting(text)
    )


def restore_raw_json(value: Column) -> Column:
    """Unmask the brackets in an extracted value to restore its exact source text."""
    is_masked = value.contains(_MASKS[0]) | value.contains(_MASKS[1])
    return F.when(is_masked, F.translate(value, _MASKS, _BRACKETS)).otherwise(value)


def _is_valid_json(text: Column, **limits: str) -> Column:
    """Validate syntax by checking that the parser reaches a sentinel field after ``text``."""
    wrapped = F.concat(F.lit('{"skipped":'), text, F.lit(f',"{_END_SENTINEL}":true}}'))
    return F.from_json(wrapped, f"{_END_SENTINEL} boolean", STANDARD_JSON | limits)[
        _END_SENTINEL
    ]


def _mask_deep_nesting(text: Column) -> Column:
    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def mask_token(token: Column, depth: Column) -> Column:
        is_deep = (depth_delta(token) != 0) & (
            F.greatest(depth, depth - depth_delta(token)) > _DEPTH
        )
        return F.when(is_deep, F.translate(token, _BRACKETS, _MASKS)).otherwise(token)

    def mask_and_join(tokens: Column) -> Column:
        depths = _prefix_sums(F.transform(tokens, depth_delta), F.size(tokens))
        return F.array_join(F.zip_with(tokens, depths, mask_token), "")

    return _let(
        F.regexp_extract_all(text, F.lit(f"(?:{_NON_BRACKET_TOKEN})++|."), 0),
        mask_and_join,
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending one sum at a time would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(size).cast("int")), values, scan_step
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _build_key_pattern(key: str) -> str:
    return "".join(rf"(?:\x{{{ord(char):x}}}|\\u(?i:{ord(char):04x}))" for char in key)
