"""Strict parsing of raw JSON values extracted from a valid document.

SQL null represents a missing key and is distinct from the JSON value ``null``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from skilltide.functions.json_text import STANDARD_JSON, STRING, restore_raw_json

# Maps a value's first character to its JSON type. Anything else is a number.
_KIND_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Accepted non-string JSON literals for each SQL type.
_LITERAL_PATTERNS = {"boolean": "true|false", "int": "-?[0-9]++", "bigint": "-?[0-9]++"}
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONED_TIME = r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)"


def json_kind(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    cases = (
        F.when(value.startswith(prefix), kind)
        for prefix, kind in _KIND_BY_FIRST_CHAR.items()
    )
    return F.coalesce(*cases, F.lit("number"))


def is_string(value: Column) -> Column:
    """Check whether a value is a JSON string. Return null if it is missing."""
    return value.startswith('"')


def is_string_array(value: Column) -> Column:
    """Check whether a value is an array containing only strings. Return null if it is missing."""
    return value.rlike(rf"\A\[(?:[\s,]++|{STRING})*+\]")


def is_present(value: Column) -> Column:
    """Check that a value is neither missing nor JSON null."""
    return value.isNotNull() & (value != "null")


def as_string_array(value: Column) -> Column:
    """Parse a JSON array of strings."""
    return F.from_json(value, "array<string>", STANDARD_JSON)


def as_string(value: Column) -> Column:
    """Decode a JSON string. Return null for any other type."""
    unescaped = F.get(as_string_array(F.concat(F.lit("["), value, F.lit("]"))), 0)
    unquoted = F.substr(value, F.lit(2), F.length(value) - 2)
    return F.when(
        is_string(value), F.when(value.contains("\\"), unescaped).otherwise(unquoted)
    )


def as_text(value: Column) -> Column:
    """Return the decoded string, null for JSON null, or minified JSON for any other value."""
    minified = F.regexp_replace(restore_raw_json(value), rf"({STRING})|\s++", "$1")
    return F.coalesce(as_string(value), F.when(value != "null", minified))


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type`` without type coercion, returning null on a mismatch.

    Integers must be in range, dates must be valid ``yyyy-MM-dd`` dates, and timestamps must be
    ISO 8601 with a time zone.
    """
    type_name = data_type.simpleString()
    content = as_string(value)
    if type_name == "date":
        content = F.regexp_substr(content, F.lit(rf"\A{_DATE}\z"))
    elif type_name == "timestamp":
        with_seconds = F.regexp_replace(content, r"T\d\d:\d\d(?=[Z+-])", "$0:00")
        content = F.regexp_substr(with_seconds, F.lit(rf"\A{_DATE}{_ZONED_TIME}\z"))
    elif type_name != "string":
        content = F.when(value.rlike(rf"\A(?:{_LITERAL_PATTERNS[type_name]})\z"), value)
    return content.try_cast(type_name)
