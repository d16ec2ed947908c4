"""Substring matching, tokenization, company name normalization and byte size formatting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are Unicode letters, Unicode numbers and underscores. Java's \w covers only the
# ASCII subset, which is the fastest to check.
WORD_CHARACTER = r"[\w\p{L}\p{N}]"
SEPARATOR = r"[^\w\p{L}\p{N}]"

# Size units in powers of 1024. A unit is used while the rounded value stays below the limit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10240


def contains_pattern(text: Column, term: Column) -> Column:
    """Check whether ``text`` contains the LIKE pattern ``term``, ignoring case.

    ``%`` matches any sequence, ``_`` matches one character, and a backslash escapes the next
    character. Backslashes before ordinary characters are removed because Spark rejects them.
    Consecutive ``%`` are collapsed so that user input cannot cause catastrophic backtracking.
    """
    pattern = F.concat(F.lit("%"), term, F.lit("%"))
    return F.ilike(
        text, F.regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)|(%)%+", "$1$2$3")
    )


def escape_pattern(literal: str) -> str:
    """Escape LIKE metacharacters so that :func:`contains_pattern` matches the string literally."""
    return re.sub(r"[%_\\]", r"\\\g<0>", literal)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased words in ``text``, or an empty array for null input."""
    text_lower = F.coalesce(F.lower(text), F.lit(""))
    return F.array_except(F.split(text_lower, f"{SEPARATOR}+"), F.array(F.lit("")))


def normalize_company_name(company: Column | str) -> Column:
    """Lowercase and trim a company name for comparison. Blank names become null."""
    return F.nullif(F.trim(F.lower(company)), F.lit(""))


def readable_size(size: Column) -> Column:
    """Format a byte count as an integer with a unit, such as ``9000 bytes`` or ``20 kB``."""
    cases = []
    for exponent, unit in enumerate(SIZE_UNITS):
        amount = F.shiftright(size + 1024**exponent // 2, 10 * exponent)
        label = F.concat(amount.cast("string"), F.lit(f" {unit}"))
        cases.append(
            label if unit == SIZE_UNITS[-1] else F.when(amount < SIZE_UNIT_LIMIT, label)
        )
    return F.coalesce(*cases)
