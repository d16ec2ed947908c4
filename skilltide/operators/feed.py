"""Parse landed feed pages into typed listings.

A page's body is expected to be one JSON array, and a *listing* is an element that is an object with
the key ``position``. All pages with the same ``fetched_at`` form a *snapshot*.

Parsing runs per page without a shuffle, in both batch and streaming jobs. A page delivered twice
is therefore parsed twice. Jobs that compute counts call :func:`deduplicate_listings` on only the
columns they need, so that the full text is never shuffled.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions import json_text
from skilltide.functions.dates import utc_date
from skilltide.functions.json_values import (
    as_string,
    as_string_array,
    as_text,
    is_string,
    is_string_array,
    json_kind,
)
from skilltide.operators.joins import fits_broadcast, semi_join, deduplicate_by_key
from skilltide.workspace import materialize

DEFAULT_SOURCE = "board"
FEED_ORDER = ("fetched_at", "page_id", "feed_pos")
POSITION_COLUMNS = ("page_id", "feed_pos", "fetched_at")
POSTING_COLUMNS = (
    "external_id",
    "title",
    "company",
    "location",
    "remote",
    "salary_min",
    "salary_max",
    "description",
    "source",
    "url",
)

_SALARY_COLUMNS = ("salary_min", "salary_max")
_LISTING_FIELDS = json_text.JsonFields(
    "position",
    "id",
    "company",
    "location",
    "description",
    "tags",
    "url",
    *_SALARY_COLUMNS,
)
# JSON values that mean no salary was stated.
_BLANK_SALARY_PATTERN = (
    r'\A(?:null|false|""|[\[{]\s*+[\]}]|-?0(?:\.0++)?(?:[eE].++)?)\z'
)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by id, for outputs that keep the text. Only duplicates are shuffled."""
    return deduplicate_by_key(pages, "page_id")


def deduplicate_listings(listings: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per feed position, dropping duplicates from redelivered pages."""
    return listings.select("page_id", "feed_pos", *columns).distinct()


def scan(pages: DataFrame) -> DataFrame:
    """Return the elements of all readable pages, each with its JSON type and raw text."""
    fields = json_text.JsonFields("position")
    text = F.col("text")
    return fields.read(
        _explode_elements(pages).filter(F.isnotnull("feed_pos")), text
    ).select(
        *POSITION_COLUMNS,
        json_kind(text).alias("kind"),
        fields["position"].isNotNull().alias("is_listing"),
        json_text.restore_raw_json(text).alias("item"),
    )


def parse(pages: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Validate and normalize every element. :func:`accepted` and :func:`rejected` split the result.

    A page without elements keeps one row, with a null ``feed_pos``, so that it can be counted.
    Defaults apply to missing keys only; an explicit null stays null.
    """
    validated = _LISTING_FIELDS.read(
        _explode_elements(pages), F.col("text")
    ).withColumn("reason", _first_validation_error())
    return validated.select(
        *POSITION_COLUMNS,
        "is_readable",
        _LISTING_FIELDS["position"].isNotNull().alias("is_listing"),
        "reason",
        F.when(
            F.col("reason").isNotNull(), json_text.restore_raw_json(F.col("text"))
        ).alias("item"),
        *_posting_columns(source),
    )


def is_accepted() -> Column:
    """Return whether a row from :func:`parse` is a listing that passed validation."""
    return F.col("is_listing") & F.col("reason").isNull()


def is_rejected() -> Column:
    """Return whether a row from :func:`parse` is a listing that failed validation."""
    return F.col("is_listing") & F.col("reason").isNotNull()


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid listings as postings with their feed position."""
    return parsed.filter(is_accepted()).select(*POSITION_COLUMNS, *POSTING_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid listings with their first validation error and raw JSON."""
    return deduplicate_listings(
        parsed.filter(is_rejected()), "fetched_at", "reason", "item"
    )


def extract_listings(pages: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Parse ``pages`` and return the valid listings."""
    return accepted(parse(pages, source))


def get_first_listings(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Return the first listing in feed order per posting and ``group_cols``, with all columns.

    Partial aggregation runs before the shuffle, so a frequently listed id does not cause skew.
    """
    key_cols = ["external_id", *group_cols]
    values = F.struct(
        *(column for column in listings.columns if column not in key_cols)
    )
    first = F.min_by(values, F.struct(*FEED_ORDER))
    return (
        listings.groupBy(*key_cols)
        .agg(first.alias("first"))
        .select(*key_cols, "first.*")
    )


def get_first_positions(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Like :func:`get_first_listings`, but return only the ids and feed positions."""
    return get_first_listings(
        listings.select("external_id", *POSITION_COLUMNS), *group_cols
    )


def to_postings(listings: DataFrame) -> DataFrame:
    """Add the first-seen date, ``scraped_at``, as the UTC date of each listing's snapshot."""
    return listings.withColumn("scraped_at", utc_date("fetched_at"))


def get_postings_at_positions(
    pages: DataFrame, positions: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return the listings at the given feed positions as postings.

    Only the pages that contain them are parsed, and no other listing's text is shuffled.
    """
    positions = materialize(positions.select("page_id", "feed_pos"))
    is_small = fits_broadcast(positions)
    candidates = extract_listings(
        semi_join(pages, positions.select("page_id"), is_small), source
    )
    return to_postings(
        semi_join(candidates, positions, is_small).dropDuplicates(positions.columns)
    )


def find_new_postings(
    pages: DataFrame, listings: DataFrame, jobs: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Return the first version, from ``pages``, of each posting in ``listings`` but not ``jobs``.

    First versions are selected using only ids and feed positions.
    """
    return get_postings_at_positions(
        pages,
        get_first_positions(listings).join(jobs, "external_id", "left_anti"),
        source,
    )


def _explode_elements(pages: DataFrame) -> DataFrame:
    """Explode pages into one ``text`` per element, so later per-row cost is independent of page size."""
    return (
        pages.withColumn("texts", _element_texts())
        .withColumn("is_readable", F.col("texts").isNotNull())
        .select("*", F.posexplode_outer("texts").alias("feed_pos", "text"))
        .withColumn("feed_pos", F.col("feed_pos").cast("bigint"))
        .drop("body", "texts")
    )


@cache
def _element_texts() -> Column:
    return json_text.elements(F.col("body"))


@cache
def _posting_columns(source: str) -> tuple[Column, ...]:
    """Build the posting columns. Cached so a stream makes the hundreds of JVM calls only once."""
    posting_id = F.coalesce(_text_field("id", default=""), F.lit("None"))
    description = F.coalesce(as_string(_LISTING_FIELDS["description"]), F.lit(""))
    tags = F.concat_ws(" ", as_string_array(_LISTING_FIELDS["tags"]))
    return (
        F.concat(F.lit(f"{source}-"), posting_id).alias("external_id"),
        as_string(_LISTING_FIELDS["position"]).alias("title"),
        _text_field("company", default="").alias("company"),
        _text_field("location", default="Remote").alias("location"),
        F.lit(True).alias("remote"),
        *(
            F.when(_has_salary(key), _parse_amount(key)).alias(key)
            for key in _SALARY_COLUMNS
        ),
        F.concat(description, F.lit(" "), tags).alias("description"),
        F.lit(source).alias("source"),
        _text_field("url", default="").alias("url"),
    )


def _text_field(key: str, default: str) -> Column:
    return F.when(_LISTING_FIELDS[key].isNull(), default).otherwise(
        as_text(_LISTING_FIELDS[key])
    )


def _has_salary(key: str) -> Column:
    return ~_LISTING_FIELDS[key].rlike(_BLANK_SALARY_PATTERN)


@cache
def _parse_amount(key: str) -> Column:
    """Parse a number (rounded half away from zero) or digit string as INT; null on overflow."""
    value = _LISTING_FIELDS[key]
    digits = F.regexp_substr(as_string(value), F.lit(r"\A[+-]?[0-9]++\z"))
    # Check the magnitude first: exact rounding would expand every digit for a huge exponent.
    magnitude = F.abs(value.try_cast("double"))
    rounded = F.when(magnitude < 0.1, 0).when(
        magnitude < 2.0**32, value.try_cast("decimal(10,0)")
    )
    return F.when(is_string(value), digits.try_cast("int")).otherwise(
        rounded.try_cast("int")
    )


@cache
def _first_validation_error() -> Column:
    """Return the first failed check. A check on a missing key evaluates to null and passes."""
    invalid_min, invalid_max = (
        _has_salary(key) & _parse_amount(key).isNull() for key in _SALARY_COLUMNS
    )
    return (
        F.when(~is_string(_LISTING_FIELDS["position"]), "position")
        .when(~is_string(_LISTING_FIELDS["description"]), "description")
        .when(~is_string_array(_LISTING_FIELDS["tags"]), "tags")
        .when(invalid_min | invalid_max, "salary")
    )
