"""Type casting, default values and constraint checks for bulk inserts with JSON payloads.

All rules are derived from the table definitions in :mod:`skilltide.sources.schemas`.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions import json_text
from skilltide.functions.json_values import strict_cast, is_present
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.joins import join_dimension
from skilltide.session import run_concurrently
from skilltide.sources.schemas import STORED_TABLES, Table
from skilltide.workspace import materialize

# Takes distinct keys with the table's column names and types, and returns those already stored.
ExistingKeyLookup = Callable[[Table, DataFrame], DataFrame]

# Columns that identify a key value: the unique key's name and its column values as strings.
_KEY_COLUMNS = ["key_name", "key_value"]
_PAYLOAD_FIELDS = json_text.JsonFields(
    *(column for table in STORED_TABLES for column in table.columns)
)


def parse_inserts(
    inserts: DataFrame, tables: Sequence[Table], load_time: datetime
) -> DataFrame:
    """Parse each payload once, for use by :func:`check_constraints` and :func:`to_table_rows`.

    Omitted columns get their default values as of ``load_time``.
    """

    def build_row_struct(table: Table) -> Column:
        values = (
            _value_or_default(table, column, load_time).alias(column)
            for column in table.columns
        )
        return F.when(_targets_table(table), F.struct(*values)).alias(table.name)

    parsed = _with_checks(inserts, tables)
    return parsed.select(*inserts.columns, "findings", *map(build_row_struct, tables))


def to_table_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Return the parsed inserts that target ``table`` as rows with its schema."""
    return parsed.filter(_targets_table(table)).select(f"{table.name}.*")


def defaulted_columns(
    inserts: DataFrame, tables: Sequence[Table], load_time: datetime
) -> DataFrame:
    """Return each parseable insert's values for the columns that define a default."""
    values = [
        F.when(
            _targets_table(table), _value_or_default(table, column, load_time)
        ).alias(column)
        for table in tables
        for column in table.defaults
    ]
    targeted = inserts.filter(F.col("target").isin([table.name for table in tables]))
    parsed = _with_typed_values(targeted, tables).filter(_PAYLOAD_FIELDS.is_object)
    return parsed.select("insert_id", "target", *values)


def find_violations(
    inserts: DataFrame, tables: Sequence[Table], lookup_keys: ExistingKeyLookup
) -> DataFrame:
    """Return one row per insert, violated ``rule`` and column, for inserts into stored ``tables``.

    The rules are ``unreadable``, ``type``, ``not_null``, ``unique`` (against stored rows and all
    earlier inserts) and ``foreign_key`` (against stored rows only). Each payload is parsed once to
    extract both row-level violations and the key values to check against other rows.
    """
    return check_constraints(_with_checks(inserts, tables), tables, lookup_keys)


def check_constraints(
    parsed: DataFrame, tables: Sequence[Table], lookup_keys: ExistingKeyLookup
) -> DataFrame:
    """Return the violations in the output of :func:`parse_inserts`. See :func:`find_violations`."""
    checks = materialize(
        explode_non_null(parsed, "findings", "finding").select(
            "insert_id", "target", "finding.*"
        )
    )
    key_checks = checks.filter(F.col("key_name").isNotNull())
    is_stored = F.col("is_stored").eqNullSafe(True)
    is_violation = F.when(
        F.col("rule") == "unique",
        is_stored | (F.col("insert_id") > F.col("first_insert")),
    ).otherwise(~is_stored)
    key_violations = join_dimension(
        key_checks,
        _find_existing_or_duplicate_keys(key_checks, tables, lookup_keys),
        *_KEY_COLUMNS,
    ).filter(is_violation)
    output_columns = ("insert_id", "rule", "column_name", "target")
    return (
        checks.filter(F.col("key_name").isNull())
        .select(*output_columns)
        .union(key_violations.select(*output_columns))
    )


def _find_existing_or_duplicate_keys(
    key_checks: DataFrame, tables: Sequence[Table], lookup_keys: ExistingKeyLookup
) -> DataFrame:
    """Return the checked key values that are already stored or are inserted more than once."""
    unique_check_insert_id = F.when(F.col("rule") == "unique", F.col("insert_id"))
    key_counts = materialize(
        key_checks.groupBy(*_KEY_COLUMNS).agg(
            F.min(unique_check_insert_id).alias("first_insert"),
            F.count(unique_check_insert_id).alias("inserts"),
        )
    )

    def find_existing_keys(table: Table, key: tuple[str, ...]) -> DataFrame:
        name = _key_name(table, key)
        types = [table.schema[column].dataType for column in key]
        parts = (
            F.get("key_value", index).try_cast(dtype)
            for index, dtype in enumerate(types)
        )
        typed_keys = (
            key_counts.filter(F.col("key_name") == name).select(*parts).toDF(*key)
        )
        return (
            lookup_keys(table, typed_keys)
            .select(F.lit(name), _key_value(map(F.col, key)))
            .toDF(*_KEY_COLUMNS)
        )

    unique_keys = [(table, key) for table in tables for key in table.unique]
    matches = run_concurrently(
        key_checks.sparkSession, lambda args: find_existing_keys(*args), unique_keys
    )
    existing = (
        reduce(DataFrame.union, matches).distinct().withColumn("is_stored", F.lit(True))
    )
    existing_or_duplicate = key_counts.join(existing, _KEY_COLUMNS, "left").filter(
        F.col("is_stored") | (F.col("inserts") > 1)
    )
    return materialize(existing_or_duplicate.drop("inserts"))


def _with_checks(inserts: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return _with_typed_values(inserts, tables).withColumn(
        "findings", _all_checks(*tables)
    )


@cache
def _all_checks(*tables: Table) -> Column:
    checks_by_table = [
        F.when(
            _targets_table(table) & _PAYLOAD_FIELDS.is_object,
            F.array(*_table_checks(table)),
        )
        for table in tables
    ]
    return F.coalesce(*checks_by_table, F.array(_check_struct("unreadable", "")))


def _table_checks(table: Table) -> Iterable[Column]:
    """Yield the row-level violations and key checks for ``table``, each null if not applicable."""
    for column in table.columns:
        type_violation = F.when(
            _typed_column(table, column).isNull(), _check_struct("type", column)
        )
        null_violation = (
            _check_struct("not_null", column) if column in table.required else None
        )
        yield F.when(is_present(_PAYLOAD_FIELDS[column]), type_violation).otherwise(
            null_violation
        )
    for key in table.unique:
        yield _key_check("unique", table, key, _key_name(table, key))
    for column, parent in table.references.items():
        yield _key_check("foreign_key", table, (column,), _key_name(parent, parent.key))


def _key_check(
    rule: str, table: Table, columns: tuple[str, ...], key_name: str
) -> Column:
    parts = [_typed_column(table, column) for column in columns]
    is_complete = reduce(lambda a, b: a & b, (part.isNotNull() for part in parts))
    return F.when(
        is_complete, _check_struct(rule, ",".join(columns), key_name, _key_value(parts))
    )


def _check_struct(
    rule: str,
    column_name: str,
    key_name: str | None = None,
    key_value: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column_name).alias("column_name"),
        F.lit(key_name).cast("string").alias("key_name"),
        F.lit(key_value).cast("array<string>").alias("key_value"),
    )


def _key_name(table: Table, key: tuple[str, ...]) -> str:
    return f"{table.name}({','.join(key)})"


def _key_value(parts: Iterable[Column]) -> Column:
    return F.array(*(part.cast("string") for part in parts))


def _with_typed_values(inserts: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Cast each payload field once, in a separate projection that all rules and outputs reuse.

    Spark does not share subexpressions across conditional branches and would plan each use separately.
    """
    typed_columns = {
        _typed_column_name(table, column): _cast_payload_field(table, column)
        for table in tables
        for column in table.columns
    }
    return _PAYLOAD_FIELDS.read(inserts, _validated_payload()).withColumns(
        typed_columns
    )


@cache
def _validated_payload() -> Column:
    return json_text.prepare_json(F.col("payload"))


def _targets_table(table: Table) -> Column:
    return F.col("target") == table.name


@cache
def _cast_payload_field(table: Table, column: str) -> Column:
    return F.when(
        _targets_table(table),
        strict_cast(_PAYLOAD_FIELDS[column], table.schema[column].dataType),
    )


def _typed_column_name(table: Table, column: str) -> str:
    return f"typed_{table.name}_{column}"


def _typed_column(table: Table, column: str) -> Column:
    return F.col(_typed_column_name(table, column))


def _value_or_default(table: Table, column: str, load_time: datetime) -> Column:
    """Return the typed value, or the default if absent. Explicit nulls and failed casts give null."""
    is_absent = _PAYLOAD_FIELDS[column].isNull()
    return F.when(is_absent, table.default(column, load_time)).otherwise(
        _typed_column(table, column)
    )
