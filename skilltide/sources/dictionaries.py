"""Load the skill vocabulary and the role rules, which are compiled into expressions."""

from pyspark.sql import Row, SparkSession

from skilltide.functions.roles import RoleRule, RoleRules
from skilltide.functions.vocabulary import Vocabulary
from skilltide.sources.files import Location
from skilltide.sources.readers import read_table, table_path
from skilltide.sources.schemas import ROLE_RULES, SKILL_TERMS, Table

# Dictionaries are embedded in every task's plan. Larger ones are rejected, never truncated.
MAX_ENTRIES = 100_000


def load_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the ``skill_terms`` table, or the default vocabulary if the table is missing."""
    rows = _load_entries(spark, folder, SKILL_TERMS, "term_no")
    return Vocabulary() if rows is None else Vocabulary(tuple(row.term for row in rows))


def load_role_rules(spark: SparkSession, folder: str) -> RoleRules:
    """Load the ``role_rules`` table, or the default rules if the table is missing."""
    rows = _load_entries(spark, folder, ROLE_RULES, "rule_no")
    return (
        RoleRules()
        if rows is None
        else RoleRules(tuple(RoleRule(*row) for row in rows))
    )


def _load_entries(
    spark: SparkSession, folder: str, table: Table, order_by: str
) -> list[Row] | None:
    if not Location(spark, table_path(folder, table)).exists():
        return None
    rows = read_table(spark, folder, table).take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(
            f"{table.name} has over {MAX_ENTRIES} rows, too many to compile into an expression;"
            " a vocabulary of any size can be given as custom_terms"
        )
    return sorted(rows, key=lambda row: (row[order_by], row))
