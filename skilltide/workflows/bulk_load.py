"""Load JSON inserts into the four stored tables, applying defaults and enforcing constraints."""

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skilltide.operators.inserts import check_constraints, parse_inserts, to_table_rows
from skilltide.operators.joins import fits_broadcast, semi_join, anti_join
from skilltide.operators.summary import row_counts
from skilltide.session import run_concurrently
from skilltide.sources.schemas import BIGINT, STORED_TABLES, STRING, Table, columns
from skilltide.sources.store import Store, Update
from skilltide.workspace import materialize, scratch_tables

REJECTED_INSERTS = Table(
    "refused_inserts",
    columns(
        insert_id=BIGINT,
        target=STRING,
        payload=STRING,
        reasons=ArrayType(columns(rule=STRING, column_name=STRING)),
    ),
)
# Inserts processed so far. The fingerprint distinguishes loads that reuse the same insert ids.
PROCESSED_INSERTS = Table(
    "handled_inserts",
    columns(insert_id=BIGINT, fingerprint=BIGINT),
    key=("insert_id", "fingerprint"),
    ranged_by="insert_id",
)


def load(store: Store, inserts: DataFrame, now: datetime) -> DataFrame:
    """Append valid inserts, quarantine invalid ones in full, and return counts per table.

    Inserts processed by an earlier run are skipped. Log rows have no key, so this is their only
    protection against being appended twice.
    """
    store.create()
    with scratch_tables(store.spark) as write_scratch:
        with store.update() as update:
            fingerprinted_df = inserts.withColumn(
                "fingerprint", F.xxhash64("target", "payload")
            )
            # Materialize as Parquet so that each output reads only the columns it needs.
            steps = (
                lambda: write_scratch(
                    parse_inserts(
                        store.not_in(PROCESSED_INSERTS, fingerprinted_df),
                        STORED_TABLES,
                        now,
                    )
                ),
                lambda: materialize(_row_counts(store, "rows_before")),
            )
            parsed_df, counts_before_df = run_concurrently(
                store.spark, lambda step: step(), steps
            )
            reasons = F.sort_array(
                F.collect_list(F.struct("rule", "column_name"))
            ).alias("reasons")
            violations_df = check_constraints(parsed_df, STORED_TABLES, store.taken)
            rejections_df = write_scratch(
                violations_df.groupBy("insert_id", "target").agg(reasons)
            )
            _route_inserts(update, parsed_df, rejections_df.drop("target"))
        count_dfs = (
            counts_before_df,
            _insert_count_indicators(parsed_df, "offered"),
            _insert_count_indicators(rejections_df, "rejected"),
            *_row_count_indicators(store, "rows_after"),
        )
        return materialize(_combine_counts(count_dfs))


def _route_inserts(
    update: Update, parsed_inserts: DataFrame, rejections: DataFrame
) -> None:
    """Route each insert to its target table, or to quarantine with its rejection reasons."""
    rejected_ids_df = rejections.select("insert_id")
    can_broadcast = fits_broadcast(rejected_ids_df)
    accepted_df = anti_join(parsed_inserts, rejected_ids_df, can_broadcast)
    rejected_df = semi_join(parsed_inserts, rejected_ids_df, can_broadcast)
    for table in STORED_TABLES:
        update.append(table, to_table_rows(accepted_df, table))
    update.append(REJECTED_INSERTS, rejected_df.join(rejections, "insert_id"))
    update.append(PROCESSED_INSERTS, parsed_inserts)


def _row_counts(store: Store, count_column: str) -> DataFrame:
    dfs_by_table = {table.name: store.read(table) for table in STORED_TABLES}
    return row_counts(dfs_by_table).toDF("table_name", count_column)


def _row_count_indicators(store: Store, count_column: str) -> Iterator[DataFrame]:
    for table in STORED_TABLES:
        yield store.read(table).select(F.lit(table.name), F.lit(1)).toDF(
            "table_name", count_column
        )


def _insert_count_indicators(inserts: DataFrame, count_column: str) -> DataFrame:
    known_target_df = inserts.filter(
        F.col("target").isin([table.name for table in STORED_TABLES])
    )
    return known_target_df.select("target", F.lit(1)).toDF("table_name", count_column)


def _combine_counts(count_dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum the counts by ``table_name`` in a single shuffle, filling missing counts with 0."""
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:])
    return combined_df.groupBy("table_name").agg(*sums)
