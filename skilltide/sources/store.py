"""A single-writer table store backed by plain, date-partitioned Parquet directories."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.functions.dates import as_utc
from skilltide.session import run_concurrently
from skilltide.sources import staging
from skilltide.sources.files import Location
from skilltide.sources.key_index import KeyIndex
from skilltide.sources.lookups import LookupKeys
from skilltide.sources.readers import (
    filter_since,
    estimated_bytes,
    read_table,
    table_path,
)
from skilltide.sources.schemas import (
    DEFAULT_GRAIN,
    ALL_TIME_PERIOD,
    STORED_TABLES,
    Grain,
    Table,
    lookup_parquet_options,
)
from skilltide.workspace import materialize

ALL_TIME_PARTITION = f"{Grain.ALL_TIME.value}={ALL_TIME_PERIOD}"
# Timeout for a reader waiting on another job to finish rewriting a table.
PATIENCE_SECONDS = 600

# Spark's partition value for rows with a null date.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PREFIXES = tuple(f"{grain.value}=" for grain in Grain)
_SCHEMA_RECORD = "_schema.json"
_POLL_SECONDS = 0.2
# Approximate minimum on-disk size of a key index entry, including its share of a Bloom filter.
_INDEXED_KEY_BYTES = 8


class ConstraintError(ValueError):
    """Raised when rows being written violate a constraint. No table is modified."""


class Store:
    """A directory of tables that jobs read and update.

    ``grain`` is the partition granularity for tables with no data yet; others keep their own.
    ``locations`` overrides paths by table name. These paths must be on the same file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain = DEFAULT_GRAIN,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})
        self._grain = grain
        self._stored_grains: dict[str, Grain] = {}

    def within(self, name: str) -> "Store":
        """Return a separate store in a subdirectory, for a job running concurrently with others."""
        return Store(self.spark, f"{self.root}/{name}", self._grain)

    def location(self, table: Table) -> Location:
        """Return the directory of ``table``."""
        return Location(
            self.spark, self.locations.get(table.name, table_path(self.root, table))
        )

    def create(self, tables: Iterable[Table] = STORED_TABLES) -> None:
        """Create any missing tables and save their declared schemas."""
        for table in tables:
            schema_file = self.location(table) / _SCHEMA_RECORD
            if not schema_file.exists():
                schema_file.write_text(table.schema.json())
            elif schema_file.read_text() != table.schema.json():
                raise ValueError(
                    f"{self.location(table).uri} was created with another schema"
                )

    def import_tables(
        self, source_dir: str, tables: Iterable[Table] = STORED_TABLES
    ) -> None:
        """Copy tables as is from ``source_dir``, skipping any that already have stored data."""
        with self.update() as update:
            for table in tables:
                if not self._folders(table):
                    update.replace(
                        table, read_table(self.spark, source_dir, table), regroup=True
                    )

    def partitions(self, table: Table) -> list[str]:
        """Return a table's partition directory names, excluding emptied partitions."""
        emptied = staging.emptied_partitions(self.location(table))
        return [name for name in self._folders(table) if name not in emptied]

    def _folders(self, table: Table) -> list[str]:
        names = self.location(table).children()
        if not all(name.startswith(_PARTITION_PREFIXES) for name in names):
            raise ValueError(
                f"{self.location(table).uri} is not a stored table; import it first"
            )
        return names

    def partitions_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to, at most one per day or id range."""
        existing = self.partitions(table)
        if not existing or self.grain(table) is Grain.ALL_TIME:
            return existing
        partition_rows = rows.select(self.partition_name(table)).distinct().collect()
        return sorted({name for (name,) in partition_rows}.intersection(existing))

    def grain(self, table: Table) -> Grain:
        """Return the grain at which a table is, or will be, partitioned."""
        if table.name not in self._stored_grains and (existing := self._folders(table)):
            self._stored_grains[table.name] = Grain(existing[0].partition("=")[0])
        if table.name in self._stored_grains:
            return self._stored_grains[table.name]
        if table.dated_by:
            return table.grain or self._grain
        return Grain.ID_RANGE if table.ranged_by else Grain.ALL_TIME

    def partition_name(self, table: Table) -> Column:
        """Return a column expression for each row's partition directory name."""
        grain = self.grain(table)
        partition_value = F.coalesce(
            table.partition_value(grain).cast("string"), F.lit(_NULL_PARTITION_VALUE)
        )
        return F.concat(F.lit(f"{grain.value}="), partition_value).alias("partition")

    def read(self, table: Table, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. A missing table is read as empty."""
        names = self.partitions(table) if partitions is None else partitions
        if not names:
            return staging.empty_dataframe(self.spark, table.schema)
        table_uri = self.location(table).uri
        return self.spark.read.schema(table.schema).parquet(
            *(f"{table_uri}/{name}" for name in names)
        )

    def read_since(self, table: Table, since: date) -> DataFrame:
        """Read rows on or after the UTC date ``since``, pruning earlier partitions."""
        if not self.partitions(table):
            return self.read(table)
        df = self.spark.read.schema(table.schema).parquet(self.location(table).uri)
        return filter_since(df, table, since).select(*table.columns)

    def snapshot(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to a consistent snapshot of a table that another job may rewrite.

        Waits for any rewrite in progress and retries if one overlaps the read, so the result never
        reflects a partial rewrite. It is materialized and does not depend on the table's files.
        """
        location = self.location(table)
        deadline = time.monotonic() + PATIENCE_SECONDS
        while True:
            version = staging.table_version(location)
            if version % 2 == 0:
                try:
                    snapshot_df = materialize(transform(self.read(table)))
                    if staging.table_version(location) == version:
                        return snapshot_df
                except Exception:
                    if staging.table_version(location) == version:
                        raise
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"{location.uri} is being rewritten; rerun a job that stopped"
                )
            time.sleep(_POLL_SECONDS)

    def find(self, table: Table, keys: DataFrame) -> DataFrame:
        """Look up rows by distinct ``keys``, reading only partitions and pages that may match."""
        partitions = self.partitions(table)
        if table.placed_by in keys.columns:
            partitions = self.partitions_of(table, keys)
        stored_df = self.read(table, partitions)
        return LookupKeys(keys).among(stored_df) if partitions else stored_df

    def indexed_near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return candidate index entries for distinct ``keys``; join the two for exact matches.

        Builds the index first if it is missing or lacks capacity for that many additional keys.
        Call this inside :meth:`update`, before adding any change to the table.
        """
        if not self.partitions(table):
            return self.read(table).select(*table.key, table.dated_by)
        lookup_keys = LookupKeys(keys)
        location = self.location(table)
        if index := KeyIndex.stored_at(location, table):
            entries_df = index.read(self.spark, f"{location.uri}/{index.folder}")
            entry_count = estimated_bytes(entries_df) // _INDEXED_KEY_BYTES
        else:
            entries_df = self.read(table)
            entry_count = entries_df.count()
        required_index = KeyIndex.sized_for(table, entry_count + lookup_keys.count)
        if not index or required_index.buckets > index.buckets:
            with self.update() as update:
                update.build_index(required_index, entries_df)
            entries_df = required_index.read(
                self.spark, f"{location.uri}/{required_index.folder}"
            )
        return lookup_keys.near(entries_df)

    def taken(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the subset of distinct ``keys`` found in the table, once per matching row."""
        if table.is_indexed and tuple(keys.columns) == table.key:
            return keys.join(self.indexed_near(table, keys), keys.columns).select(
                *keys.columns
            )
        return self.find(table, keys).select(*keys.columns)

    def not_in(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. Assumes a key's date never changes.

        Reads only the partitions that ``rows`` map to, skipping data that cannot match their keys.
        """
        if not (partitions := self.partitions_of(table, rows)):
            return rows
        candidates_df = LookupKeys(rows.select(table.key[0]).distinct()).near(
            self.read(table, partitions)
        )
        return rows.join(candidates_df, list(table.key), "left_anti")

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Collect changes in a ``with`` block and commit all or none of them on exit.

        Any interrupted earlier update is completed first. Reads inside the block do not see its
        pending changes.
        """
        staging.finish_interrupted(self.spark, self.root)
        update = Update(self)
        yield update
        if update.outputs:
            staging.stage_and_publish(self.spark, self.root, update.outputs)


class Update:
    """Pending changes to a store, applied in order. Each rewrites only the affected partitions."""

    def __init__(self, store: Store):
        self._store = store
        self.outputs: list[staging.StagedWrite] = []

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, enforcing NOT NULL and UNIQUE constraints within the new rows only."""
        self._add(table, rows, replaces=[])

    def append_missing(self, table: Table, rows: DataFrame) -> None:
        """Append the rows whose key is not already in the table; see :meth:`Store.not_in`."""
        self.append(table, self._store.not_in(table, rows))

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key regardless of their date."""
        store, join_keys = self._store, list(table.key)
        if not store.partitions(table):
            self.append(table, rows)
            return
        affected_df = rows = materialize(table.conform(rows))
        if table.dated_by and table.dated_by not in join_keys:
            affected_df = rows.unionByName(
                store.read(table).join(rows, join_keys, "left_semi")
            )
        affected_partitions = store.partitions_of(table, affected_df)
        unchanged_df = store.read(table, affected_partitions).join(
            rows, join_keys, "left_anti"
        )
        self._add(table, unchanged_df.unionByName(rows), replaces=affected_partitions)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Sequence[str] | None = None,
        regroup: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, without checking constraints.

        Rows read from those partitions can be written without a shuffle. For any other layout,
        ``regroup`` adds a shuffle to keep every task from writing to every partition.
        """
        replaces = self._store.partitions(table) if partitions is None else partitions
        self._add(table, rows, replaces, regroup, checked=False)

    def delete_before(self, table: Table, cutoff: date | datetime) -> int:
        """Delete rows dated strictly before ``cutoff`` and return the number deleted.

        Rows with a null date are retained. Only the date column of the old partitions is scanned,
        and only a partition that spans the cutoff has rows to rewrite.
        """
        store = self._store
        grain = self._store.grain(table)
        cutoff = as_utc(cutoff) if isinstance(cutoff, datetime) else cutoff
        cutoff_partition = f"{grain.value}={cutoff.isoformat()}"
        old_partitions = [
            name
            for name in store.partitions(table)
            if name <= cutoff_partition or grain is Grain.ALL_TIME
        ]
        if not old_partitions:
            return 0
        is_expired = (F.col(table.dated_by) < cutoff).eqNullSafe(True)
        partition_counts = (
            store.read(table, old_partitions)
            .groupBy(store.partition_name(table))
            .agg(
                F.count_if(is_expired).alias("deleted"),
                F.count_if(~is_expired).alias("kept"),
            )
            .filter(F.col("deleted") > 0)
            .collect()
        )
        if partition_counts:
            boundary_df = store.read(
                table, [row.partition for row in partition_counts if row.kept]
            )
            self.replace(
                table,
                boundary_df.filter(~is_expired),
                [row.partition for row in partition_counts],
            )
        return sum(row.deleted for row in partition_counts)

    def build_index(self, index: KeyIndex, rows: DataFrame) -> None:
        """Build a new index over all of a table's ``rows``. Later writes keep it up to date."""
        write = partial(index.write, rows, self._store.grain(index.table))
        self.outputs.append(
            staging.StagedWrite([self._target(index.table, [], index)], write)
        )

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        replaces: Sequence[str],
        regroup: bool = True,
        checked: bool = True,
    ) -> None:
        store = self._store
        targets = [self._target(table, replaces)]
        if replaces and any(
            output.targets[0].location == targets[0].location for output in self.outputs
        ):
            raise ValueError(
                f"a rewrite of {table.name} would undo this update's earlier change"
            )
        if index := KeyIndex.stored_at(store.location(table), table):
            targets.append(self._target(table, replaces, index))
        grain = store.grain(table)
        rows = _apply_write_layout(table, grain, table.conform(rows), regroup)
        options = (
            lookup_parquet_options(table.searched_by, table.group_rows)
            if table.searched_by
            else {}
        )

        def write(data_uri: str, index_uri: str | None = None) -> None:
            rows.write.options(**options).parquet(data_uri, partitionBy=grain.value)
            steps = [partial(index.write, grain=grain, uri=index_uri)] if index else []
            if checked and (table.required or table.unique):
                steps.append(partial(require_constraints, table))
            if steps:
                staged_df = store.spark.read.schema(rows.schema).parquet(data_uri)
                run_concurrently(store.spark, lambda step: step(staged_df), steps)

        self.outputs.append(staging.StagedWrite(targets, write))

    def _target(
        self, table: Table, replaces: Sequence[str], index: KeyIndex | None = None
    ) -> staging.WriteTarget:
        table_uri = self._store.locations.get(
            table.name, table_path(staging.STORE_ROOT, table)
        )
        schema = (index or table).schema.jsonValue()
        partition_column = self._store.grain(table).value
        location = f"{table_uri}/{index.folder}" if index else table_uri
        return staging.WriteTarget(location, schema, partition_column, list(replaces))


def _apply_write_layout(
    table: Table, grain: Grain, rows: DataFrame, regroup: bool
) -> DataFrame:
    """Add the partition column, then optionally rebalance and sort the rows for writing.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    rows = rows.withColumn(grain.value, table.partition_value(grain))
    if regroup:
        rows = rows.hint(
            "rebalance", *([] if grain is Grain.ALL_TIME else [grain.value])
        )
    sort_columns = [name for name in (table.searched_by, table.dated_by) if name]
    return (
        rows.sortWithinPartitions(grain.value, *sort_columns) if sort_columns else rows
    )


def require_constraints(table: Table, rows: DataFrame) -> None:
    """Raise :class:`ConstraintError` if ``rows`` violate a NOT NULL or UNIQUE table constraint.

    A single scan checks all constraints by counting rows: none may have a null in a required
    column, and at most one may have any given unique key value.
    """

    def build_check(condition: Column, message: str, key: Sequence[str] = ()) -> Column:
        value = F.array(*(F.col(column).cast("string") for column in key)).alias(
            "value"
        )
        return F.when(condition, F.struct(F.lit(message).alias("breach"), value))

    checks = [
        build_check(F.isnull(column), f"{column} is null") for column in table.required
    ]
    for key in table.unique:
        all_not_null = reduce(and_, map(F.isnotnull, key))
        checks.append(build_check(all_not_null, f"{', '.join(key)} is repeated", key))
    if not checks:
        return
    checks_df = rows.select(F.inline(F.array(*checks))).filter(F.isnotnull("breach"))
    violations_df = (
        checks_df.groupBy("breach", "value")
        .count()
        .filter("count > least(size(value), 1)")
    )
    if violation := violations_df.agg(F.min("breach")).collect()[0][0]:
        raise ConstraintError(f"{table.name}: {violation}")
