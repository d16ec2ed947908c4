"""Stage job output before publishing it, so that an interrupted job loses no data.

Parquet directories are not transactional. Spark cannot overwrite a partition that it is reading,
and a job that writes two tables can fail between the writes. All new rows are therefore written to
a staging directory, followed by a manifest, before any table is modified. The manifest is the commit
point: without it the job has no effect; with it, the next job resumes at the interrupted output.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skilltide.session import run_concurrently
from skilltide.sources.files import Location, OwnedFolder

log = logging.getLogger(__name__)

# Placeholder for the store's root path in a manifest, so that a store can be moved or copied.
STORE_ROOT = "{store}"

_STAGING = "_staging"
_MANIFEST = "manifest.json"
_PUBLISHED = "_published"
_OVERWRITTEN = "_overwritten"
_EMPTIED = "_emptied"
_VERSION = "_version"


@dataclass(frozen=True)
class WriteTarget:
    """Destination of staged rows: overwrite the partitions in ``replaces``, append to others."""

    location: str
    schema: dict
    partition_column: str
    replaces: list[str]


@dataclass(frozen=True)
class StagedWrite:
    """A pending change, staged by calling ``write`` with a new path for each of ``targets``."""

    targets: list[WriteTarget]
    write: Callable[..., None]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def stage_and_publish(
    spark: SparkSession, root: str, outputs: Sequence[StagedWrite]
) -> None:
    """Stage all ``outputs`` under the store at ``root``, then publish them in order."""
    folder = OwnedFolder(spark, f"{root}/{_STAGING}/{uuid.uuid4().hex}")
    targets, writes = [], []
    for output in outputs:
        indices = range(len(targets), len(targets) + len(output.targets))
        writes.append(
            partial(output.write, *(f"{folder.uri}/{index}" for index in indices))
        )
        targets += output.targets
    try:
        run_concurrently(spark, lambda write: write(), writes)
    except Exception:
        folder.remove()
        raise
    (folder / _MANIFEST).write_text(json.dumps([asdict(target) for target in targets]))
    _publish_all(spark, root, folder, targets)
    folder.remove()


def finish_interrupted(spark: SparkSession, root: str) -> None:
    """Finish publishing any updates that an interrupted job had fully staged."""
    staging_root = Location(spark, f"{root}/{_STAGING}")
    for name in staging_root.children():
        folder = staging_root / name
        if (folder / _MANIFEST).exists():
            manifest = json.loads((folder / _MANIFEST).read_text())
            _publish_all(
                spark, root, folder, [WriteTarget(**entry) for entry in manifest]
            )
            log.warning(
                "finished an interrupted update; %s is no longer needed", folder.uri
            )


def emptied_partitions(table: Location) -> set[str]:
    """Return the names of partitions that no longer contain rows and that readers can skip."""
    metadata_dir = table / _EMPTIED
    versions = metadata_dir.children()
    return (
        set(json.loads((metadata_dir / versions[-1]).read_text()))
        if versions
        else set()
    )


def table_version(table: Location) -> int:
    """Return the version, incremented at the start and end of a rewrite and odd during one."""
    return max(map(int, (table / _VERSION).children()), default=0)


def _publish_all(
    spark: SparkSession, root: str, folder: Location, targets: list[WriteTarget]
) -> None:
    """Publish targets in order. A target may be retried, but not once a later one has started."""
    for index, target in enumerate(targets):
        staged = folder / str(index)
        if not (staged / _PUBLISHED).exists():
            table = Location(spark, target.location.replace(STORE_ROOT, root))
            _publish(spark, staged, table, target)
            (staged / _PUBLISHED).make_folder()
    (folder / _MANIFEST).move_to(folder / _PUBLISHED)


def _publish(
    spark: SparkSession, staged: Location, table: Location, target: WriteTarget
) -> None:
    if not target.replaces and not table.exists():
        (table / "..").make_folder()
        staged.move_to(table)
        return
    table.make_folder()
    written = staged.children()
    _set_rewriting(table, bool(target.replaces))
    _record_emptied(
        table, emptied_partitions(table).union(target.replaces).difference(written)
    )
    if target.replaces and not (staged / _OVERWRITTEN).exists():
        _overwrite_partitions(spark, table, target, written)
        (staged / _OVERWRITTEN).make_folder()
    moves = [move for name in written for move in _moves(staged / name, table / name)]
    run_concurrently(spark, lambda move: Location.move_to(*move), moves)
    _set_rewriting(table, False)


def _set_rewriting(table: Location, is_rewriting: bool) -> None:
    version = table_version(table)
    if version % 2 != is_rewriting:
        marker = table / _VERSION / str(version)
        marker.make_folder()
        marker.move_to(table / _VERSION / str(version + 1))


def _record_emptied(table: Location, partitions: set[str]) -> None:
    if partitions != emptied_partitions(table):
        metadata_dir = table / _EMPTIED
        (metadata_dir / f"{len(metadata_dir.children()):010d}.json").write_text(
            json.dumps(sorted(partitions))
        )


def _overwrite_partitions(
    spark: SparkSession, table: Location, target: WriteTarget, written: list[str]
) -> None:
    """Clear the target's partitions with an empty overwrite before the staged files are moved in.

    This avoids encoding rows twice. Partitions not listed in ``written`` retain only their schema.
    """
    partition_column = target.partition_column
    empty_df = empty_dataframe(spark, StructType.fromJson(target.schema))

    def overwrite_partition(name: str) -> None:
        writer = empty_df.write
        if name in written:
            writer = empty_df.withColumn(partition_column, F.lit(0)).write.partitionBy(
                partition_column
            )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(f"{table.uri}/{name}", mode="overwrite")

    run_concurrently(spark, overwrite_partition, target.replaces)


def _moves(staged: Location, partition: Location) -> list[tuple[Location, Location]]:
    """Return the renames that publish a staged partition. Spark never reuses a file name."""
    if not partition.exists():
        return [(staged, partition)]
    pending_files = set(staged.children()).difference(partition.children())
    return [(staged / name, partition / name) for name in pending_files]
