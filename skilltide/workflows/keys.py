"""Register API keys in bulk, revoke them, and delete revoked ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import as_utc
from skilltide.operators import access
from skilltide.operators.joins import fits_broadcast, join_dimension
from skilltide.sources.schemas import (
    API_KEYS,
    BIGINT,
    STRING,
    TIMESTAMP,
    USAGE_LOGS,
    Table,
    columns,
)
from skilltide.sources.store import Store
from skilltide.workspace import materialize

REJECTED_REGISTRATIONS = Table(
    "rejected_registrations",
    columns(id=BIGINT, email=STRING, name=STRING, created_at=TIMESTAMP, reason=STRING),
    key=("id",),
)


def register_keys(store: Store, registrations: DataFrame) -> None:
    """Store the hashes of externally issued keys, and quarantine rejected registrations.

    New keys start active and unused. Email addresses are stored as provided.
    """
    with store.update() as update:
        validated = access.validate_registrations(registrations, store.read(API_KEYS))
        update.append(API_KEYS, validated.filter(F.col("reason").isNull()))
        update.append_missing(
            REJECTED_REGISTRATIONS, validated.filter(F.col("reason").isNotNull())
        )


def revoke_keys(store: Store, ids: Sequence[int]) -> None:
    """Mark keys inactive, so their requests are rejected starting with the next metered batch."""
    _revoke_matching_keys(store, F.col("id").isin(*ids))


def expire_keys(store: Store, created_before: datetime) -> None:
    """Revoke keys older than ``created_before``, skipping those with a null ``created_at``."""
    _revoke_matching_keys(
        store, (F.col("created_at") < as_utc(created_before)).eqNullSafe(True)
    )


def delete_inactive_keys(store: Store) -> None:
    """Delete inactive keys and set ``key_id`` to null in their usage log rows.

    Log files are sorted by key, so the lookup skips the row groups of other keys.
    Only partitions with matching rows are rewritten. They are published before the keys are
    deleted, so a log row never references a missing key.
    """
    is_inactive = F.col("is_active").eqNullSafe(False)
    with store.update() as update:
        inactive_keys = materialize(
            store.read(API_KEYS).filter(is_inactive).select("id", "is_active")
        )
        deleted_keys = inactive_keys.withColumnRenamed("id", "key_id")
        orphaned_logs = store.find(USAGE_LOGS, deleted_keys.select("key_id"))
        if log_partitions := store.partitions_of(USAGE_LOGS, orphaned_logs):
            can_broadcast = fits_broadcast(deleted_keys)
            logs = join_dimension(
                store.read(USAGE_LOGS, log_partitions),
                deleted_keys,
                "key_id",
                is_small=can_broadcast,
            )
            updated_logs = logs.withColumn(
                "key_id", F.when(~is_inactive, F.col("key_id"))
            )
            update.replace(
                USAGE_LOGS, updated_logs, log_partitions, regroup=not can_broadcast
            )
        if key_partitions := store.partitions_of(API_KEYS, inactive_keys):
            update.replace(
                API_KEYS,
                store.read(API_KEYS, key_partitions).filter(~is_inactive),
                key_partitions,
            )


def _revoke_matching_keys(store: Store, should_revoke: Column) -> None:
    with store.update() as update:
        if affected_partitions := store.partitions_of(
            API_KEYS, store.read(API_KEYS).filter(should_revoke)
        ):
            keys = store.read(API_KEYS, affected_partitions)
            is_active = F.col("is_active") & ~should_revoke
            update.replace(
                API_KEYS, keys.withColumn("is_active", is_active), affected_partitions
            )
