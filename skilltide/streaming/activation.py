"""Streaming activation metrics: which new API keys are used, and how soon after registration.

A request can arrive arbitrarily long before its key's registration, and a registration with a lower
id can supersede the key's owner at any time. A stream-stream join can neither wait indefinitely nor
retract a row, so requests that match no preexisting key are buffered in a table by key hash. Each
micro-batch adds its requests to the tracked keys and backfills only the keys that get a new owner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skilltide.functions.keys import key_digest
from skilltide.operators import access
from skilltide.operators.joins import fits_broadcast, join_dimension
from skilltide.sources.lookups import LookupKeys
from skilltide.sources.schemas import (
    API_KEYS,
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from skilltide.sources.store import Store
from skilltide.streaming.keys import Keys, current
from skilltide.streaming.runner import StreamOptions
from skilltide.workflows.ledgers import register_new_requests, define_ledger
from skilltide.workspace import materialize

PROCESSED_REQUESTS = define_ledger("followed_request_ids")
# Keys that existed when the stream first started. All others count as new, even once stored.
PREEXISTING_KEYS = Table(
    "old_keys",
    columns(id=BIGINT, key_hash=STRING),
    ranged_by="id",
    searched_by="key_hash",
)
KEY_ACTIVATION = Table(
    "key_activation",
    columns(
        id=BIGINT,
        key_hash=STRING,
        created_at=TIMESTAMP,
        calls=BIGINT,
        first_call=TIMESTAMP,
        first_success=TIMESTAMP,
        seconds_to_success=BIGINT,
    ),
    key=("id",),
    ranged_by="id",
    searched_by="key_hash",
)
WAITING_CALLS = Table(
    "waiting_calls",
    columns(key_hash=STRING, ts=TIMESTAMP, status_code=INT),
    searched_by="key_hash",
)

_OWNER_COLUMNS = ("id", "key_hash", "created_at")


def start_key_activation(
    registrations: DataFrame,
    requests: DataFrame,
    keys: Keys,
    store: Store,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain :data:`KEY_ACTIVATION` for each key that ``registrations`` would add to ``keys``.

    A key's calls are all requests made with it at or after its creation, regardless of status.
    Revoking or adding entries in ``keys`` after the stream first starts has no effect.
    """
    with store.update() as update:
        if not store.location(PREEXISTING_KEYS).exists():
            update.append(PREEXISTING_KEYS, current(keys, PREEXISTING_KEYS.conform))
    events_df = registrations.unionByName(requests, allowMissingColumns=True)
    return options.start(events_df, lambda batch: _process_batch(store, batch))


def _process_batch(store: Store, events: DataFrame) -> None:
    """Update activation metrics, looking up the batch's ids and hashes to avoid full shuffles."""
    is_request = F.col("request_id").isNotNull()
    with store.update() as update:
        requests_df = register_new_requests(
            store, update, PROCESSED_REQUESTS, events.filter(is_request)
        )
        registrations_df = events.filter(~is_request)
        candidate_keys_df = materialize(
            registrations_df.select("id", key_digest("raw_key")).distinct()
        )
        hashes_df = materialize(
            requests_df.select("key_hash")
            .union(candidate_keys_df.drop("id"))
            .distinct()
        )
        preexisting_df = store.find(PREEXISTING_KEYS, hashes_df).union(
            store.find(PREEXISTING_KEYS, candidate_keys_df.select("id"))
        )
        preexisting_df, tracked_df = materialize(
            preexisting_df.distinct()
        ), materialize(store.find(KEY_ACTIVATION, hashes_df))
        new_hashes_df = materialize(
            hashes_df.join(preexisting_df.hint("merge"), "key_hash", "left_anti")
        )
        calls_df = materialize(
            LookupKeys(new_hashes_df).among(WAITING_CALLS.conform(requests_df))
        )

        owners_df, calls_to_count_df = tracked_df, calls_df
        if not candidate_keys_df.isEmpty():
            new_owners_df = _find_new_registrations(
                registrations_df, API_KEYS.conform(preexisting_df), tracked_df
            )
            retained_owners_df = tracked_df.join(new_owners_df, "key_hash", "left_anti")
            owners_df = retained_owners_df.unionByName(
                new_owners_df, allowMissingColumns=True
            )
            calls_to_count_df = calls_df.union(
                store.find(WAITING_CALLS, new_owners_df.select("key_hash"))
            )
        totals_df = _add_call_metrics(owners_df, calls_to_count_df)

        affected_partitions = store.partitions_of(
            KEY_ACTIVATION, tracked_df.select("id").union(owners_df.select("id"))
        )
        unchanged_df = store.read(KEY_ACTIVATION, affected_partitions).join(
            tracked_df, "key_hash", "left_anti"
        )
        update.replace(
            KEY_ACTIVATION,
            unchanged_df.unionByName(totals_df),
            affected_partitions,
            regroup=True,
        )
        update.append(WAITING_CALLS, calls_df)


def _find_new_registrations(
    registrations: DataFrame, preexisting_keys: DataFrame, tracked_keys: DataFrame
) -> DataFrame:
    """Return valid registrations whose key has no owner yet, or an owner with a higher id."""
    valid_df = access.validate_registrations(registrations, preexisting_keys).filter(
        F.col("reason").isNull()
    )
    owners_df = tracked_keys.select("key_hash", F.col("id").alias("holder"))
    is_new_owner = F.col("holder").isNull() | (F.col("id") < F.col("holder"))
    return materialize(
        valid_df.join(owners_df, "key_hash", "left")
        .filter(is_new_owner)
        .select(*_OWNER_COLUMNS)
    )


def _add_call_metrics(owners: DataFrame, calls: DataFrame) -> DataFrame:
    """Merge deduplicated ``calls`` into the metrics in ``owners``, which are null for new keys."""
    keys_df = owners.select(*_OWNER_COLUMNS)
    can_broadcast = fits_broadcast(keys_df, per_batch=True)
    matched_df = join_dimension(
        calls, keys_df, "key_hash", is_small=can_broadcast
    ).filter(F.col("id").isNotNull())
    eligible_df = matched_df.filter(
        F.col("created_at").isNull() | (F.col("ts") >= F.col("created_at"))
    )
    metrics_df = eligible_df.select(
        *_OWNER_COLUMNS,
        F.lit(1).alias("calls"),
        F.col("ts").alias("first_call"),
        F.when(F.col("status_code") == access.SUCCESS_STATUS, F.col("ts")).alias(
            "first_success"
        ),
    )
    seconds_to_success = F.expr(
        "(unix_micros(first_success) - unix_micros(created_at)) div 1000000"
    )
    return (
        owners.select(*metrics_df.columns)
        .union(metrics_df)
        .groupBy(*_OWNER_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("calls")).alias("calls"),
            F.min("first_call").alias("first_call"),
            F.min("first_success").alias("first_success"),
        )
        .withColumn("seconds_to_success", seconds_to_success)
    )
