"""Update per-key usage counters and the usage log from batches of API requests."""

from pyspark.sql import DataFrame

from skilltide.operators import access
from skilltide.sources.schemas import API_KEYS, USAGE_LOGS
from skilltide.sources.store import Store
from skilltide.workflows.ledgers import register_new_requests, define_ledger
from skilltide.workspace import materialize

METERED_REQUESTS = define_ledger("metered_request_ids")


def meter(store: Store, requests: DataFrame) -> None:
    """Count every authenticated request against its key, and log the successful ones.

    Counters and log rows do not identify their source requests, so request ids are recorded in a
    ledger in the same update, and duplicates are skipped within and across batches.
    Only partitions containing the keys that were used are rewritten.
    """
    with store.update() as update:
        new_requests = register_new_requests(store, update, METERED_REQUESTS, requests)
        matched_keys = store.find(
            API_KEYS, materialize(new_requests.select("key_hash").distinct())
        )
        usage_logs = materialize(
            access.to_usage_logs(
                access.authenticate_hashed(new_requests, matched_keys, per_batch=True)
            )
        )
        if affected_partitions := store.partitions_of(
            API_KEYS, usage_logs.withColumnRenamed("key_id", "id")
        ):
            keys = access.add_usage(
                store.read(API_KEYS, affected_partitions), usage_logs
            )
            update.replace(API_KEYS, keys, affected_partitions, regroup=True)
        update.append(USAGE_LOGS, access.filter_successful(usage_logs))
