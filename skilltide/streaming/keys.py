"""API key snapshots and lookups for streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skilltide.sources.lookups import LookupKeys
from skilltide.sources.schemas import API_KEYS
from skilltide.sources.store import Store
from skilltide.workspace import materialize

# A static DataFrame of keys, or a store in which other jobs may revoke or register keys at any time.
Keys = DataFrame | Store


def current(keys: Keys, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``transform`` to a snapshot of the keys. Later changes do not affect the result."""
    return (
        keys.snapshot(API_KEYS, transform)
        if isinstance(keys, Store)
        else transform(keys)
    )


def get_matching_keys(keys: Keys, hashed_requests: DataFrame) -> DataFrame:
    """Return the current keys matching a batch's hashes, with minimal shuffling of other keys."""
    key_hashes = LookupKeys(materialize(hashed_requests.select("key_hash").distinct()))
    return current(
        keys, lambda df: key_hashes.among(df.select("key_hash", "id", "is_active"))
    )
