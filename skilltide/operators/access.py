"""API key registration, authentication and usage tracking.

No DataFrame returned by this module contains a raw or presented key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.keys import key_digest, presented_digest
from skilltide.operators.joins import fits_broadcast, join_dimension
from skilltide.workspace import materialize

SUCCESS_STATUS = 200
_REGISTRATION_COLUMNS = ("id", "key_hash", "email", "name", "created_at")
# The baseline is this quantile of unknown keys per minute, over normal minutes. Those are selected
# with an attack-resistant initial estimate: the median plus this many median absolute deviations.
_BASELINE_QUANTILE = 0.9
_BASELINE_DEVIATIONS = 2
# A minute is elevated above this multiple of the baseline. A burst must peak this many standard
# deviations above that threshold.
_ELEVATED_FACTOR = 2
_PEAK_DEVIATIONS = 5


def with_key_hash(requests: DataFrame) -> DataFrame:
    """Replace ``presented_key`` with its hash, ``key_hash``."""
    return requests.withColumn("key_hash", presented_digest("presented_key")).drop(
        "presented_key"
    )


def authenticate(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``key_hash``, ``authorized`` and, for an active stored key, its id as ``key_id``.

    Missing, unknown and inactive keys are all unauthorized. Duplicate requests are preserved so
    that callers can deduplicate after selecting the columns they need.
    """
    return authenticate_hashed(with_key_hash(requests), keys)


def authenticate_hashed(
    requests: DataFrame, keys: DataFrame, per_batch: bool = False
) -> DataFrame:
    """Like :func:`authenticate`, for requests that already have a ``key_hash``.

    With ``per_batch``, only a small key table is broadcast; larger ones use a distributed join.
    """
    active_keys = (
        keys.filter(F.col("is_active"))
        .groupBy("key_hash")
        .agg(F.min("id").alias("key_id"))
    )
    active_keys = materialize(active_keys)
    resolved = join_dimension(
        requests,
        active_keys,
        "key_hash",
        is_small=fits_broadcast(active_keys, per_batch),
    )
    return resolved.withColumn("authorized", F.col("key_id").isNotNull())


def authenticated_calls(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Return authenticated requests, including failed calls, as log rows with ``request_id``."""
    return to_usage_logs(authenticate(requests, keys))


def to_usage_logs(resolved: DataFrame) -> DataFrame:
    """Convert the authorized requests to usage log rows with their ``request_id``.

    The duration is truncated to whole milliseconds, and is null unless it is a number in INT range.
    """
    return resolved.filter(F.col("authorized")).select(
        "request_id",
        "key_id",
        "endpoint",
        "method",
        "status_code",
        F.col("elapsed_ms").try_cast("int").alias("response_ms"),
        F.col("ts").alias("timestamp"),
    )


def filter_successful(calls: DataFrame) -> DataFrame:
    """Keep successful calls for logging. Failed calls count toward key usage but are not logged."""
    return calls.filter(F.col("status_code") == SUCCESS_STATUS)


def key_usage(calls: DataFrame) -> DataFrame:
    """Compute each key's request count and last-used time from deduplicated calls."""
    return calls.groupBy("key_id").agg(
        F.count("*").alias("request_count"), F.max("timestamp").alias("last_used")
    )


def add_usage(keys: DataFrame, calls: DataFrame) -> DataFrame:
    """Update each key's usage from deduplicated calls.

    A null ``request_count`` stays null, and ``last_used`` never decreases.
    """
    usage = key_usage(calls).toDF("id", "new_calls", "latest_call")
    updated = keys.join(usage, "id", "left").withColumns(
        {
            "request_count": F.col("request_count") + F.zeroifnull("new_calls"),
            "last_used": F.greatest("last_used", "latest_call"),
        }
    )
    return updated.select(*keys.columns)


def detect_brute_force_bursts(
    requests: DataFrame,
    keys: DataFrame,
    min_peak_keys: int = 5,
    session_gap: str = "5 minutes",
) -> DataFrame:
    """Detect periods with an abnormally high number of distinct unknown keys.

    The baseline is a robust estimate over all minutes with requests, so it scales with traffic but
    not with an attack that covers less than half of them. Elevated minutes at most ``session_gap``
    apart are aggregated into a session. A session is a burst if its peak exceeds the noise
    threshold and reaches ``min_peak_keys`` per minute. A misconfigured client that retries the
    same key counts as one key.
    """
    minute = F.window("ts", "1 minute")["start"].alias("minute")
    attempts = with_key_hash(requests).groupBy(minute, "key_hash")
    attempts = attempts.agg(F.count_distinct("request_id").alias("requests"))
    known_keys = keys.select("key_hash", F.lit(True).alias("is_stored")).distinct()
    unknown_key_requests = F.when(
        F.isnotnull("key_hash") & F.isnull("is_stored"), F.col("requests")
    )
    per_minute = materialize(
        attempts.join(known_keys, "key_hash", "left")
        .groupBy("minute")
        .agg(
            F.count(unknown_key_requests).alias("keys"),
            F.sum(unknown_key_requests).alias("requests"),
        )
    )
    median = per_minute.agg(F.median("keys")).first()[0] or 0
    mad = per_minute.agg(F.median(F.abs(F.col("keys") - median))).first()[0] or 0
    normal_minutes = per_minute.filter(
        F.col("keys") <= _noise_threshold(median + _BASELINE_DEVIATIONS * mad)
    )
    baseline = max(
        normal_minutes.agg(F.percentile("keys", _BASELINE_QUANTILE)).first()[0] or 0, 1
    )
    elevated_threshold = _ELEVATED_FACTOR * baseline
    peak = F.col("peak_keys_per_minute")
    return (
        per_minute.filter(F.col("keys") > elevated_threshold)
        .groupBy(F.session_window("minute", session_gap))
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("requests").alias("requests"),
            F.max("keys").alias("peak_keys_per_minute"),
        )
        .filter((peak >= min_peak_keys) & (peak > _noise_threshold(baseline)))
        .drop("session_window")
    )


def _noise_threshold(baseline: float) -> float:
    return _ELEVATED_FACTOR * max(baseline, 1) + _PEAK_DEVIATIONS * math.sqrt(
        max(baseline, 1)
    )


def validate_registrations(registrations: DataFrame, keys: DataFrame) -> DataFrame:
    """Return distinct registrations with their key hash and rejection ``reason`` (null if valid).

    If several valid registrations share a key, the one with the lowest id is accepted. A
    registration identical to a stored row is a replay of an earlier load and is dropped.
    """
    hashed = registrations.withColumn("key_hash", key_digest("raw_key")).select(
        *_REGISTRATION_COLUMNS
    )
    existing = keys.select("id", F.struct(*_REGISTRATION_COLUMNS).alias("stored"))
    validation_error = (
        F.when(F.col("key_hash").isNull(), "missing_key")
        .when(F.col("email").isNull(), "missing_email")
        .when(F.col("stored").isNotNull(), "id_taken")
    )
    incoming = materialize(
        hashed.distinct()
        .join(existing, "id", "left")
        .filter(~F.col("stored").eqNullSafe(F.struct(*_REGISTRATION_COLUMNS)))
        .select(*_REGISTRATION_COLUMNS, validation_error.alias("reason"))
    )
    candidates = incoming.filter(F.col("reason").isNull()).select("key_hash", "id")
    duplicate_keys = (
        candidates.unionByName(keys.select("key_hash"), allowMissingColumns=True)
        .groupBy("key_hash")
        .agg(
            F.min("id").alias("winner"),
            F.bool_or(F.isnull("id")).alias("is_stored"),
            F.count("*").alias("claims"),
        )
        .filter((F.col("claims") > 1) & F.col("winner").isNotNull())
    )
    conflict_reason = F.when(F.col("is_stored"), "key_taken").when(
        F.col("id") > F.col("winner"), "key_repeated"
    )
    joined = join_dimension(incoming, materialize(duplicate_keys), "key_hash")
    return joined.select(
        *_REGISTRATION_COLUMNS, F.coalesce("reason", conflict_reason).alias("reason")
    )
