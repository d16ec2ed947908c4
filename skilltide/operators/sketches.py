"""Approximate aggregations with mergeable sketches.

Each task sends a fixed-size summary instead of its raw values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date, utc_month
from skilltide.functions.text import normalize_company_name
from skilltide.functions.vocabulary import Vocabulary
from skilltide.operators.access import with_key_hash
from skilltide.operators.arrays import explode_non_null
from skilltide.operators.usage import filter_attributed_calls
from skilltide.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the frequency error is at most 0.03% of the total row count.
TRACKED_CALLERS = 10_000


def active_keys(logs: DataFrame, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimate rolling distinct key counts for each day with calls.

    Each trailing window in ``window_days`` produces a ``keys_<n>d`` column. The log is scanned once
    to build one sketch per day, and longer windows are unions of those sketches.
    """
    daily_sketches = (
        filter_attributed_calls(logs)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            F.hll_sketch_agg("key_id", HLL_PRECISION).alias("keys"),
        )
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("keys")))).alias(
            f"keys_{n}d"
        )
        for n in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(F.sum(F.when(age == 0, F.col("calls"))).alias("calls"), *estimates)
        .filter(F.col("calls").isNotNull())
    )


def latency_percentiles(
    logs: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate response time percentiles per UTC month and endpoint, as ``p<percent>_ms``."""
    probabilities = [percent / 100 for percent in percentiles]
    monthly_stats = (
        logs.filter(F.col("timestamp").isNotNull() & F.col("response_ms").isNotNull())
        .groupBy(utc_month("timestamp").alias("month"), "endpoint")
        .agg(
            F.count("*").alias("calls"),
            F.percentile_approx("response_ms", probabilities, QUANTILE_ACCURACY).alias(
                "levels"
            ),
        )
    )
    percentile_columns = {
        f"p{percent}_ms": F.col("levels")[i] for i, percent in enumerate(percentiles)
    }
    return monthly_stats.withColumns(percentile_columns).drop("levels")


def heavy_callers(
    requests: DataFrame, keys: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find the key hashes, registered or not, with at least ``min_share`` of requests with a key.

    The threshold is set 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    calls = with_key_hash(requests.filter(F.col("presented_key").isNotNull()))
    top_k = F.call_function(
        "approx_top_k",
        F.col("key_hash"),
        F.lit(int(1 / threshold) + 1),
        F.lit(TRACKED_CALLERS),
    )
    heavy_hitters = materialize(
        calls.select("request_id", "key_hash")
        .distinct()
        .agg(F.count("*").alias("everything"), top_k.alias("callers"))
        .select("everything", F.inline("callers").alias("key_hash", "requests"))
        .filter(F.col("requests") >= F.col("everything") * threshold)
    )
    # Both broadcast sides have at most 1 / threshold rows.
    active = keys.filter(F.col("is_active")).join(
        F.broadcast(heavy_hitters), "key_hash", "left_semi"
    )
    authorized_hashes = active.select(
        "key_hash", F.lit(True).alias("authorized")
    ).distinct()
    return heavy_hitters.join(
        F.broadcast(authorized_hashes), "key_hash", "left"
    ).select(
        "key_hash", "requests", F.col("authorized").isNotNull().alias("authorized")
    )


def employers_per_skill(jobs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return exact posting counts and estimated distinct employer counts per skill and month."""
    postings = jobs.filter(F.col("scraped_at").isNotNull()).select(
        F.trunc("scraped_at", "month").alias("month"),
        normalize_company_name("company").alias("company"),
        vocabulary.found_in("description").alias("skills"),
    )
    employer_count = F.hll_sketch_estimate(F.hll_sketch_agg("company", HLL_PRECISION))
    return (
        explode_non_null(postings, "skills", "skill")
        .groupBy("skill", "month")
        .agg(F.count("*").alias("postings"), employer_count.alias("employers"))
    )
