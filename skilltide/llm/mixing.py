"""Mix sources to target weights by upsampling and downsampling their documents."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.words import text_or_empty, word_count
from skilltide.operators.joins import join_dimension, unique_column_name
from skilltide.workspace import materialize

MAX_RATE = 3.0


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    weight = F.lit(0.0)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources ordered by name, nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


def document_sampling_key() -> Column:
    """Return a document's sampling key: its id, or a hash of its text if the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    size: Column | None = None,
    share: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` with :func:`repeat_documents` at their :func:`repetition_rates`."""
    return repeat_documents(
        docs, repetition_rates(docs, weight, size, share, max_rate), seed
    )


def repetition_rates(
    docs: DataFrame,
    weight: Column,
    size: Column | None = None,
    share: float = 1.0,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Return ``(source, source_size, target, rate)`` for each ``source`` in ``docs``.

    ``size`` is a document's token count and defaults to its word count. A budget of ``share`` times
    the total size is allocated in proportion to ``weight``, an expression over ``source``,
    ``source_size`` and ``source_rank`` (the zero-based rank by name). Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed to the others by weight.

    A null source is treated like any other. Null or negative sizes and weights count as 0, and a
    source with zero size or weight gets a rate of 0. Duplicate rows are all counted, and empty
    input produces empty output.
    """
    if share < 0 or not 0 < max_rate < math.inf:
        raise ValueError(
            "the share must not be negative, and the highest rate must be positive"
        )
    size = F.greatest(word_count() if size is None else size, F.lit(0))
    sources = _with_source_rank(
        docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    sources = materialize(sources.withColumn("weight", F.greatest(weight, F.lit(0.0))))
    size_cap = max_rate * F.col("source_size")
    target = F.least(
        size_cap, _solve_size_per_weight(sources, size_cap, share) * F.col("weight")
    )
    rate = F.least(F.zeroifnull(F.try_divide(target, "source_size")), F.lit(max_rate))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def repeat_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, identity: Column | None = None
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling hashes ``seed`` and ``identity``, which defaults to :func:`document_sampling_key`. It
    is therefore deterministic across reruns and task retries; rows that share an id get the same
    draw, and rows with a null id are sampled by text. All columns are preserved, regardless of
    column names or text length. Sources missing from ``rates`` are dropped.
    """
    identity = document_sampling_key() if identity is None else identity
    key, rate, copy = (
        unique_column_name(name, docs) for name in ("source_key", "rate", "copy")
    )
    # Use a non-null join key so that a null source also matches its rate.
    source_key = F.coalesce(
        F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
    )
    rates = rates.select(source_key.alias(key), F.col("rate").alias(rate))
    joined = join_dimension(docs.withColumn(key, source_key), rates, key)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) / 2**53
    copies = F.floor(rate) + (draw < F.col(rate) - F.floor(rate)).cast("long")
    repeated = joined.withColumn(
        copy, F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    )
    return repeated.drop(key, rate, copy)


def _with_source_rank(sources: DataFrame) -> DataFrame:
    """Add ``source_rank`` by range partition, so the global window sees only partition counts."""
    by_name = F.asc_nulls_last("source")
    ordered = sources.repartitionByRange(by_name).sortWithinPartitions(by_name)
    index_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(index_cols))
    stats = indexed.groupBy("part").agg(
        F.count("*").alias("names"), F.min("place").alias("first")
    )
    preceding_rows = F.sum("names").over(Window.orderBy("part")) - F.col("names")
    offsets = stats.select("part", (preceding_rows - F.col("first")).alias("shift"))
    rank = (F.col("place") + F.col("shift")).alias("source_rank")
    return indexed.join(F.broadcast(offsets), "part").select(*sources.columns, rank)


def _solve_size_per_weight(sources: DataFrame, size_cap: Column, share: float) -> float:
    """Find the size per unit of weight by water-filling until no more sources reach their cap."""
    size_per_weight, prev_capped = 0.0, -1
    while True:
        is_capped = size_per_weight * F.col("weight") > size_cap
        num_capped, budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(
                share * F.col("source_size") - F.when(is_capped, size_cap).otherwise(0)
            ),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(size_per_weight, budget / uncapped_weight)
        prev_capped = num_capped
