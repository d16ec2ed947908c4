"""Joins that handle data skew, where a single key accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from skilltide.workspace import materialize

BROADCAST_SETTING = "spark.skilltide.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Keys above this share of the rows are hot. Adaptive query execution handles milder skew.
HOT_KEY_SHARE = 1 / 256
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20

# This many keys per word gives a Bloom filter false positive rate of about 1%.
_KEYS_PER_WORD = 4
# A few concurrent streams create dozens of broadcasts per batch, so they share the limit.
_BATCH_BROADCAST_DIVISOR = 64
_MIN_SALT_BUCKETS = 1024
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def broadcast_limit(spark: SparkSession, per_batch: bool = False) -> int:
    """Return the maximum size of a broadcast table, in bytes.

    Broadcasts go through the driver, so those rebuilt ``per_batch`` get a fraction of the limit.
    """
    limit = int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return limit // _BATCH_BROADCAST_DIVISOR if per_batch else limit


def fits_broadcast(df: DataFrame, per_batch: bool = False) -> bool:
    """Estimate the size of ``df`` with one aggregation and check it against the broadcast limit."""
    row_bytes = F.lit(8 * (len(df.columns) + 2))
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return total_bytes <= broadcast_limit(df.sparkSession, per_batch)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *on: str, is_small: bool | None = None
) -> DataFrame:
    """Left-join ``facts`` to a ``dimension`` that has one row per join key.

    The dimension is broadcast if it fits the limit. Otherwise both sides are shuffled, and hot
    keys, which may include null, are salted to spread their fact rows across all tasks.
    Pass an existing :func:`fits_broadcast` result as ``is_small`` to skip the size check.
    """
    join_keys = list(on)
    if is_small is None:
        is_small = fits_broadcast(dimension)
    if is_small:
        return facts.join(F.broadcast(dimension), join_keys, "left")
    num_buckets = max(
        int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_SALT_BUCKETS,
    )
    buckets_per_key = F.when(_is_hot_key(facts, join_keys), num_buckets).otherwise(1)
    salt_column = unique_column_name("salt", facts, dimension)
    # Hashing keeps salts stable on retry; the partition ID separates identical rows of different tasks.
    row_hash = F.xxhash64(
        F.spark_partition_id(), *_columns_of_type(facts, _FIXED_WIDTH_TYPES)
    )
    salted = facts.withColumn(salt_column, F.pmod(row_hash, buckets_per_key))
    replicated = dimension.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), buckets_per_key - 1))
    )
    return salted.join(
        replicated.hint("merge"), [*join_keys, salt_column], "left"
    ).drop(salt_column)


def semi_join(
    df: DataFrame,
    keys: DataFrame,
    is_small: bool | None = None,
    key_count: int | None = None,
) -> DataFrame:
    """Return the rows of a wide ``df`` that match ``keys``, avoiding a shuffle of the other rows.

    If the keys are too large to broadcast, a Bloom filter is applied first and only the rows that
    pass it are shuffled. The filter becomes ineffective beyond tens of millions of keys. Pass
    ``key_count`` to size it for that many keys. For ``is_small``, see :func:`join_dimension`.
    """
    if fits_broadcast(keys) if is_small is None else is_small:
        return _filter_by_keys(df, F.broadcast(keys), "semi")
    return _filter_by_keys(
        _split_by_bloom_filter(df, keys, key_count)[0], keys.hint("merge"), "semi"
    )


def anti_join(
    df: DataFrame, keys: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Return the rows that :func:`semi_join` excludes, avoiding a shuffle for most of them."""
    if fits_broadcast(keys) if is_small is None else is_small:
        return _filter_by_keys(df, F.broadcast(keys), "anti")
    candidates, unmatched = _split_by_bloom_filter(df, keys)
    return unmatched.unionByName(_filter_by_keys(candidates, keys, "anti"))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on non-null ``key``, keeping the minimum row by fixed-width and string columns.

    Duplicates are found from the key alone, so wide rows with a unique key are not sorted or shuffled.
    """
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(f"{key}_rows"))
    )
    duplicate_keys = materialize(counts.filter(F.col(f"{key}_rows") > 1).select(key))
    if duplicate_keys.isEmpty():
        return df
    min_row = F.min_by(
        F.struct("*"),
        F.struct(*_columns_of_type(df, (*_FIXED_WIDTH_TYPES, StringType))),
    )
    is_small = fits_broadcast(duplicate_keys)
    deduplicated = (
        semi_join(df, duplicate_keys, is_small).groupBy(key).agg(min_row.alias("least"))
    )
    return anti_join(df, duplicate_keys, is_small).unionByName(
        deduplicated.select("least.*")
    )


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Return ``df.distinct()``, optimised for wide rows whose ``key`` is mostly unique.

    Duplicate keys are found from the key column alone, and only rows that pass a Bloom filter of
    them are shuffled and compared. Null is a regular key. Distinct rows that share a key are all kept.
    """
    counts = df.groupBy(key).agg(F.count("*").alias(f"{key}_rows"))
    duplicate_keys = materialize(counts.filter(F.col(f"{key}_rows") > 1).select(key))
    if not (key_count := duplicate_keys.count()):
        return df
    candidates, unique_rows = _split_by_bloom_filter(df, duplicate_keys, key_count)
    return unique_rows.unionByName(candidates.distinct())


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, based on ``name``, that is unused in all of ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _columns_of_type(df: DataFrame, types: tuple[type, ...]) -> list[Column]:
    names = [field.name for field in df.schema if isinstance(field.dataType, types)]
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in names]


def _is_hot_key(facts: DataFrame, join_keys: list[str]) -> Column:
    """Return a predicate matching all hot keys. One scan finds up to ``1 / HOT_KEY_SHARE`` candidates."""
    key_hash = F.xxhash64(*join_keys)
    frequent_hashes = (
        facts.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    return key_hash.isin(frequent_hashes)


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a semi or anti join that preserves column order, unlike a join on column names."""
    aliases = {name: unique_column_name(f"{name}_key", df) for name in keys.columns}
    join_conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    return df.join(keys.withColumnsRenamed(aliases), join_conditions, how)


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with a Bloom filter of ``keys``."""
    num_words = (
        FILTER_WORDS
        if key_count is None
        else min(key_count // _KEYS_PER_WORD + 1, FILTER_WORDS)
    )
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    word_index = F.pmod(key_hash, num_words)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    index_column = unique_column_name("word_number", df)
    word_column = unique_column_name("word", df)
    bloom_filter = keys.groupBy(word_index.alias(index_column)).agg(
        F.bit_or(mask).alias(word_column)
    )
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col(index_column), "left"
    )
    might_match = F.col(word_column).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(index_column, word_column), probed.filter(
        ~might_match
    ).drop(index_column, word_column)
