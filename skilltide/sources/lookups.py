"""Key lookups whose cost scales with the number of keys rather than the table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.joins import broadcast_limit, semi_join
from skilltide.session import MAX_IN_LIST_KEYS
from skilltide.sources.schemas import Grain, Table

_MAX_IN_LIST_BYTES = 1024 * 1024
_VALUE_OVERHEAD = 24


class LookupKeys:
    """Distinct lookup keys, with their count, size and bounds computed in a single aggregation.

    The key columns must have the same names and types as in the stored table.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys = keys.dropna()
        size_bytes = F.zeroifnull(F.sum(F.octet_length(F.concat_ws("", *keys.columns))))
        bounds = (F.array(F.min(name), F.max(name)) for name in keys.columns)
        [(self.count, size_bytes, *self._extremes)] = keys.agg(
            F.count("*"), size_bytes, *bounds
        ).collect()
        size_bytes += _VALUE_OVERHEAD * len(keys.columns) * self.count
        self._is_small = size_bytes <= broadcast_limit(
            keys.sparkSession, per_batch=True
        )
        self._listed = None
        if self.count <= MAX_IN_LIST_KEYS and size_bytes <= _MAX_IN_LIST_BYTES:
            self._listed = keys.collect() if self.count else []

    def near(self, df: DataFrame) -> DataFrame:
        """Filter to candidate rows using predicates that can be pushed down to Parquet.

        Small key sets use an IN list, which is checked against statistics and Bloom filters.
        Larger sets use a min/max range.
        """
        for name, bounds in zip(self._keys.columns, self._extremes):
            if self._listed is None:
                df = df.filter(F.col(name).between(*bounds))
            else:
                df = df.filter(
                    F.col(name).isin(sorted({key[name] for key in self._listed}))
                )
        return df

    def among(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key, shuffling very few unmatched rows.

        Large key sets stay on the executors; only their Bloom filter passes through the driver.
        """
        if self._listed is not None and len(self._keys.columns) == 1:
            return self.near(df)
        return semi_join(self.near(df), self._keys, self._is_small, self.count)


def find(df: DataFrame, table: Table, keys: DataFrame) -> DataFrame:
    """Return the rows matching the distinct ``keys``, pruning partitions that cannot match."""
    for grain in Grain:
        if grain.value in df.columns and table.placed_by in keys.columns:
            partition_values = (
                keys.select(table.partition_value(grain)).distinct().collect()
            )
            df = df.filter(
                F.col(grain.value).isin([value for (value,) in partition_values])
            )
    return LookupKeys(keys).among(df)
