"""Exact top-k search by inner product, with a ball tree for each shard of the vectors.

Each vector is assigned to one shard, whose tree is built once. Queries are then streamed against
that tree in blocks, so neither input has to fit in memory. Shards are searched in rounds of growing
size. After each round, a query's current ``k``-th score becomes its lower bound for the remaining
shards, which use it for pruning and return only results that score at least as high.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skilltide.llm.ball_tree import NO_ID, BallNode, TopKResults, search
from skilltide.llm.tasks import Batches, map_batches, run_starts
from skilltide.workspace import materialize

# Every query is replicated to every shard, so shards should be as large as memory allows.
SHARD_BYTES = 32 * 1024 * 1024
BLOCK_BYTES = 4 * 1024 * 1024

# The search holds about this many values per row, even for low-dimensional vectors.
_MIN_VALUES_PER_ROW = 64
_WAVE_GROWTH = 16


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the
    smaller id, and a query returns all vectors if there are fewer than ``k``. If both inputs have
    integer components, scores are exact longs within the long range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter or
    empty vectors are zero-padded. Duplicate ids are deduplicated by keeping the greatest vector.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    dtypes = (df.schema["embedding"].dataType.elementType for df in (queries, vectors))
    sql_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )
    queries, vectors = _prepare_vectors(queries, sql_type), _prepare_vectors(
        vectors, sql_type
    )
    width = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 0
    row_bytes = 8 * max(width, _MIN_VALUES_PER_ROW)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vectors.count() * row_bytes / shard_bytes), cores)
    vectors = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    block = math.ceil(block_bytes / row_bytes)
    search_shards = partial(
        _search_shards, k=k, width=width, block=block, is_self=exclude_own_id
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    top_k, shards = None, range(1)
    while shards:
        bounded = queries.withColumn(
            "floor", F.lit(-NO_ID if sql_type == "long" else -math.inf)
        )
        if top_k is not None:
            kth_scores = top_k.filter(F.col("rank") == k).select("query_id", "score")
            bounded = bounded.join(kth_scores.toDF("vec_id", "score"), "vec_id", "left")
            bounded = bounded.withColumn("floor", F.greatest("floor", "score")).drop(
                "score"
            )
        shard_vectors = vectors.filter(F.col("shard").between(shards[0], shards[-1]))
        shard_queries = bounded.withColumn(
            "shard", F.explode(F.sequence(F.lit(shards[0]), F.lit(shards[-1])))
        )
        combined = shard_vectors.unionByName(shard_queries, allowMissingColumns=True)
        combined = combined.repartitionById(
            len(shards), (F.col("shard") - shards[0]).cast("int")
        )
        schema = f"query_id long, vec_id long, score {sql_type}"
        hits = map_batches(
            combined.sortWithinPartitions("shard", "floor"), search_shards, schema
        )
        if top_k is not None:
            hits = hits.unionByName(top_k.drop("rank"))
        top_k = materialize(hits.withColumn("rank", rank).filter(F.col("rank") <= k))
        shards = range(shards.stop, min(shards.stop * _WAVE_GROWTH, num_shards))
    return top_k.select("query_id", "rank", "vec_id", "score")


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def _prepare_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    df = df.filter(F.isnotnull("vec_id") & is_valid_vector(F.col("embedding")))
    vector = F.max(F.col("embedding").cast(f"array<{sql_type}>")).alias("embedding")
    return materialize(
        df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(vector)
    )


def _search_shards(
    batches: Batches, k: int, width: int, block: int, is_self: bool
) -> Iterator[pa.RecordBatch]:
    """Search each shard. Its vectors (null ``floor``) must be sorted before its queries."""
    tree, tree_shard = None, None
    for (shard, is_query), chunks in groupby(
        _split_batches(batches, block), _get_slice_key
    ):
        if not is_query:
            tree = BallNode(*_as_arrays(pa.concat_batches(list(chunks)), width))
            tree_shard = shard
            continue
        for chunk in chunks if shard == tree_shard else ():
            (ids, matrix), top_k = _as_arrays(chunk, width), TopKResults(
                chunk["floor"].to_numpy(), k
            )
            search(tree, matrix, top_k, ids if is_self else None)
            filled = np.nonzero(top_k.is_taken)
            columns = [ids[filled[0]], top_k.ids[filled], top_k.scores[filled]]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _split_batches(batches: Batches, max_rows: int) -> Iterator[pa.RecordBatch]:
    """Yield slices that each contain only vectors or only queries from a single shard."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + np.asarray(
            batch["floor"].is_valid()
        )
        starts = np.union1d(run_starts(group_keys), np.arange(0, len(batch), max_rows))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def _get_slice_key(piece: pa.RecordBatch) -> tuple[int, bool]:
    return piece["shard"][0].as_py(), piece["floor"][0].is_valid


def _as_arrays(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    components = batch["embedding"].flatten().to_numpy()
    matrix = np.zeros((len(batch), width), components.dtype)
    matrix[np.arange(width) < lengths[:, None]] = components
    return batch["vec_id"].to_numpy(), matrix
