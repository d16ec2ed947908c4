"""Exact Jaccard self-join of word n-gram sets, using T-occurrence search with DivideSkip.

1. Deduplicate identical sets, and prune sets with too many shingles that occur in no other set.
2. Partition the rest into bounded-size shards by minimum hash, which most similar sets share.
   A large group of near-duplicates is split across many shards.
3. Index each shard and query it with its own sets.
4. Route sets as queries to the other shards where the prefix and positional filters allow a match.
   This step makes the join complete regardless of how the sets were partitioned.

When only groups are needed, sets already known to be connected are not compared. The cost of a
group of near-duplicates is then linear in its size rather than quadratic.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skilltide.llm.divide_skip import InvertedIndex
from skilltide.llm.shingles import shingle_sets
from skilltide.llm.tasks import (
    Batches,
    to_list_array,
    iter_chunks,
    map_batches,
    map_groups,
)
from skilltide.llm.words import select_id_and_text, text_or_empty
from skilltide.operators.graphs import symmetrize_edges, connected_components
from skilltide.operators.joins import (
    broadcast_if_small,
    join_dimension,
    semi_join,
    anti_join,
    deduplicate_by_key,
    unique_column_name,
)
from skilltide.workspace import materialize, scratch_tables

WIDTH = 5
THRESHOLD = 0.8
SHARD_SHINGLES = 1 << 18

# Fixed cost of each set, measured in shingles, which bounds the number of sets per shard.
_SET_OVERHEAD = 64
# Sets sharing a minimum hash are salted into buckets of this fraction of a shard, to limit skew.
_PIECE_FRACTION = 1 / 4
_LABEL_CHANGES_SCHEMA = "a long, b long"
_PAIRS_SCHEMA = "a long, b long, overlap long, similarity double"


class SimilarPairs(NamedTuple):
    """Result of the similarity join.

    ``members`` has ``(doc_id, n_shingles, representative_id)``, where the representative is the
    smallest id with the same shingle set. ``pairs`` has ``(a, b, overlap, similarity)`` for each
    pair of matching representatives, with ``a < b``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each one matches.

        Documents with identical sets match each other and every duplicate of their neighbours.
        Counts come from group sizes, without expanding pairs. A document with no words has none.
        """
        sizes = (
            self.members.filter(F.col("n_shingles") > 0)
            .groupBy("representative_id")
            .count()
        )
        sizes = materialize(sizes.toDF("neighbour", "documents"))
        neighbours = join_dimension(
            symmetrize_edges(self.pairs.select("a", "b")), sizes, "neighbour"
        )
        duplicate_counts = sizes.select("neighbour", F.col("documents") - 1)
        match_counts = neighbours.select("node", "documents").union(duplicate_counts)
        totals = match_counts.groupBy(F.col("node").alias("representative_id"))
        totals = materialize(totals.agg(F.sum("documents").alias("n_links")))
        joined = join_dimension(self.members, totals, "representative_id")
        return joined.select(
            *self.members.columns, F.zeroifnull("n_links").alias("n_links")
        )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each component by its smallest id.

    Two documents match if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``threshold``. The comparison uses integer arithmetic, so a pair exactly at the threshold
    matches. Texts are never truncated.

    A text that is null or has no words matches nothing, not even its duplicates. Every row is
    returned: rows with null or duplicate ids are matched on their own text, and a group with only
    null ids gets a null ``component_id``. Other columns are ignored, and empty input produces empty
    output.
    """
    texts = select_id_and_text(docs)
    if (keyed := _with_surrogate_key(texts, "number")) is None:
        return _find_components(texts, width, threshold, shard_shingles)
    groups = _find_components(
        _deduplicate_texts(keyed, "number"), width, threshold, shard_shingles
    )
    groups = materialize(groups.toDF("number", "n_shingles", "group"))
    members = materialize(join_dimension(keyed.drop("text"), groups, "number"))
    min_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return join_dimension(members, min_ids, "group").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the smallest-id row of each of the :func:`near_duplicate_groups`, with all columns.

    Rows are dropped only for their text, never for a null or duplicate id. Null ids sort last. One
    row is kept among matching rows with the same id, and among rows with identical id and text.
    """
    key = unique_column_name("number", docs)
    if (keyed := _with_surrogate_key(docs, key)) is None:
        groups = _find_components(
            select_id_and_text(docs), width, threshold, SHARD_SHINGLES
        )
        duplicates = groups.filter(F.col("doc_id") != F.col("component_id")).select(
            "doc_id"
        )
        return anti_join(docs, materialize(duplicates))
    groups = _find_components(
        _deduplicate_texts(keyed, key), width, threshold, SHARD_SHINGLES
    )
    members = keyed.select(key, "doc_id").distinct()
    members = materialize(members.join(groups.withColumnRenamed("doc_id", key), key))
    representative = F.min_by(key, F.struct(F.isnull("doc_id"), "doc_id", key)).alias(
        key
    )
    duplicates = members.join(
        members.groupBy("component_id").agg(representative), key, "anti"
    )
    retained = anti_join(keyed, materialize(duplicates.select(key)))
    return deduplicate_by_key(retained, key).drop(key)


def similar_pairs(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    shard_shingles: int = SHARD_SHINGLES,
) -> SimilarPairs:
    """Find all pairs of distinct sets that match as defined in :func:`near_duplicate_groups`.

    Pairs are keyed by id, so rows with a null id are excluded, and the smallest text is used when
    several share an id. Note that a group of near-duplicates yields a quadratic number of pairs.
    """
    texts = deduplicate_by_key(
        select_id_and_text(docs).filter(F.isnotnull("doc_id")), "doc_id"
    )
    with scratch_tables(docs.sparkSession) as write_scratch:
        join = _ShardedJoin(texts, width, threshold, shard_shingles, write_scratch)
        probes = _travellers(join.prefixes(join.homes))
        pairs = join.search_abroad(probes, join.homes, spanning=False)
        pairs = pairs.union(join.search_at_home(spanning=False))
        ordered = pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
        return SimilarPairs(join.members, materialize(ordered.distinct()))


def _with_surrogate_key(docs: DataFrame, name: str) -> DataFrame | None:
    """Add a surrogate key per distinct (id, text); return None if ids are unique and non-null."""
    doc_id = F.col("doc_id").cast("long")
    key = unique_column_name("key", docs)
    # Wrap the id in a struct to make the join key null-safe.
    keyed = docs.withColumn(key, F.struct(doc_id.alias("id")))
    counts = keyed.groupBy(key).agg(F.count("*").alias(name))
    invalid_ids = materialize(
        counts.filter((F.col(name) > 1) | F.col(key)["id"].isNull())
    )
    if invalid_ids.isEmpty():
        return None
    valid = anti_join(keyed, invalid_ids.select(key)).withColumn(name, doc_id)
    rekeyed = semi_join(keyed, invalid_ids.select(key)).withColumn(
        name, F.xxhash64(key, text_or_empty())
    )
    return valid.union(rekeyed).drop(key)


def _deduplicate_texts(keyed: DataFrame, name: str) -> DataFrame:
    return deduplicate_by_key(
        keyed.select(F.col(name).alias("doc_id"), text_or_empty()), "doc_id"
    )


def _find_components(
    texts: DataFrame, width: int, threshold: float, shard_shingles: int
) -> DataFrame:
    """Compute :func:`near_duplicate_groups` for texts with unique, non-null ids."""
    with scratch_tables(texts.sparkSession) as write_scratch:
        join = _ShardedJoin(texts, width, threshold, shard_shingles, write_scratch)
        local = materialize(
            _apply_label_changes(join.homes, join.search_at_home(spanning=True))
        )
        prefixes = join.prefixes(local)
        merges = materialize(
            join.search_abroad(_select_label_probes(prefixes), local, spanning=True)
        )
        assignments, prefixes = _apply_label_changes(
            local, merges
        ), _apply_label_changes(prefixes, merges)
        remaining_merges = join.search_abroad(
            _travellers(prefixes), assignments, spanning=True
        )
        components = connected_components(
            merges.union(remaining_merges).select("a", "b")
        )
    labels = join_dimension(
        local, components.withColumnRenamed("node", "label"), "label"
    ).select(
        F.col("doc_id").alias("representative_id"),
        F.coalesce("component", "label").alias("label"),
    )
    min_ids = labels.groupBy("label").agg(F.min("representative_id").alias("least_id"))
    component_ids = materialize(join_dimension(labels, min_ids, "label"))
    component = F.when(
        F.col("n_shingles") > 0, F.coalesce("least_id", "representative_id")
    )
    return join_dimension(join.members, component_ids, "representative_id").select(
        "doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")
    )


class _ShardedJoin:
    """Similarity join over candidate sets partitioned into shards.

    ``homes`` holds the shard assignments as ``(doc_id, n_shingles, shard, label)``. Sets with the
    same label are known to be connected; each label starts as the set's own id.
    """

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: float,
        shard_shingles: int,
        write_scratch: Callable[[DataFrame], DataFrame],
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("the width must be positive, and the threshold in (0, 1]")
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._shard_shingles = shard_shingles
        self._written = write_scratch
        sketches = write_scratch(self._outlines(texts))
        self.members = _assign_representatives(sketches)
        self.homes = self._dealt(self._linkable(sketches))
        self._sets = write_scratch(
            self._whole_sets(semi_join(texts, self.homes.select("doc_id")))
        )

    def search_at_home(self, spanning: bool) -> DataFrame:
        """Find pairs within each shard, or with ``spanning``, old and new labels as ``(a, b)``."""
        seats = self.homes.withColumns({"tile": F.lit(0), "is_visitor": F.lit(False)})
        return self._search(seats, at_home=True, spanning=spanning)

    def search_abroad(
        self, probes: DataFrame, assignments: DataFrame, spanning: bool
    ) -> DataFrame:
        """Run cross-shard ``(doc_id, shard)`` probes, with output as in :meth:`search_at_home`.

        A heavily probed shard is replicated into several tiles, with its probes split among them.
        """
        probe_sets = self._written(assignments.drop("shard").join(probes, "doc_id"))
        num_tiles = F.ceil(F.sum(_weight()) / self._shard_shingles).alias("tiles")
        tile_counts = broadcast_if_small(
            materialize(probe_sets.groupBy("shard").agg(num_tiles))
        )
        probe_side = probe_sets.join(tile_counts, "shard").withColumn(
            "is_visitor", F.lit(True)
        )
        build_side = assignments.join(tile_counts, "shard").withColumn(
            "is_visitor", F.lit(False)
        )
        seats = probe_side.withColumn(
            "tile", F.pmod(F.xxhash64("doc_id"), "tiles")
        ).unionByName(
            build_side.withColumn(
                "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
            )
        )
        return self._search(
            materialize(seats.drop("tiles")), at_home=False, spanning=spanning
        )

    def prefixes(self, assignments: DataFrame) -> DataFrame:
        """Explode ``assignments`` by prefix ``shingle``; every cross-shard match shares one.

        This is the prefix filter, with shingles ordered by ascending frequency. Shingles confined
        to one shard sort first and are omitted, since two shards cannot share them. The overlap of
        two sets is bounded by the number of shingles from their first common one onward, so
        ``reach`` is the largest set size that can still match at that position.
        """
        doc_shards = broadcast_if_small(assignments.select("doc_id", "shard"))
        postings = self._sets.join(doc_shards, "doc_id").select(
            "doc_id", "shard", F.explode("shingles").alias("shingle")
        )
        counts = postings.groupBy("shingle").agg(
            F.count("*").alias("sets"),
            (F.min("shard") < F.max("shard")).alias("is_shared"),
        )
        # Join to a table rather than an aggregation so that skewed shingles can be split.
        shared = self._written(counts.filter("is_shared").drop("is_shared"))
        by_frequency = F.sort_array(F.collect_list(F.struct("sets", "shingle")))[
            "shingle"
        ]
        ranked = postings.join(shared, "shingle").groupBy("doc_id")
        ranked = ranked.agg(by_frequency.alias("shared")).join(assignments, "doc_id")
        length = F.greatest(
            F.size("shared") - self._least_overlap() + 1, F.lit(0)
        ).cast("int")
        prefix = F.posexplode(F.slice("shared", 1, length)).alias("place", "shingle")
        entries = ranked.select(
            *assignments.columns, F.size("shared").alias("ranked"), prefix
        )
        numer, denom = self._threshold.as_integer_ratio()
        max_size = F.expr(
            f"(ranked - place) * {numer + denom}L div {numer} - n_shingles"
        )
        return self._written(
            entries.select("shingle", *assignments.columns, max_size.alias("reach"))
        )

    def _least_overlap(self) -> Column:
        numer, denom = self._threshold.as_integer_ratio()
        return F.expr(f"(n_shingles * {numer} + {denom - 1}) div {denom}")

    def _outlines(self, texts: DataFrame) -> DataFrame:
        """Build a sketch of each set: size, digest, minimum hash and the shingles below a cutoff.

        The sampled fraction of the hash space is twice the largest fraction of unshared shingles
        that a set can have and still match.
        """
        width = self._width
        cutoff = min(math.floor(2 * (1 - self._threshold) * 2**64), 2**64 - 1) - 2**63

        def build_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "text"):
                sets = shingle_sets(chunk["text"], width)
                samples = [
                    shingles[: shingles.searchsorted(cutoff)] for shingles in sets
                ]
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "least": [shingles[0] if len(shingles) else 0 for shingles in sets],
                    "low": to_list_array(samples, np.int64),
                }
                yield pa.record_batch(columns)

        schema = (
            "doc_id long, n_shingles long, digest binary, least long, low array<long>"
        )
        return map_batches(texts, build_sketches, schema)

    def _linkable(self, sketches: DataFrame) -> DataFrame:
        """Return distinct sets, pruning those whose sampled shingles already rule out a match."""
        duplicates = self.members.filter(
            F.col("doc_id") != F.col("representative_id")
        ).select("doc_id")
        sets = sketches.join(broadcast_if_small(duplicates), "doc_id", "anti").filter(
            "n_shingles > 0"
        )
        doc_freqs = sets.select("doc_id", F.explode("low").alias("shingle")).groupBy(
            "shingle"
        )
        doc_freqs = doc_freqs.agg(
            F.count("*").alias("sets"), F.min("doc_id").alias("doc_id")
        )
        unshared = doc_freqs.filter(F.col("sets") == 1).groupBy("doc_id").count()
        joined = sets.select("doc_id", "n_shingles", "least").join(
            unshared, "doc_id", "left"
        )
        can_match = F.col("n_shingles") - F.zeroifnull("count") >= self._least_overlap()
        return self._written(joined.filter(can_match))

    def _dealt(self, sets: DataFrame) -> DataFrame:
        total_weight = sets.agg(F.sum(_weight())).first()[0] or 0
        parallelism = sets.sparkSession.sparkContext.defaultParallelism
        num_shards = max(math.ceil(total_weight / self._shard_shingles), parallelism)
        num_salts = F.ceil(
            F.sum(_weight()) / (self._shard_shingles * _PIECE_FRACTION)
        ).alias("pieces")
        skewed_keys = sets.groupBy("least").agg(num_salts).filter(F.col("pieces") > 1)
        salt = F.pmod(F.xxhash64("doc_id"), "pieces")
        shard = F.pmod(F.xxhash64("least", salt), F.lit(num_shards)).alias("shard")
        columns = ("doc_id", "n_shingles", shard, F.col("doc_id").alias("label"))
        return materialize(join_dimension(sets, skewed_keys, "least").select(*columns))

    def _whole_sets(self, texts: DataFrame) -> DataFrame:
        width = self._width

        def compute_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "text"):
                sets = to_list_array(shingle_sets(chunk["text"], width), np.int64)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": sets})

        return map_batches(texts, compute_shingles, "doc_id long, shingles array<long>")

    def _search(self, seats: DataFrame, at_home: bool, spanning: bool) -> DataFrame:
        tiles = self._sets.join(broadcast_if_small(seats), "doc_id")
        search = partial(
            _compute_label_changes if spanning else _find_shard_pairs,
            self._threshold,
            at_home,
        )
        return map_groups(
            tiles,
            ["shard", "tile"],
            search,
            _LABEL_CHANGES_SCHEMA if spanning else _PAIRS_SCHEMA,
        )


def _weight() -> Column:
    return F.col("n_shingles") + _SET_OVERHEAD


def _assign_representatives(sketches: DataFrame) -> DataFrame:
    sets = sketches.select("doc_id", "n_shingles", "digest")
    groups = sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("sets")
    )
    joined = join_dimension(
        sets, materialize(groups.filter(F.col("sets") > 1)), "digest"
    )
    representative = F.coalesce("first", "doc_id").alias("representative_id")
    return materialize(joined.select("doc_id", "n_shingles", representative))


def _apply_label_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    new_labels = changes.groupBy(F.col("a").alias("label")).agg(
        F.min("b").alias("new_label")
    )
    joined = join_dimension(rows, materialize(new_labels), "label")
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def _count_sets_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Return the set count and smallest ``doc_id`` per prefix shingle, shard and label."""
    return prefixes.groupBy("shingle", "shard", "label").agg(
        F.count("*").alias("sets"), F.min("doc_id").alias("doc_id")
    )


def _select_label_probes(prefixes: DataFrame) -> DataFrame:
    """Select one probe per label, targeting the most frequent label that shares a prefix shingle.

    This cheaply merges most of a group that was split across many shards.
    """
    counts = _count_sets_by_prefix(prefixes)
    targets = counts.groupBy("shingle").agg(
        F.max(F.struct("sets", "label", "shard")).alias("host")
    )
    probes = join_dimension(counts, materialize(targets), "shingle").groupBy(
        "label", "shard"
    )
    probes = probes.agg(F.max(F.struct("host", "doc_id")).alias("trip"))
    probes = probes.filter(F.col("trip.host.shard") != F.col("shard"))
    return probes.select("trip.doc_id", "trip.host.shard")


def _travellers(prefixes: DataFrame) -> DataFrame:
    """Return the ``(doc_id, shard)`` probes needed to find all remaining cross-shard matches.

    If two sets with different labels share a prefix shingle, at least one lacks that shingle's
    most frequent label, so sets with that label need not probe. The smaller set must also have a
    ``reach`` of at least its own size, which excludes sets that share only boilerplate.
    """
    labels = prefixes.groupBy("shingle", "label").count().groupBy("shingle")
    top_labels = labels.agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest")
    )
    joined = join_dimension(prefixes, materialize(top_labels), "shingle")
    is_minority = F.expr("label != commonest")
    can_be_smaller = F.expr("reach >= n_shingles")
    targets = joined.filter(can_be_smaller | ~is_minority).withColumn(
        "is_smaller", can_be_smaller
    )
    shard_bounds = targets.groupBy("shingle", "is_smaller", "shard").agg(
        F.min("n_shingles").alias("least_size"), F.max("reach").alias("most_reach")
    )
    target_is_smaller = F.explode(
        F.array_distinct(F.array(F.lit(True), ~can_be_smaller))
    )
    probe_side = joined.filter(is_minority).withColumnRenamed("shard", "home")
    candidates = probe_side.withColumn("is_smaller", target_is_smaller).join(
        broadcast_if_small(materialize(shard_bounds)), ["shingle", "is_smaller"]
    )
    probes = candidates.filter(
        "shard != home AND least_size <= reach AND n_shingles <= most_reach"
    )
    return probes.select("doc_id", "shard").distinct()


class _ShardIndex:
    """Holds a shard's indexed sets in ascending size order, followed by cross-shard probes."""

    def __init__(self, seats: pa.Table, threshold: Fraction):
        sort_keys = ("is_visitor", "n_shingles", "doc_id")
        seats = seats.sort_by([(name, "ascending") for name in sort_keys])
        self.labels = seats["label"].to_numpy().copy()
        self.sizes = seats["n_shingles"].to_numpy()
        self._sets = np.split(
            pc.list_flatten(seats["shingles"]).to_numpy(), self.sizes.cumsum()
        )
        self._hosts = len(seats) - pc.sum(seats["is_visitor"]).as_py()
        self._index = InvertedIndex(self._sets[: self._hosts], threshold)

    def matches(self, at_home: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(query, match_ids, overlaps)``, skipping sets with the query's current label."""
        for query in (
            range(self._hosts) if at_home else range(self._hosts, len(self.labels))
        ):
            is_eligible = self.labels[: self._hosts] != self.labels[query]
            start = query + 1 if at_home else 0
            match_ids, overlaps = self._index.search(
                self._sets[query], start, is_eligible
            )
            if len(match_ids):
                yield query, match_ids, overlaps


def _compute_label_changes(
    threshold: Fraction, at_home: bool, seats: pa.Table
) -> pa.Table:
    index = _ShardIndex(seats, threshold)
    labels = index.labels
    initial = index.labels.copy()
    for query, match_ids, _ in index.matches(at_home):
        matched, counts = np.unique(labels[match_ids], return_counts=True)
        labels[np.isin(labels, np.append(matched, labels[query]))] = matched[
            counts.argmax()
        ]
    old, new = np.unique(
        [initial[initial != labels], labels[initial != labels]], axis=1
    )
    return pa.table({"a": old, "b": new})


def _find_shard_pairs(threshold: Fraction, at_home: bool, seats: pa.Table) -> pa.Table:
    index = _ShardIndex(seats, threshold)
    matches = [np.broadcast_arrays(*match) for match in index.matches(at_home)]
    queries, match_ids, overlaps = np.concatenate(
        [np.empty((3, 0), np.int64), *matches], axis=1
    )
    union_sizes = index.sizes[queries] + index.sizes[match_ids] - overlaps
    columns = [
        index.labels[queries],
        index.labels[match_ids],
        overlaps,
        overlaps / union_sizes,
    ]
    return pa.table(columns, ["a", "b", "overlap", "similarity"])
