"""Toxicity scoring with k-nearest neighbours and exact TF-IDF cosine similarity.

Terms are lower-cased runs of letters and digits. Every term contributes to a text's vector, with
document frequencies computed over the whole corpus. Only a few percent of terms signal toxicity,
and the rest would select neighbours by language and topic alone, so terms associated with toxicity
in the labelled examples are upweighted. The nearest examples cast similarity-weighted votes, and a
logistic model fitted to the examples' leave-one-out votes converts the result to a probability.
Cosine similarity barely distinguishes one occurrence of a discriminative term from many, so the
vote scaled by the density of these terms is used as a second feature.

Only terms from the examples are indexed. Out-of-vocabulary (OOV) terms affect a vector's norm but
not the ranking of its neighbours. Their contribution to the norm is computed with joins that
shuffle only the rarer terms.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from skilltide.llm.block_max import BlockMaxIndex, SparseVectors
from skilltide.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
    run_starts,
)
from skilltide.llm.words import select_id_and_text, split_words, text_or_empty
from skilltide.operators.joins import join_dimension, anti_join, unique_column_name
from skilltide.workspace import materialize, scratch_tables

NEIGHBOURS = 30
MAX_EXAMPLES = 50_000
MAX_INDEXED_BYTES = 8 * 1024 * 1024
EMPHASIS = 6.0
THRESHOLD = 0.3

# A term is discriminative if it is at least _MIN_LIFT times as frequent in toxic examples as in
# clean ones, and its G statistic exceeds _SIGNIFICANCE * log(number of examples).
_MIN_LIFT = 10
_SIGNIFICANCE = 2
# Weight of a constant prior vote for "clean", which limits the influence of distant neighbours.
_PRIOR_WEIGHT = 1
_SCORE_BATCH_SIZE = 1 << 20
_NEWTON_STEPS = 50
# Maximum number of OOV terms whose frequencies are broadcast, regardless of corpus size.
_COMMON_TERMS = 1 << 18

_EVIDENCE_FIELDS = ("doc_id", "similarity", "toxic")
_NEIGHBOURS_SCHEMA = (
    "doc_id long, digest long, squares double, density double, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic: boolean>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Return ``(doc_id, score, terms, neighbours)`` for every row of ``docs``.

    ``labels`` holds ``(doc_id, toxic)`` for a subset of the documents. Up to ``max_examples`` are
    sampled by hash. From that sample, a class-balanced set of whole texts totalling at most
    ``max_indexed_bytes`` is indexed as candidate neighbours. The ``terms`` and ``neighbours``
    columns explain the score: they list the discriminative terms and the examples that voted. The
    full text is the only field of a row that affects its score.

    A null or empty text has no neighbours and scores the same as any text with no toxic votes.
    Ties between neighbours go to the smaller id. Labels with a null value or id are ignored, and
    an id or text with conflicting labels is treated as toxic. With no examples, every score is 0.
    Null ids and duplicate rows are scored normally, extra columns are ignored, and empty input
    returns an empty result.
    """
    return _compute_scores(
        docs, labels, neighbours, max_examples, max_indexed_bytes
    ).drop("digest")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    scores = _compute_scores(docs, labels, neighbours, max_examples, max_indexed_bytes)
    key = unique_column_name("row_key", docs)
    # A struct join key makes the comparison null-safe, so null ids still match.
    toxic_keys = scores.where(F.col("score") >= threshold).select(
        F.struct("doc_id", "digest")
    )
    keyed = docs.withColumn(
        key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), _digest())
    )
    return anti_join(keyed, materialize(toxic_keys.toDF(key).distinct())).drop(key)


def _compute_scores(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    texts = select_id_and_text(docs).select("*", _digest())
    examples = _sample_examples(texts, labels, max_examples)
    labelled = texts.join(F.broadcast(examples), ["doc_id", "digest"])
    entries = _build_index_entries(texts, examples, max_bytes)
    with scratch_tables(docs.sparkSession) as checkpoint:
        index_bc, oov_squares = _build_weighted_index(
            texts, entries, labelled, examples.count(), checkpoint
        )
    held_out = _find_nearest_neighbours(
        labelled, index_bc, oov_squares, neighbours, leave_out=True
    )
    votes = held_out.select("digest", "density", _toxic_vote_fraction().alias("share"))
    votes = votes.dropDuplicates(["digest"]).join(examples, "digest")
    score = _calibrate_score(votes.select("toxic", "share", "density").toArrow())
    scored = _find_nearest_neighbours(
        texts, index_bc, oov_squares, neighbours
    ).withColumn("score", score)
    return scored.select("doc_id", "digest", "score", "terms", "neighbours")


class _TermCounts:
    """Distinct terms and sparse document-term counts for a batch of texts."""

    def __init__(self, texts: pa.StringArray):
        words = split_words(texts)
        parts = pc.split_pattern_regex(pc.utf8_lower(words.spellings), r"[^\pL\pM\pN]+")
        is_term = np.asarray(pc.not_equal(parts.values, ""))
        encoded = parts.values.filter(is_term).dictionary_encode()
        offsets = lengths_to_offsets(is_term)[parts.offsets.to_numpy()]
        occurrences = words.replaced_by(
            pa.ListArray.from_arrays(offsets, encoded.indices)
        )
        rows = pc.list_parent_indices(occurrences).to_numpy()
        pairs = np.sort(rows << 32 | occurrences.flatten().to_numpy())
        starts = run_starts(pairs)
        self.spellings = encoded.dictionary
        self.counts = np.diff(starts, append=len(pairs))
        self.rows = pairs[starts] >> 32
        self.terms = pairs[starts] & 0xFFFFFFFF

    def numbers_in(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return the index of each entry's term in ``vocabulary``, or -1 if it is absent."""
        return (
            pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()[self.terms]
        )


class _ExampleIndex:
    """Nearest-neighbour index of the examples. ``term_weights`` is aligned with ``vocabulary``."""

    def __init__(
        self, entries: pa.Table, vocabulary: pa.Table, term_weights: np.ndarray
    ):
        self._vocabulary = vocabulary["term"].combine_chunks()
        self._factors = term_weights
        self._is_telling = np.asarray(vocabulary["is_telling"])
        self._ids, first_indices, rows, _ = np.unique_all(entries["doc_id"])
        self._is_toxic = np.asarray(entries["toxic"])[first_indices]
        terms = np.asarray(pc.index_in(entries["term"], self._vocabulary))
        vectors, _ = self._unit_vectors(
            len(self._ids), rows, terms, np.asarray(entries["count"])
        )
        self._index = BlockMaxIndex(vectors, len(vocabulary))
        self.texts_at_once = max(_SCORE_BATCH_SIZE // max(len(self._ids), 1), 1)

    def nearest(self, texts: pa.RecordBatch, k: int, leave_out: bool) -> pa.RecordBatch:
        """Return each text's nearest neighbours and squared norm, ignoring OOV terms."""
        tf = _TermCounts(texts["text"])
        terms = tf.numbers_in(self._vocabulary)
        in_vocabulary = (values[terms >= 0] for values in (tf.rows, terms, tf.counts))
        vectors, squared_norms = self._unit_vectors(len(texts), *in_vocabulary)
        excluded = pc.index_in(
            texts["doc_id"], pa.array(self._ids[: None if leave_out else 0])
        )
        rows, matches, cosines = self._index.nearest(
            vectors, k, excluded.fill_null(-1).to_numpy()
        )
        evidence = [self._ids[matches], cosines, self._is_toxic[matches]]
        is_toxic_term = self._is_telling[vectors.terms]
        toxic_counts = np.bincount(
            vectors.rows, tf.counts[terms >= 0] * is_toxic_term, len(texts)
        )

        def group_by_row(row_ids: np.ndarray, values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                row_ids.searchsorted(np.arange(len(texts) + 1)), values
            )

        columns = {
            "squares": squared_norms,
            "density": toxic_counts
            / np.maximum(np.bincount(tf.rows, tf.counts, len(texts)), 1),
            "terms": group_by_row(
                vectors.rows[is_toxic_term],
                self._vocabulary.take(vectors.terms[is_toxic_term]),
            ),
            "neighbours": group_by_row(
                rows, pa.StructArray.from_arrays(evidence, _EVIDENCE_FIELDS)
            ),
        }
        return pa.record_batch(
            {"doc_id": texts["doc_id"], "digest": texts["digest"], **columns}
        )

    def _unit_vectors(
        self, count: int, rows: np.ndarray, terms: np.ndarray, term_counts: np.ndarray
    ) -> tuple[SparseVectors, np.ndarray]:
        weights = (1 + np.log(term_counts)) * self._factors[terms]
        squared_norms = np.bincount(rows, weights**2, count).astype(float)
        return (
            SparseVectors(count, rows, terms, weights / np.sqrt(squared_norms)[rows]),
            squared_norms,
        )


def _find_nearest_neighbours(
    texts: DataFrame,
    index_bc: Broadcast,
    oov_squares: DataFrame,
    k: int,
    leave_out: bool = False,
) -> DataFrame:
    """Find each row's ``terms`` and ``neighbours``, rescaling similarities for OOV terms."""

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        batch_size = index_bc.value.texts_at_once
        for chunk in iter_chunks(batches, "text"):
            for start in range(0, len(chunk), batch_size):
                yield index_bc.value.nearest(
                    chunk.slice(start, batch_size), k, leave_out
                )

    def rescale(neighbour: Column) -> Column:
        known_fraction = F.col("squares") / (F.col("squares") + F.zeroifnull("rest"))
        return neighbour.withField(
            "similarity", neighbour["similarity"] * F.sqrt(known_fraction)
        )

    matches = map_batches(
        texts.select("doc_id", "digest", "text"), search_partition, _NEIGHBOURS_SCHEMA
    )
    evidence = {
        "terms": F.sort_array("terms"),
        "neighbours": F.transform("neighbours", rescale),
    }
    return join_dimension(matches, oov_squares, "digest").withColumns(evidence)


def _digest() -> Column:
    return F.xxhash64(text_or_empty()).alias("digest")


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample of ``(digest, doc_id, repeats, bytes, toxic)``, deduplicated by text.

    ``repeats`` is the number of rows with that id and text.
    """
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "semi")
    sample = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    rows = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "bytes", F.octet_length("text")
    )
    rows = rows.groupBy("digest", "bytes", "doc_id", "toxic").count()
    deduplicated = rows.groupBy("digest", "bytes").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("count", "doc_id").alias("repeats"),
        F.max("toxic").alias("toxic"),
    )
    return materialize(deduplicated)


def _build_index_entries(
    texts: DataFrame, examples: DataFrame, max_bytes: int
) -> DataFrame:
    """Return ``(doc_id, toxic, term, count)`` for examples within a class-balanced byte budget."""

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            tf = _TermCounts(chunk["text"])
            doc_labels = chunk.select(["doc_id", "toxic"]).take(tf.rows)
            columns = [*doc_labels.columns, tf.spellings.take(tf.terms), tf.counts]
            yield pa.record_batch(columns, ["doc_id", "toxic", "term", "count"])

    class_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("digest"))
    candidates = examples.where(F.col("bytes") <= max_bytes / 2).withColumn(
        "in_class", class_bytes
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("in_class", "digest"))
    within_budget = candidates.withColumn("fits", cumulative_bytes <= max_bytes).where(
        "fits"
    )
    selected = texts.join(F.broadcast(within_budget), ["doc_id", "digest"])
    schema = "doc_id long, toxic boolean, term string, count long"
    return map_batches(
        selected.select("doc_id", "toxic", "text").distinct(), count_terms, schema
    )


def _find_discriminative_terms(
    labelled: DataFrame, num_examples: int, vocabulary: Broadcast
) -> np.ndarray:
    """Return a mask of the ``vocabulary`` terms significantly overrepresented in toxic examples.

    Applies Dunning's log-likelihood test to occurrence counts. Document counts would favour terms
    that happen to appear in long texts and miss terms concentrated in a few texts. Duplicate rows
    share the weight of one example, which avoids shuffling text to deduplicate them. OOV terms
    only affect the totals, so they are counted as a single term.
    """

    def count_by_class(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            tf = _TermCounts(chunk["text"])
            term_ids, inverse = np.unique_inverse(tf.numbers_in(vocabulary.value))
            is_toxic = np.asarray(chunk["toxic"])[tf.rows]
            weights = tf.counts / chunk["repeats"].to_numpy()[tf.rows]
            toxic, clean = (
                np.bincount(inverse, weights * class_mask).astype(float)
                for class_mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch([term_ids, toxic, clean], ["term", "toxic", "clean"])

    labelled = labelled.select("text", "toxic", "repeats")
    terms = map_batches(
        labelled, count_by_class, "term int, toxic double, clean double"
    )
    terms = terms.rollup("term").agg(
        *(F.round(F.sum(c)).alias(c) for c in ("toxic", "clean"))
    )
    terms = materialize(terms.where(F.col("toxic") > 0))
    totals = terms.where(F.isnull("term")).drop("term").collect()
    toxic_total, clean_total = totals[0] if totals else (0.0, 0.0)

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / sum(counts))).otherwise(0) for n in counts
        )

    term_counts = (F.col("toxic"), F.col("clean"))
    overall = (F.lit(toxic_total), F.lit(clean_total))
    other_counts = [total - count for total, count in zip(overall, term_counts)]
    g = 2 * (
        log_likelihood(*term_counts)
        + log_likelihood(*other_counts)
        - log_likelihood(*overall)
    )
    has_lift = F.col("toxic") * clean_total >= _MIN_LIFT * toxic_total * F.col("clean")
    is_significant = g > _SIGNIFICANCE * math.log(max(num_examples, 2))
    discriminative = terms.where(has_lift & is_significant).select("term").toArrow()
    return np.isin(np.arange(len(vocabulary.value)), discriminative["term"])


def _build_weighted_index(
    texts: DataFrame,
    entries: DataFrame,
    labelled: DataFrame,
    num_examples: int,
    checkpoint: Callable,
) -> tuple[Broadcast, DataFrame]:
    """Return the broadcast :class:`_ExampleIndex` and a ``(digest, rest)`` DataFrame.

    ``rest`` is the sum of the squared TF-IDF weights of a text's OOV terms.
    """
    sc = texts.sparkSession.sparkContext
    entries = checkpoint(entries)
    vocabulary = entries.select("term").distinct().toArrow().sort_by("term")
    vocabulary_bc = sc.broadcast(vocabulary["term"].combine_chunks())
    is_discriminative = _find_discriminative_terms(
        labelled, num_examples, vocabulary_bc
    )
    vocabulary = vocabulary.append_column("is_telling", pa.array(is_discriminative))
    occurrences = checkpoint(_count_term_occurrences(texts, vocabulary_bc))
    doc_freqs = checkpoint(
        occurrences.groupBy("is_known", "term").agg(F.sum("rows").alias("rows"))
    )
    idf = 1 + F.log((1 + texts.count()) / (1 + F.col("rows")))

    known = (
        doc_freqs.where("is_known")
        .select("term", idf.alias("idf"))
        .toArrow()
        .sort_by("term")
    )
    term_weights = np.asarray(known["idf"]) * np.where(is_discriminative, EMPHASIS, 1)
    index_bc = sc.broadcast(_ExampleIndex(entries.toArrow(), vocabulary, term_weights))

    oov_dfs = (
        df.where("not is_known").drop("is_known") for df in (occurrences, doc_freqs)
    )
    sum_squares = F.sum(((1 + F.log("count")) * idf) ** 2)
    texts = _with_document_frequencies(*oov_dfs).groupBy("digest")
    return index_bc, materialize(
        texts.agg((sum_squares / F.count_if("is_first")).alias("rest"))
    )


def _with_document_frequencies(sightings: DataFrame, doc_freqs: DataFrame) -> DataFrame:
    """Add each term's corpus-wide document frequency to its occurrences as ``rows``.

    Common terms account for most occurrences and use a broadcast join, so only the rarer terms
    are shuffled. Terms found in a single document need no lookup entry and default to 1.
    """
    cumulative_terms = F.sum("count").over(Window.orderBy(F.desc("rows")))
    histogram = (
        doc_freqs.groupBy("rows").count().withColumn("as_common", cumulative_terms)
    )
    rare_cutoff = (
        histogram.where(F.col("as_common") > _COMMON_TERMS)
        .agg(F.max("rows"))
        .first()[0]
    )
    is_common = F.col("rows") > (rare_cutoff or 0)

    joined = sightings.drop("rows").join(
        F.broadcast(doc_freqs.where(is_common)), "term", "left"
    )
    rare = doc_freqs.where(~is_common & (F.col("rows") > 1))
    rare_joined = join_dimension(
        joined.where(F.isnull("rows")).drop("rows"), rare, "term", is_small=False
    )
    return joined.where(F.isnotnull("rows")).unionByName(
        rare_joined.fillna({"rows": 1})
    )


def _count_term_occurrences(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Count documents (``rows``) per vocabulary term, and occurrences per text and hashed OOV term.

    ``is_first`` marks each row's first OOV entry, so that duplicates of a text can be counted.
    """
    schema = pa.schema(
        dict.fromkeys(("is_known", "is_first"), pa.bool_())
        | dict.fromkeys(("term", "rows", "digest", "count"), pa.int64())
    )

    def build_batch(**columns: np.ndarray) -> pa.RecordBatch:
        zeros = np.zeros(len(columns["term"]), np.int64)
        return pa.record_batch(dict.fromkeys(schema.names, zeros) | columns).cast(
            schema
        )

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary.value), np.int64)
        for chunk in iter_chunks(batches, "text"):
            tf = _TermCounts(chunk["text"])
            term_ids = tf.numbers_in(vocabulary.value)
            doc_freqs += np.bincount(term_ids[term_ids >= 0], minlength=len(doc_freqs))
            oov_indices = np.flatnonzero(term_ids < 0)
            oov_terms = tf.spellings.take(tf.terms[oov_indices])
            rows = tf.rows[oov_indices]
            hashes = map(xxh3_64_intdigest, np.asarray(oov_terms.cast(pa.binary())))
            yield build_batch(
                is_first=np.diff(rows, prepend=-1) > 0,
                term=np.fromiter(hashes, np.uint64).view(np.int64),
                rows=np.ones_like(rows),
                digest=chunk["digest"].to_numpy()[rows],
                count=tf.counts[oov_indices],
            )
        terms = np.flatnonzero(doc_freqs)
        yield build_batch(is_known=terms >= 0, term=terms, rows=doc_freqs[terms])

    return map_batches(texts, count_terms, from_arrow_schema(schema).toDDL())


def _toxic_vote_fraction() -> Column:
    """Return the toxic fraction of the vote, weighting each neighbour by similarity / rank."""

    def sum_votes(weight: Callable[[Column], Column]) -> Column:
        votes = F.transform(
            "neighbours", lambda neighbour, i: weight(neighbour) / (i + 1)
        )
        return F.aggregate(votes, F.lit(0.0), lambda acc, vote: acc + vote)

    toxic_votes = sum_votes(
        lambda neighbour: neighbour["similarity"] * neighbour["toxic"].cast("int")
    )
    return toxic_votes / (
        sum_votes(lambda neighbour: neighbour["similarity"]) + _PRIOR_WEIGHT
    )


def _calibrate_score(votes: pa.Table) -> Column:
    """Fit Platt scaling to the examples' leave-one-out votes and return the score expression."""
    votes = votes.sort_by([(name, "ascending") for name in votes.column_names])
    is_toxic, vote_shares, densities = map(np.asarray, votes)
    n_toxic = is_toxic.sum()
    n_clean = len(is_toxic) - is_toxic.sum()
    if not n_toxic:
        return F.lit(0.0)
    median_density = float(np.median(densities[is_toxic])) or 1.0
    relative_density = np.minimum(densities / median_density, 1)
    features = np.column_stack(
        [np.ones(len(votes)), vote_shares, vote_shares * relative_density]
    )
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    coefs = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-6 * np.eye(
            len(coefs)
        )
        coefs += np.linalg.solve(hessian, features.T @ (targets - probs))
    intercept, vote_coef, interaction_coef = coefs.tolist()
    slope = vote_coef + interaction_coef * F.least(
        F.col("density") / median_density, F.lit(1)
    )
    return 1 / (1 + F.exp(-intercept - slope * _toxic_vote_fraction()))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
