"""Tests for exact nearest-neighbour search and k-NN toxicity scoring. The insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from skilltide.llm import block_max, queries, toxicity
from skilltide.llm.block_max import BlockMaxIndex, SparseVectors
from skilltide.llm.toxicity import EMPHASIS, drop_toxic, score_toxicity
from tests.llm.corpus import (
    random_words,
    load_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import (
    collect_dicts,
    sample_tables_dir,
    count_shuffled_rows,
    collect_tuples,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grok", "zib", "fump"]


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng, docs = random.Random(0), []
    for doc_id in range(300):
        insults = rng.choices(INSULTS, k=rng.randint(1, 6)) if doc_id % 5 == 0 else []
        docs.append((doc_id, " ".join(random_words(rng, 60, vocabulary=200) + insults)))
    return docs, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


@pytest.mark.parametrize("k", [1, 5, 700])
def test_index_matches_brute_force_search(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (600, 40)) * (rng.random((600, 40)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_vectors(matrix), terms=40, block_size=8)
    rows, neighbours, products = index.nearest(
        to_sparse_vectors(matrix[:60]), k, barred=np.arange(60)
    )
    for row, scores in enumerate(matrix[:60] @ matrix.T):
        expected = [
            n for n in np.argsort(-scores, kind="stable") if scores[n] > 0 and n != row
        ][:k]
        assert neighbours[rows == row].tolist() == expected
        assert products[rows == row].tolist() == scores[expected].tolist()


def test_index_prunes_blocks_that_cannot_contain_neighbours(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(np.linspace(0.1, 1, 1000)[:, None]), terms=1, block_size=10
    )
    original_products = block_max._Block.products
    hit_counts = []

    def spy_products(block, dense, hits):
        hit_counts.append(hits.count)
        return original_products(block, dense, hits)

    monkeypatch.setattr(block_max._Block, "products", spy_products)
    assert index.nearest(to_sparse_vectors(np.ones((1, 1))), 2, np.array([-1]))[
        1
    ].tolist() == [999, 998]
    assert sum(hit_counts) == 1


def test_neighbours_are_ranked_by_cosine_similarity_over_all_terms(spark):
    (docs, labels), rng = make_labelled_corpus(), random.Random(2)
    docs = [
        (n, " ".join([text, *random_words(rng, 9, vocabulary=3000)]))
        for n, text in docs
    ]
    docs += [(300 + n, docs[299][1]) for n in range(2)]
    term_counts = {n: Counter(text.split()) for n, text in docs}
    doc_frequencies = Counter(
        word for counts in term_counts.values() for word in counts
    )
    idf = 1 + np.log((1 + len(docs)) / (1 + np.array(list(doc_frequencies.values()))))
    weights = idf * [EMPHASIS if word in INSULTS else 1 for word in doc_frequencies]

    def to_unit_vector(counts: Counter) -> np.ndarray:
        vector = weights * [
            counts[word] and 1 + math.log(counts[word]) for word in doc_frequencies
        ]
        return vector / np.linalg.norm(vector)

    vectors = np.array([to_unit_vector(counts) for counts in term_counts.values()])
    for row in collect_dicts(
        score_toxicity(table(spark, docs), table(spark, labels, LABEL_SCHEMA), 5)
    ):
        cosines = vectors[:200] @ vectors[row["doc_id"]]
        top_cosines = [cosine for cosine in sorted(cosines, reverse=True)[:5] if cosine]
        assert [
            neighbour["similarity"] for neighbour in row["neighbours"]
        ] == pytest.approx(top_cosines)
        assert [
            cosines[neighbour["doc_id"]] for neighbour in row["neighbours"]
        ] == pytest.approx(top_cosines)
        insults = sorted(term_counts[row["doc_id"]].keys() & INSULTS)
        assert row["terms"] == insults
        assert row["score"] == pytest.approx(int(bool(insults)), abs=0.1)


def test_learns_repeated_rare_insult_but_ignores_incidental_word_in_long_texts(spark):
    (docs, labels), rng = make_labelled_corpus(), random.Random(1)
    long_docs = [
        (n, " ".join([*random_words(rng, 5000, 200), "zib", "stray"]))
        for n in range(1000, 1005)
    ]
    short_doc = (1006, "zib stray")
    examples = [*long_docs, (1005, "w1 blorp " * 40), short_doc]
    labels += [(doc_id, 1) for doc_id, _ in examples]
    docs_df = table(
        spark, [*docs, *examples, *[short_doc] * 50, (-1, "w2 blorp"), (-2, "w2 stray")]
    )
    scored_df = score_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA)).filter(
        "doc_id < 0"
    )
    assert {row["doc_id"]: row["terms"] for row in collect_dicts(scored_df)} == {
        -1: ["blorp"],
        -2: [],
    }


def test_size_limited_index_uses_fewer_examples_and_scores_all_rows(spark):
    docs, labels = make_labelled_corpus()
    scored = score_toxicity(
        table(spark, docs), table(spark, labels, LABEL_SCHEMA), max_indexed_bytes=5000
    )
    scored = collect_dicts(scored)
    assert (
        0
        < len(
            {neighbour["doc_id"] for row in scored for neighbour in row["neighbours"]}
        )
        < 20
    )
    assert {row["doc_id"]: row["score"] > 0.5 for row in scored} == {
        n: n % 5 == 0 for n, _ in docs
    }


def test_frequency_join_shuffles_only_rare_terms_and_limits_broadcast_size(
    spark, monkeypatch, broadcast_sizes
):
    monkeypatch.setattr(toxicity, "_COMMON_TERMS", 4)
    doc_frequencies = [500, 40, 30, *[2] * 20, *[1] * 60]
    occurrences = [
        (term, 1, digest)
        for term, count in enumerate(doc_frequencies)
        for digest in range(count)
    ]
    result = toxicity._with_document_frequencies(
        table(spark, occurrences, "term long, rows long, digest long"),
        table(spark, list(enumerate(doc_frequencies)), "term long, rows long"),
    )
    assert count_shuffled_rows(result, "digest") == sum(doc_frequencies[3:])
    assert max(broadcast_sizes) <= 4 * 16
    assert collect_tuples(result, "term", "digest", "rows") == [
        (t, n, doc_frequencies[t]) for t, _, n in occurrences
    ]


def test_edge_case_scores_are_independent_of_broadcast_limit(spark, monkeypatch):
    (docs, labels), rng = make_labelled_corpus(), random.Random(3)
    docs += [
        (300 + n, " ".join(["zib footer", *random_words(rng, 20, 900)]))
        for n in range(50)
    ]
    docs += [
        (None, "zib unseen"),
        (-1, None),
        (-2, ""),
        *[(-3, "grok twice twice")] * 2,
    ]
    docs_df = table(spark, docs)
    labels = table(spark, labels, LABEL_SCHEMA)
    results = []
    for limit in (0, 20, 10_000):
        monkeypatch.setattr(toxicity, "_COMMON_TERMS", limit)
        scored = collect_tuples(
            score_toxicity(docs_df, labels), "doc_id", "score", "neighbours.similarity"
        )
        assert len(scored) == len(docs)
        results.append(
            [value for _, score, cosines in scored for value in (score, *cosines)]
        )
    assert results[1:] == [pytest.approx(results[0])] * 2


def test_drop_toxic_handles_edge_case_rows_and_labels(spark):
    docs, labels = make_labelled_corpus()
    clean = [(None, "fine"), (-1, None), (-2, ""), (-3, "fine"), (-3, "fine")]
    toxic = [(None, "ZIB!"), (-3, "(grok)"), (-4, "fine " * 500_000 + "fump")]
    labels += [(None, 1), (-1, None), (-2, 0), (0, 0), (1, 0), (9999, 1)]
    docs_df = with_conflicting_columns(
        table(spark, docs + clean + toxic), "score", "digest", "toxic", "toxic_id"
    )
    filtered_df = drop_toxic(
        docs_df, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text")
    )
    assert filtered_df.columns == docs_df.columns
    expected = clean + [doc for doc in docs if doc[0] % 5]
    assert Counter(collect_tuples(filtered_df, "doc_id", "text")) == Counter(expected)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 2 / 3)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    scored_df = score_toxicity(
        table(spark, [(1, "zib"), (2, None)]), table(spark, labels, LABEL_SCHEMA)
    )
    assert [row["score"] for row in collect_dicts(scored_df)] == pytest.approx(
        [score, score]
    )


def test_precision_recall_and_calibration_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    scored_df = queries.toxicity_scores(spark, sample_tables_dir("sf0.1")).filter(
        "held_out"
    )
    rows = [
        row
        for row in collect_tuples(scored_df, "doc_id", "predicted", "score")
        if row[0] in labels
    ]
    toxic, predicted, scores = np.array([(labels[n], *rest) for n, *rest in rows]).T
    assert (toxic * predicted).sum() >= 0.95 * predicted.sum()
    # The recall threshold is lower because about 5% of documents labelled toxic have no offensive words.
    assert (toxic * predicted).sum() >= 0.9 * toxic.sum()
    assert scores.mean() == pytest.approx(toxic.mean(), abs=0.01)
