"""Tests that each pipeline stage transforms its input correctly. Texts and insults are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import random_words, table, with_conflicting_columns
from tests.llm.test_bpe import ids_of
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labelled_corpus
from tests.support import collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_each_stage_handles_injected_and_edge_case_rows(spark, tmp_path):
    (corpus, labels), long_doc_words = make_labelled_corpus(), random_words(
        random.Random(1), 9000
    )
    duplicates = [(-1, corpus[1][1]), (-2, None), (1003, "twice")]
    near_duplicates = [(1002, " ".join(long_doc_words[100:]))]
    rows = [
        *corpus,
        *duplicates,
        *near_duplicates,
        (1000, ""),
        (1001, " ".join(long_doc_words)),
        (1003, "twice"),
    ]
    rows += [(None, "no id"), (1004, "shares an id"), (1004, "Shares an id too")]
    rows_with_source = [(*row, [None, "a", "b"][(row[0] or 0) % 3]) for row in rows]
    docs = with_conflicting_columns(
        table(spark, rows_with_source, SOURCE_DOCUMENT_SCHEMA),
        "score",
        "digest",
        "least",
        "rate",
        "salt",
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, results[-1] if results else docs, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{name}")
        results.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(result.columns == docs.columns for result in results[:-1])
    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(collect_tuples(r, "doc_id", "text")) for r in results[:-1]
    )
    assert non_toxic == Counter(rows) - Counter(corpus[::5])
    assert exact_deduped == non_toxic - Counter(duplicates)
    assert near_deduped == exact_deduped - Counter(near_duplicates)
    # Source "a" has a fifth of the words and the highest weight, so it hits the repetition cap.
    assert set(mixed) < set(near_deduped)
    assert {(doc_id % 3, count) for (doc_id, _), count in mixed.items() if doc_id} == {
        (0, 1),
        (1, 3),
        (2, 1),
    }
    encoded = Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in collect_tuples(results[-1], "doc_id", "token_ids")
    )
    assert encoded == {
        (doc_id, tuple(ids_of(text))): count for (doc_id, text), count in mixed.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], SOURCE_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
