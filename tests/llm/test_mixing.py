"""Tests for source mixing: weighted targets, per-source repetition caps and sampling to target."""

import math
import random
import struct
from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from skilltide.llm import queries
from skilltide.llm.mixing import (
    mix_sources,
    named_weights,
    repetition_rates,
    round_robin_weights,
)
from skilltide.session import overriding
from tests.llm.corpus import load_sample_rows, table, with_conflicting_columns
from tests.support import collect_dicts, sample_tables_dir, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = [("B", 2), ("a", 7), ("b", 41), ("c", 0), (None, 50)]
    docs = table(
        spark,
        [(1, source, "word\t" * size or None) for source, size in sizes],
        SOURCE_DOCUMENT_SCHEMA,
    )
    # "B" and "c" are capped first, then "a" after redistribution. "b" and null split the remaining 73 words 1:2.
    rates = collect_tuples(repetition_rates(docs, round_robin_weights(5, 2, 1)))
    assert [row[:2] for row in rates] == [sizes[-1], *sizes[:-1]]
    assert [row[2] for row in rates] == pytest.approx([146 / 3, 6, 21, 73 / 3, 0])
    assert [row[3] for row in rates] == pytest.approx([146 / 150, 3, 3, 73 / 123, 0])


def test_targets_are_capped_when_budget_exceeds_total_capacity(spark):
    docs = table(
        spark, [(1, "a", "one two"), (2, "unnamed", "three")], SOURCE_DOCUMENT_SCHEMA
    )
    rates = repetition_rates(docs, named_weights({"a": 1, "absent": 9}), share=10)
    assert collect_tuples(rates) == [("a", 2, 6, 3), ("unnamed", 1, 0, 0)]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_copy_counts_are_floor_or_ceil_of_rate_regardless_of_partitioning(spark):
    source = F.when(F.col("id") % 3 == 0, "small").alias("source")
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), source, F.lit("a b").alias("text")
    )
    weight = named_weights({"small": 3, None: 1})
    mixed = collect_tuples(mix_sources(docs, weight))
    copy_histogram = Counter(
        (source, n) for (_, source, _), n in Counter(mixed).items()
    )
    expected = {("small", 2): 2250, ("small", 3): 750, (None, 1): 2250}
    assert dict(copy_histogram) == pytest.approx(expected, rel=0.1)
    assert collect_tuples(mix_sources(docs.repartition(5), weight)) == mixed
    assert collect_tuples(mix_sources(docs, weight, seed=1)) != mixed


def test_preserves_all_columns_of_edge_case_rows(spark):
    rows = [
        (None, "", "a"),
        (1, "", None),
        (2, "", ""),
        (3, "", "b " * 10**5),
        *[(4, "", "c")] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        "rate",
        "copy",
        "source_key",
        "weight",
    )
    assert collect_tuples(mix_sources(docs, F.lit(1), share=2)) == collect_tuples(
        docs.union(docs)
    )
    assert mix_sources(docs.limit(0), F.lit(1)).isEmpty()


def test_source_totals_approximate_targets_on_sample_documents(spark):
    docs = load_sample_rows("documents", "sf0.1")
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    rows = collect_dicts(queries.source_mixture(spark, sample_tables_dir("sf0.1")))
    sampled_sizes = Counter()
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(sizes.items())
    for row in rows:
        assert row["taken"] in {copies * row["size"] for copies in range(4)}
        sampled_sizes[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.3)


def test_round_robin_weights_follow_source_order_across_partitions(spark):
    names = sorted(f"{prefix}{n}" for prefix in "Zaé\uffff🙂" for n in range(100)) + [
        None
    ]
    docs = table(
        spark,
        [(n, name, "word") for n, name in enumerate(reversed(names))],
        SOURCE_DOCUMENT_SCHEMA,
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rates = collect_dicts(repetition_rates(docs, round_robin_weights(5, 2, 1)))
    expected = {name: (5, 2, 1)[n % 3] * 3 / 8 for n, name in enumerate(names)}
    assert {row["source"]: row["rate"] for row in rates} == pytest.approx(expected)


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = table(
        spark, [(None, "web", f"text {n}") for n in range(2000)], SOURCE_DOCUMENT_SCHEMA
    )
    assert mix_sources(docs, F.lit(1), share=0.5).count() == pytest.approx(
        1000, rel=0.1
    )


def test_duplicate_rows_are_reported_separately_and_respect_cap(spark, tmp_path):
    rows = [
        (1, "a", "word"),
        (1, "a", "word"),
        (2, "b", "word " * 100),
        (None, None, None),
    ]
    table(spark, rows, SOURCE_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_tuples(
        queries.source_mixture(spark, str(tmp_path)), "doc_id", "size", "taken"
    )
    assert report[:3] == [(None, 0, 0), (1, 1, 3), (1, 1, 3)]


def expected_sampling_rates(sizes: dict) -> dict:
    """Compute rates for round-robin weights 5, 2 and 1, capping one source per iteration at 3x its size."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped_rates = {}
    remaining_budget = Fraction(sum(sizes.values()))
    while True:
        budget_per_weight = remaining_budget / sum(weights.values())
        uncapped_rates = {
            name: budget_per_weight * weight / sizes[name]
            for name, weight in weights.items()
        }
        top_source = max(uncapped_rates, key=uncapped_rates.get)
        if uncapped_rates[top_source] <= 3:
            return capped_rates | uncapped_rates
        capped_rates[top_source], remaining_budget = (
            3,
            remaining_budget - 3 * sizes[top_source],
        )
        del weights[top_source]


def hash_to_unit_interval(seed: int, doc_id: int) -> Fraction:
    """Map ``(seed, doc_id)`` to [0, 1), reproducing Spark's xxhash64 of an int followed by a long."""
    seed_hash = xxhash.xxh64_intdigest(struct.pack("<i", seed), 42)
    return Fraction(xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed_hash), 2**64)


def test_copy_counts_match_exact_arithmetic_reference(spark):
    rng = random.Random(0)
    names = [None, *(f"source {n}" for n in range(14))]
    sources = rng.choices(names, [1.5**-n for n in range(len(names))], k=2000)
    rows = [
        (n - 1000, name, "word " * rng.randint(1, 30)) for n, name in enumerate(sources)
    ]
    sizes, expected = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    rates = expected_sampling_rates(sizes)
    assert min(rates.values()) < 1 and max(rates.values()) == 3
    for doc_id, source, _ in rows:
        expected[doc_id] = math.floor(rates[source]) + (
            hash_to_unit_interval(5, doc_id) < rates[source] % 1
        )
    mixed = mix_sources(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA), round_robin_weights(5, 2, 1), seed=5
    )
    assert Counter(doc_id for (doc_id,) in collect_tuples(mixed, "doc_id")) == expected
