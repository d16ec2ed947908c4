"""Test custom vocabularies, quantiles, frequent itemsets and repost groups against plain Python."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from skilltide.functions.vocabulary import DEFAULT_TERMS
from skilltide.operators import associations, custom_terms, quantiles, reposts
from skilltide.operators.graphs import connected_components
from skilltide.operators.tagging import Tagger, mentions
from skilltide.sources.schemas import CUSTOM_TERMS, JOBS
from tests.support import make_df, has_whole_word, job, iso_date, collect_tuples


def test_custom_terms_match_reference_whole_word_search(spark):
    rng = random.Random(0)
    alphabet = "aAbé  +.\\$(_🚀𝐀"
    spellings = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(200)
    ]
    terms = [(term, f"s{n % 90}") for n, term in enumerate(spellings)]
    texts = ["".join(rng.choices(alphabet, k=25)) for _ in range(200)]
    jobs = [job(n, description=text) for n, text in enumerate([*texts, None])]
    invalid_terms = [(None, "s0"), ("", "s0"), ("a", None), ("a", "")]
    result_df = custom_terms.find_skills(
        make_df(spark, JOBS, jobs),
        make_df(spark, CUSTOM_TERMS, terms * 2 + invalid_terms),
    )
    expected = {
        (str(n), skill)
        for n, text in enumerate(texts)
        for term, skill in terms
        if has_whole_word(text, term.lower())
    }
    assert collect_tuples(mentions(result_df)) == sorted(expected)


def test_quantiles_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.randint(-9, 30) for _ in range(size)]
        for size in (1, 2, 3, 20, 21, 1000)
    }
    rows = [
        {"group": group, "x": x}
        for group, values in groups.items()
        for x in [*values, None]
    ]
    histogram = quantiles.cumulative_histogram(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["group"], "x"
    )
    result_df = histogram.groupBy("group").agg(
        quantiles.interpolated_quantile(0.25), quantiles.nearest_rank(95)
    )
    assert collect_tuples(result_df) == [
        (
            group,
            np.quantile(values, 0.25),
            np.quantile(values, 0.95, method="inverted_cdf"),
        )
        for group, values in groups.items()
    ]


def test_frequent_itemsets_respect_max_size_when_many_postings_list_every_skill(spark):
    rng = random.Random(0)
    terms = sorted(DEFAULT_TERMS)
    skill_sets = [terms] * 20 + [
        sorted(rng.sample(terms, rng.randint(0, 6))) for _ in range(40)
    ]
    jobs = [
        job(n, description=", ".join(skills)) for n, skills in enumerate(skill_sets)
    ]
    tagged_df = Tagger().tag(make_df(spark, JOBS, jobs))
    result_df = associations.find_frequent_itemsets(
        tagged_df, max_size=3, min_postings=21
    )
    support = Counter(
        ",".join(itemset)
        for skills in skill_sets
        for size in (2, 3)
        for itemset in combinations(skills, size)
    )
    assert collect_tuples(result_df, "bundle", "postings") == sorted(
        x for x in support.items() if x[1] >= 21
    )


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    nodes = list(range(3000))
    random.Random(0).shuffle(nodes)
    chain = nodes[:1500]
    star = nodes[1500:2500]
    remaining = nodes[2500:]
    pairs = list(zip(remaining[::2], remaining[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    table = pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    members = {}
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(table))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == sorted(map(sorted, [chain, star, *pairs]))


def test_connected_components_does_not_stall_planner_over_many_iterations(spark):
    components = connected_components(
        spark.range(300_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_tuples(components.groupBy("component").count(), "count") == [
        (300_001,)
    ]


def test_reposts_are_grouped_transitively_by_url_and_text_ignoring_blanks(spark):
    shared_fields = {"company": "Acme", "description": "Same"}
    jobs = [
        job("d", url="1", scraped_at=iso_date("2024-01-02")),
        job("c", url="1", **shared_fields),
        job("b", url="2", scraped_at=iso_date("2024-01-05"), **shared_fields),
        job("a", url="2"),
        job("e", url="", company="acme", description="Same"),
        job("f", url="", company="", description="Same"),
        job("g", company="", description="Same"),
        job("h", "ClerkS", company="Acme", description="ame"),
    ]
    grouped = [(name, "a", 4, iso_date("2024-01-02")) for name in "abcd"]
    singletons = [(name, name, 1, None) for name in "efgh"]
    assert (
        collect_tuples(reposts.repost_groups(make_df(spark, JOBS, jobs)))
        == grouped + singletons
    )
