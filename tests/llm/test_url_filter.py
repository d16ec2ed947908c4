"""Tests for URL filtering against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

import pytest

from skilltide.llm.url_filter import (
    MAX_TRIE_BYTES,
    drop_blocked,
    classify_urls,
    read_rules,
    build_rule_table,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"

parametrize_match_strategy = pytest.mark.parametrize(
    "max_trie_bytes", [MAX_TRIE_BYTES, -1]
)


def expected_verdict(url: str | None, rules: list[tuple], default: str) -> tuple:
    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = address.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + rest
    matching_rules = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[-2:] if matching_rules else (None, default)),
    )


@parametrize_match_strategy
@pytest.mark.usefixtures("nothing_is_broadcast")
def test_longest_matching_rule_takes_precedence(spark, max_trie_bytes):
    rng = random.Random(0)

    def random_host(max_labels: int, names=("a", "b", "ab", "É")) -> str:
        return ".".join(rng.choices(names, k=rng.randint(1, max_labels)))

    def random_path(max_segments: int) -> str:
        names = rng.choices(
            ["", "a", "ab", "A", "a.b", "🚀"], k=rng.randint(0, max_segments)
        )
        return "".join(f"/{name}" for name in names)

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    hosts = (random_host(4, ("a", "B", "ab", "É", "c", "")) for _ in range(1500))
    urls = [
        f"http://{host}{random_path(4)}{rng.choice(['', '?a=/b', '#/a'])}"
        for host in hosts
    ]
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "x?y=http://a/a://b",
        "http://a:80/a",
        "http://a/\n/a",
    ]
    urls += ["http://" + "a." * 100_000 + "b" + "/a" * 100_000]
    pages = sorted([*enumerate(urls), *enumerate(urls[:5])], key=lambda page: page[0])
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("c", "/", None)]
    rules_df = with_conflicting_columns(
        table(spark, rules * 2 + invalid_rules, RULE_SCHEMA), "rule", "length"
    )
    result = classify_urls(
        table(spark, pages, PAGE_SCHEMA), rules_df, "block", False, max_trie_bytes
    )
    assert collect_tuples(result) == [
        (n, url, *expected_verdict(url, rules, "block")) for n, url in pages
    ]


@parametrize_match_strategy
def test_drop_blocked_normalizes_hosts_and_preserves_allowed_rows(
    spark, tmp_path, max_trie_bytes
):
    (tmp_path / "domains").write_text(
        "# Made-up hosts\n\n  ADS.test  # and all below\nb.test/x\n"
    )
    rules = read_rules(spark, str(tmp_path), "block").union(
        build_rule_table(spark, ["ads.test/terms"])
    )
    blocked = ["http://me:pw@ads.test", "http://m.Ads.test.:80/", "http://b.test/xy"]
    allowed = [
        None,
        "http://ads.test/terms",
        "http://ads.test@b.test/",
        "http://roads.test/",
    ]
    pages = table(spark, list(enumerate(allowed + blocked)), PAGE_SCHEMA)
    pages = with_conflicting_columns(
        pages, "host", "verdict", "judgement", "found", "address"
    )
    filtered_df = drop_blocked(pages, rules, max_trie_bytes=max_trie_bytes)
    assert filtered_df.columns == pages.columns
    assert collect_tuples(filtered_df) == collect_tuples(pages)[: len(allowed)]


def test_trie_matching_avoids_shuffle_and_passes_only_urls_to_udf(spark, capsys):
    pages = with_conflicting_columns(
        table(spark, [(1, "http://a.test/")], PAGE_SCHEMA), "html"
    )
    classify_urls(pages, build_rule_table(spark, block=["a.test"])).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    [udf_node] = re.findall("ArrowEvalPython.*", plan)
    assert "html" not in udf_node


@parametrize_match_strategy
def test_handles_empty_tables_and_rejects_invalid_verdicts(spark, max_trie_bytes):
    pages = table(spark, [(None, "http://a/")], PAGE_SCHEMA)
    unmatched_df = classify_urls(
        pages, build_rule_table(spark), max_trie_bytes=max_trie_bytes
    )
    assert collect_tuples(unmatched_df, "rule", "verdict") == [(None, "allow")]
    rules = table(spark, [("a", None, "block")], RULE_SCHEMA)
    assert (
        collect_tuples(
            classify_urls(
                table(spark, [], PAGE_SCHEMA), rules, max_trie_bytes=max_trie_bytes
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, table(spark, [("a", "/", "deny")], RULE_SCHEMA))
