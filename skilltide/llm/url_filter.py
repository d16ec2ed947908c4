"""URL allowlist and blocklist filtering using a trie of reversed host labels and path segments.

The trie is broadcast if its estimated size is within the limit, which avoids shuffling pages.
Larger rule sets stay in a DataFrame and are matched with equivalent joins.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skilltide.llm.tasks import make_arrow_udf
from skilltide.operators.joins import join_dimension, unique_column_name
from skilltide.workspace import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
MAX_TRIE_BYTES = 128 * 1024 * 1024

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_AROUND_HOST = r"(?s)\A.*@|\.?(?::[0-9]*+)?\z"
# Upper bound on Python worker memory per label, segment or rule, excluding its characters.
_ENTRY_BYTES = 256
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})
_ROOT = 0


class RuleTrie:
    """Trie of rules keyed by host labels from right to left, then by path segments.

    Segments keep their trailing slash so they cannot collide with host labels. The text after a
    rule's last slash is its *stem*, which is prefix-matched against the URL's next segment.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        self._stem_lengths: dict[int, set[int]] = {}
        self._rules: dict[tuple[int, str], tuple] = {}
        for host, path, verdict in rules:
            *segments, stem = path.split("/")
            node = _ROOT
            for edge in (
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ):
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            ranked_rule = (len(host + path), verdict, len(host), host + path)
            self._rules[node, stem] = max(
                self._rules.get((node, stem), ranked_rule), ranked_rule
            )
            self._stem_lengths.setdefault(node, set()).add(len(stem))

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the longest matching rule and its verdict, or ``(None, None)`` if none matches."""
        _, verdict, _, rule = max(
            self._matches(host, path.split("/")), default=(None,) * 4
        )
        return rule, verdict

    def _matches(self, host: str, segments: list[str]) -> Iterator[tuple]:
        domain_node = _ROOT
        for label in reversed(host.split(".")):
            if not (domain_node := self._children.get((domain_node, label))):
                return
            node = domain_node
            for segment in segments:
                for length in self._stem_lengths.get(node, ()):
                    if rule := self._rules.get((node, segment[:length])):
                        yield rule
                if not (node := self._children.get((node, f"{segment}/"))):
                    break


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Parse entries like ``example.org`` or ``example.org/ads/`` into ``(host, path, verdict)``."""
    entries = [(entry, ALLOW) for entry in allow] + [(entry, BLOCK) for entry in block]
    return _parse_rules(
        spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(entries, _MATCH_TYPE))
        )
    )


def read_rules(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read rules from text files with one entry per line and ``#`` comments.

    See :func:`build_rule_table` for the entry format and output schema.
    """
    entry = F.regexp_extract("value", r"^\s*([^\s#]*)", 1).alias("rule")
    return _parse_rules(
        spark.read.text(path).select(entry, F.lit(verdict).alias("verdict"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    ``rules`` has columns ``(host, path, verdict)``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule wins, with ties going to
    block rules and then to the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. ASCII letters in hosts are lower-cased. ``bare_hosts`` also strips credentials,
    the port and a trailing dot, which could otherwise be used to bypass a rule.

    A URL that is null, empty or missing ``://`` gets an empty host and path. Long URLs are never
    truncated. Rules without a host or verdict are ignored, and a null rule path is treated as
    empty. Duplicate rules count once, and duplicate pages are kept. Extra columns are preserved
    unless one of the four output columns overwrites them. Empty ``pages`` returns an empty result,
    and with no rules every page gets the default verdict.
    """
    result_col = unique_column_name("judgement", pages)
    classified = _with_classification(
        pages, result_col, rules, default, bare_hosts, max_trie_bytes
    )
    fields = classified.schema[result_col].dataType.names
    return classified.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(result_col)


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Keep rows that :func:`classify_urls` allows, preserving all columns regardless of name."""
    result_col = unique_column_name("judgement", pages)
    classified = _with_classification(
        pages, result_col, rules, default, bare_hosts, max_trie_bytes
    )
    return classified.filter(F.col(result_col)["verdict"] == ALLOW).drop(result_col)


def _with_classification(
    pages: DataFrame,
    result_col: str,
    rules: DataFrame,
    default: str,
    bare_hosts: bool,
    max_bytes: int,
) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, n)
        for n in (1, 2)
    )
    host = _lowercase_ascii(
        F.regexp_replace(host, _AROUND_HOST, "") if bare_hosts else host
    )
    address = F.struct(host.alias("host"), path.alias("path"))

    rules = rules.filter((F.col("host") != "") & F.isnotnull("verdict"))
    rules = rules.select(
        _lowercase_ascii("host"), F.coalesce("path", F.lit("")), "verdict"
    )
    rules = rules.toDF("host", "path", "verdict")
    num_labels = F.size(F.split("host", r"\."))
    num_entries = num_labels + F.size(F.split("path", "/")) + 1
    trie_bytes, max_labels, has_invalid_verdict = rules.agg(
        F.sum(
            2 * F.octet_length(F.concat("host", "path")) + _ENTRY_BYTES * num_entries
        ),
        F.max(num_labels),
        F.bool_or(~F.col("verdict").isin(*VERDICTS)),
    ).first()
    if has_invalid_verdict or default not in VERDICTS:
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")

    match_col = unique_column_name("found", pages)
    if (trie_bytes or 0) <= max_bytes:
        matched = pages.withColumn(match_col, _match_with_trie(rules, host, path))
    else:
        matches = _match_with_join(
            pages.select(address.alias("address")), rules, max_labels or 1
        )
        matched = join_dimension(
            pages.withColumn(result_col, address),
            matches.toDF(result_col, match_col),
            result_col,
        )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    result = address.withField("rule", F.col(match_col)["rule"]).withField(
        "verdict", verdict
    )
    return matched.withColumn(result_col, result).drop(match_col)


def _match_with_trie(rules: DataFrame, host: Column, path: Column) -> Column:
    spark = rules.sparkSession
    trie_bc = spark.sparkContext.broadcast(RuleTrie(rules.collect()))

    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie_bc.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(list(matches), _MATCH_TYPE)

    return make_arrow_udf(spark, match, _MATCH_TYPE)(host, path)


def _match_with_join(
    addresses: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return ``(address, match)`` for each address that matches a rule.

    Each host suffix is joined to the distinct path lengths of its rules, then equi-joined on the
    path prefix of each length. This avoids comparing an address with every rule for its host.
    """
    rules = materialize(
        rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    )
    lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    host = F.col("address.host")
    path = F.col("address.path")
    dot = F.lit(".")
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    domains = F.transform(
        depths, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    suffixes = addresses.distinct().withColumn("host", F.explode(domains))
    candidates = join_dimension(suffixes, materialize(lengths), "host").withColumn(
        "length", F.explode("lengths")
    )
    prefixes = candidates.filter(F.col("length") <= F.length(path))
    prefixes = materialize(
        prefixes.select("address", "host", F.left(path, "length").alias("path"))
    )
    matches = (
        join_dimension(prefixes, rules, "host", "path").dropna().groupBy("address")
    )
    rule = F.concat("host", "path").alias("rule")
    precedence = F.struct(F.length(rule), "verdict", F.length("host"))
    return materialize(matches.agg(F.max_by(F.struct(rule, "verdict"), precedence)))


def _parse_rules(entries: DataFrame) -> DataFrame:
    host, path = (F.regexp_extract("rule", "(?s)([^/]*)(.*)", n) for n in (1, 2))
    return entries.select(host.alias("host"), path.alias("path"), "verdict")


def _lowercase_ascii(host: Column | str) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
