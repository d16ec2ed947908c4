"""Scan text for credentials, using a random forest to filter out false positives.

Regular expressions extract candidate secrets. The forest classifies each one by its length,
character transitions, dictionary coverage, file path and surrounding words. It is trained on
labelled findings and compiled to SQL, so a scan uses only built-in Spark functions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skilltide.llm.words import text_or_empty
from skilltide.workspace import materialize

MAX_FINDINGS = 20_000
CONTEXT_CHARS = 48

# Words that are common in identifiers and placeholders but unlikely in random strings.
DICTIONARY = tuple("""
    access account admin api app auth build cache change check class client code config context
    data default delete dummy env example factory fake file get handler here host index insert key
    list load local login manager name none null number pass password path placeholder private
    provider public read redacted replace request response sample secret server service session set
    string test the todo token type update user value var word write your
    """.split())

# Context keywords and path patterns that make a candidate more or less likely to be a secret.
_SECRET_WORDS = "secret|token|passw|pwd|credential|bearer|auth|private|key"
_HARMLESS_WORDS = "sha[0-9]|md5|hash|digest|checksum|integrity|commit|revision|etag|uuid|[_ ]id|public"
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder|e\\.g\\."
_TEST_PATHS = "test|spec|fixture|mock|example|sample|docs?/|readme"
_CONFIG_PATHS = "\\.env|config|settings|secret|credential|deploy|\\.ya?ml|\\.ini|\\.pem"
_GENERATED_PATHS = "lock|\\.sum|\\.min\\.|vendor/|dist/|\\.log"

_MIN_CANDIDATE_LENGTH = 6
_TOKEN_CHARACTER = "[A-Za-z0-9_+/-]"
_CANDIDATE = "|".join(
    (
        # The body of a private key.
        r"(?<=PRIVATE KEY-----\n)[A-Za-z0-9+/=\n]{16,}+",
        # A long token containing a digit or a lowercase-to-uppercase transition.
        rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}{{16}})"
        rf"(?={_TOKEN_CHARACTER}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHARACTER}++"
        rf"(?:\.{_TOKEN_CHARACTER}{{16,}}+){{0,2}}={{0,2}}",
        # A quoted value in an assignment.
        r"""(?<=["'])(?<=[=:].|[=:] .)[^\s"']{6,}+(?=["'])""",
        # An unquoted value assigned to a credential-like name.
        r"""(?<==)(?<=(?i:password|passwd|pwd|secret|token|key)=)[^\s"'&;]{6,}+""",
        # The password in a URL.
        r"(?<=:)[^\s:@/]{6,}+(?=@)",
    )
)
# API key and token prefixes of widely used services.
_KNOWN_PREFIXES = (
    "^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)"
)


@dataclass(frozen=True)
class SecretForest:
    """Decision trees compiled to SQL over the feature columns. Each votes 1 (secret) or 0."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidate secrets from ``(doc_id, path, text)`` in the format used for labelling.

    Returns ``(doc_id, path, start, candidate, before, after)``. ``start`` is a zero-based code
    point offset. ``before`` and ``after`` hold the context, which may include other candidates.

    Null or empty text yields no candidates, and long text is never truncated. Null ids, null paths
    and duplicate rows are preserved. Extra columns are ignored.
    """
    pattern = F.lit(_CANDIDATE)
    texts = docs.select("doc_id", "path", text_or_empty())
    # A generator evaluates the regex once; the optimizer would inline a plain column in the filter.
    matches = F.explode(F.array(F.regexp_extract_all("text", pattern, 0))).alias(
        "found"
    )
    texts = texts.select("*", matches).filter(F.size("found") > 0)
    texts = texts.select(
        "*", F.explode(F.array(F.split("text", pattern))).alias("gaps")
    )

    def attach_context(candidate: Column, index: Column) -> Column:
        preceding_text = F.col("gaps")[index]
        context_chars = F.lit(CONTEXT_CHARS)
        return F.struct(
            index.alias("place"),
            (F.length(preceding_text) + F.length(candidate)).alias("advance"),
            candidate.alias("candidate"),
            F.right(preceding_text, context_chars).alias("before"),
            F.left(F.col("gaps")[index + 1], context_chars).alias("after"),
        )

    # Row ids can change when a task is retried, so they must not be part of the partition key.
    partition_key = F.xxhash64("doc_id", "text", F.spark_partition_id())
    texts = texts.withColumns(
        {"route": partition_key, "row": F.monotonically_increasing_id()}
    )
    contexts = F.inline(F.transform("found", attach_context))
    candidates = texts.select("route", "row", "doc_id", "path", contexts).repartition(
        "route"
    )
    window = Window.partitionBy("route", "row").orderBy("place")
    context_chars = F.lit(CONTEXT_CHARS)
    start = (F.sum("advance").over(window) - F.length("candidate")).alias("start")
    context_rows = CONTEXT_CHARS // _MIN_CANDIDATE_LENGTH
    preceding = F.collect_list(F.right(F.concat("before", "candidate"), context_chars))
    preceding = preceding.over(window.rowsBetween(-context_rows, -1))
    following = F.collect_list(F.left(F.concat("candidate", "after"), context_chars))
    following = following.over(window.rowsBetween(1, context_rows))
    before = F.right(F.concat_ws("", preceding, "before"), context_chars).alias(
        "before"
    )
    after = F.left(F.concat_ws("", "after", following), context_chars).alias("after")
    return candidates.select("doc_id", "path", start, "candidate", before, after)


def label_candidates(reviewed_docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Build labelled training findings from ``reviewed_docs``, using the same extraction as a scan.

    Candidates matching ``secrets`` on ``(doc_id, start)`` are positive; all others are negative.
    """
    positives = secrets.select(
        "doc_id", "start", F.lit(True).alias("is_secret")
    ).distinct()
    labelled = find_candidates(reviewed_docs).join(
        positives, ["doc_id", "start"], "left"
    )
    return labelled.fillna({"is_secret": False})


def train_forest(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    num_trees: int = 25,
    max_depth: int = 7,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on reviewed ``(path, candidate, before, after, is_secret)`` findings.

    Uses up to ``max_findings`` distinct findings, sampled by hash. Unlabelled rows are dropped, and
    other nulls are treated as empty strings. Without training data, the forest filters nothing
    out and classifies every candidate as a secret.
    """
    columns = ("path", "candidate", "before", "after")
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = findings.select(*columns, label).filter(F.isnotnull("label")).distinct()
    sample = labelled.orderBy(F.xxhash64(F.lit(seed), *labelled.columns)).limit(
        max_findings
    )
    features = _build_feature_columns(dictionary)
    sample = materialize(sample.withColumns(features).select("label", *features))
    labels = sample.agg(F.collect_set("label")).first()[0]
    if len(labels) < 2:
        return SecretForest((str(int(max(labels, default=1))),), tuple(dictionary))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        sample
    )
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(vectors)
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    compiled = tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps)
    return SecretForest(compiled, tuple(dictionary))


def scan_secrets(
    docs: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, path, start, length, candidate_sha256, score, is_secret)`` per candidate.

    ``score`` is the fraction of trees voting for a secret; ``is_secret`` is ``score >= threshold``.
    The output omits the plaintext secrets.

    Long text is never truncated, and null or empty text yields no candidates. Null paths are scored
    as empty, and null ids are preserved. Duplicate rows produce duplicate findings, extra columns
    are ignored, and empty input produces empty output.
    """
    features_df = find_candidates(docs).withColumns(
        _build_feature_columns(forest.dictionary)
    )
    votes = reduce(add, map(F.expr, forest.trees))
    digest = F.sha2("candidate", 256).alias("candidate_sha256")
    score = (votes / len(forest.trees)).alias("score")
    scored = features_df.select("doc_id", "path", "start", "length", digest, score)
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def _build_feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    candidate, path, before, after = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "path", "before", "after")
    )
    length = F.length(candidate)
    char_codes = F.transform(
        F.split(candidate, ""), lambda character: F.ascii(character)
    )
    deltas = F.zip_with(
        char_codes, F.slice(char_codes, 2, length), lambda prev, curr: curr - prev
    )
    dictionary_pattern = "|".join(
        f"\\Q{word}\\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    identifier = F.regexp_extract(before, r"(?:^|\W)(\w+[ -]?\w*)\W{0,8}$", 0)

    def normalize(count: Column) -> Column:
        return count / F.greatest(length, F.lit(1))

    def compute_coverage(pattern: str) -> Column:
        return normalize(length - F.length(F.regexp_replace(candidate, pattern, "")))

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(F.lower(text), F.lit(pattern))

    class_runs = F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    return {
        "length": length,
        "class_transitions": normalize(class_runs),
        "repeat_transitions": normalize(
            F.size(F.filter(deltas, lambda delta: delta == 0))
        ),
        "counting_transitions": normalize(
            F.size(F.filter(deltas, lambda delta: delta == 1))
        ),
        "digit_share": compute_coverage("[0-9]+"),
        "hex_share": compute_coverage("[0-9A-Fa-f]+"),
        "separator_share": compute_coverage("[-_/.]+"),
        "dictionary_coverage": compute_coverage(f"(?i){dictionary_pattern}"),
        "known_prefix": candidate.rlike(_KNOWN_PREFIXES).cast("int"),
        "test_path": count_matches(path, _TEST_PATHS),
        "config_path": count_matches(path, _CONFIG_PATHS),
        "generated_path": count_matches(path, _GENERATED_PATHS),
        "secret_name": count_matches(identifier, _SECRET_WORDS),
        "harmless_name": count_matches(identifier, _HARMLESS_WORDS),
        "secret_words": count_matches(before, _SECRET_WORDS),
        "example_words": count_matches(F.concat_ws(" ", before, after), _EXAMPLE_WORDS),
        "assigned": count_matches(before, r"""[=:] ?["']?$"""),
        "in_url": count_matches(before, r"://[^\s/]+:$"),
    }


def _tree_to_sql(lines: Iterator[str], columns: list[str]) -> str:
    """Compile MLlib's ``If (feature 3 <= 0.5)``, ``Else`` and ``Predict: 1.0`` lines to SQL."""
    node_type, *tokens = next(lines).strip().rstrip(")").split()
    if node_type == "Predict:":
        return str(int(float(tokens[0])))
    _, feature, _, threshold = tokens
    left_sql = _tree_to_sql(lines, columns)
    next(lines)
    return f"if({columns[int(feature)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, columns)})"
