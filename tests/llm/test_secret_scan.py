"""Tests for secret scanning and random forest false-positive filtering. All credentials are fake."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from skilltide.llm import secret_scan
from skilltide.llm.secret_scan import (
    SecretForest,
    find_candidates,
    scan_secrets,
    train_forest,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_tuples

ALPHABET = string.ascii_letters + string.digits
FILE_SCHEMA = "doc_id long, path string, text string"
FINDING_SCHEMA = (
    "path string, candidate string, before string, after string, is_secret boolean"
)


def make_labelled_files(seed: int, count: int) -> list[tuple]:
    """Generate files with one candidate each, classifiable only by its value, variable name or path."""
    rng, files = random.Random(seed), []
    for doc_id in range(count):
        token = "7" + "".join(rng.choices(ALPHABET, k=rng.randint(18, 40)))
        placeholder = "_".join(
            rng.choices(["your", "api", "key", "here", "example", "token"], k=5)
        )
        name = rng.choice(["api_key", "password", "auth_token"])
        path = rng.choice([".env", "app.py"])
        cases = [(path, name, token, True)] * 2 + [(path, name, placeholder, False)]
        cases += [
            (path, "checksum", token, False),
            ("tests/data.py", name, token, False),
        ]
        path, name, value, is_secret = rng.choice(cases)
        files.append(
            (doc_id, path, f'Line {doc_id}.\n{name} = "{value}"\nThe end.', is_secret)
        )
    return files


def test_finds_candidates_at_correct_offsets(spark):
    values = [
        "made-up-0123456789",
        "madeUpCamelCaseName",
        "pass!word",
        "bare!value",
        "url!pass",
    ]
    values.append("bWFkZSB1cA==\nbWFkZSB1cA==\n")
    text = "🙂 {} averylongbutplainword {} a: '{}' PWD={} db://me:{}@host "
    text = (text + "-----BEGIN PRIVATE KEY-----\n{}-").format(*values)
    candidates = find_candidates(table(spark, [(1, "", text)], FILE_SCHEMA))
    assert collect_tuples(candidates, "start", "candidate") == [
        (text.index(value), value) for value in values
    ]


def test_candidates_and_contexts_match_reference_regex_search(spark):
    regex = pytest.importorskip("regex")
    rng = random.Random(0)
    fragments = [
        "MADE_UP_NAME_NUMBER_2",
        "='short!'",
        ":secret@",
        "pwd=",
        " ",
        "🙂",
        "some words " * 5,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(60)] + [
        ":secret@" * 20
    ]
    expected = [
        (
            n,
            match.start(),
            match[0],
            text[: match.start()][-48:],
            text[match.end() :][:48],
        )
        for n, text in enumerate(texts)
        for match in regex.finditer(secret_scan._CANDIDATE, text)
    ]
    files = table(spark, [(n, None, text) for n, text in enumerate(texts)], FILE_SCHEMA)
    assert collect_tuples(find_candidates(files).drop("path")) == expected


def test_variable_name_is_used_as_context_even_when_it_is_a_candidate(spark):
    rng = random.Random(0)

    def make_files(names: list[str]) -> list[tuple]:
        values = (
            "7" + "".join(rng.choices(ALPHABET, k=30)) for _ in range(50 * len(names))
        )
        assignments = zip(names * 50, values)
        return [
            (n, ".env", name + value, len(name))
            for n, (name, value) in enumerate(assignments)
        ]

    schema = f"{FILE_SCHEMA}, start long"
    train_names = [
        "DB2_ADMIN_PASSWORD=",
        'serviceAuthToken = "',
        "ARCHIVE_SHA256_SUM=",
        'checksum = "',
    ]
    train_df = table(spark, make_files(train_names), schema)
    forest = train_forest(
        secret_scan.label_candidates(train_df, train_df.filter("doc_id % 4 < 2"))
    )
    unseen_names = [
        "OAUTH2_CLIENT_SECRET=",
        "S3_SECRET_ACCESS_KEY=",
        'githubAccessToken = "',
    ]
    test_rows = make_files([*unseen_names, "IMAGE_LAYER_MD5_CHECKSUM="])
    findings = scan_secrets(table(spark, test_rows, schema), forest).filter("is_secret")
    assert collect_tuples(findings, "doc_id", "start") == [
        (n, start) for n, *_, start in test_rows if n % 4 < 3
    ]


def test_forest_filters_false_positives_in_held_out_files(spark, capsys):
    train_df = table(
        spark, make_labelled_files(0, 600), f"{FILE_SCHEMA}, is_secret boolean"
    )
    forest = train_forest(
        find_candidates(train_df).join(train_df.drop("path"), "doc_id")
    )
    test_rows = make_labelled_files(1, 300)
    findings = scan_secrets(table(spark, test_rows, FILE_SCHEMA), forest)
    predictions = collect_tuples(findings, "doc_id", "is_secret")
    assert (
        sum(
            prediction[1] == row[3]
            for prediction, row in zip(predictions, test_rows, strict=True)
        )
        >= 294
    )
    findings.explain()
    assert not re.search("Python|Arrow|UDF", capsys.readouterr().out)


def test_tree_to_sql_matches_model_predictions(spark):
    df = spark.range(500).select(F.randn(1).alias("x"), (F.randn(2) / 1e5).alias("y"))
    df = df.withColumn("label", (F.col("x") * F.col("y") > 0).cast("double"))
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)
    [tree] = RandomForestClassifier(numTrees=1, seed=0).fit(df).trees
    sql = secret_scan._tree_to_sql(
        iter(tree.toDebugString.splitlines()[1:]), ["x", "y"]
    )
    assert tree.transform(df).filter(f"prediction != {sql}").isEmpty()


@pytest.mark.parametrize(
    ("labels", "vote"), [([], "1"), ([None], "1"), ([False, False], "0")]
)
def test_single_class_or_missing_labels_produce_constant_forest(spark, labels, vote):
    findings = table(
        spark, [(None, None, None, None, label) for label in labels], FINDING_SCHEMA
    )
    assert train_forest(
        with_conflicting_columns(findings, "label", "length")
    ).trees == (vote,)


def test_scan_handles_edge_case_rows_and_flags_tied_votes_as_secrets(spark):
    value = "made-up-0123456789"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, None, value),
        (3, "a", value),
        (3, "a", value),
    ]
    rows += [
        (4, "a", "word " * 400_000 + value),
        (5, "a", "x" * 10**6),
        (6, "a", "x1" * 10**5),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, FILE_SCHEMA), "candidate", "row", "length", "score"
    )
    findings = scan_secrets(
        docs, SecretForest(("1", "if(repeat_transitions > 0.5, 1, 0)"))
    )
    spans = [(None, 0, 18), (3, 0, 18), (3, 0, 18), (4, 2_000_000, 18), (6, 0, 200_000)]
    expected = [(*span, 0.5, True) for span in spans]
    assert (
        collect_tuples(findings, "doc_id", "start", "length", "score", "is_secret")
        == expected
    )
    assert scan_secrets(docs.limit(0), SecretForest(("1",))).isEmpty()
