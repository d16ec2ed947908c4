"""Tests for column expressions on inputs where regex and SQL dialects differ."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skilltide.functions.dates import utc_date
from skilltide.functions.json_values import strict_cast
from skilltide.functions.keys import presented_digest
from skilltide.functions.roles import RoleRules
from skilltide.functions.text import contains_pattern, escape_pattern, readable_size
from skilltide.functions.vocabulary import Vocabulary
from skilltide.sources.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, TIMESTAMP
from tests.support import at, has_whole_word, iso_date, collect_dicts


def evaluate(spark, expression, values) -> dict:
    """Apply ``expression`` to each of ``values`` and return a dict of results keyed by input."""
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    results = collect_dicts(df.withColumn("result", expression(F.col("value"))))
    return {row["value"]: row["result"] for row in results}


def test_first_matching_rule_determines_role(spark):
    expected = {
        "Senior Data Engineer": "data engineer",
        "MLOps Data Engineer": "data engineer",
        "MACHINE LEARNING LEAD": "ml engineer",
        "Analytics Engineer": "data analyst",
        "Frontend Software Engineer": "backend engineer",
        "Swedish Translator": "backend engineer",
        "Front End Developer": "frontend engineer",
        "Data Platform Engineer": "devops",
        "Fullstack Developer": "fullstack",
        "Full🚀Stack": "fullstack",
        "back\rend": "backend engineer",
        "back\u2028end": "backend engineer",
        "back\nend": "other",
        "Data\xa0Engineer": "other",
        "Site Reliability Engineer": "other",
        "": "other",
    }
    assert evaluate(spark, RoleRules().classify, expected) == expected
    assert evaluate(spark, RoleRules(()).classify, ["SRE"]) == {"SRE": "other"}


def test_skills_match_whole_words_in_vocabulary_order(spark):
    expected = {
        "SQL and Python daily.": ["python", "sql"],
        "PySpark on PostgreSQL.": ["pyspark"],
        "Node.js,JavaScript/React": ["react", "javascript", "node"],
        "Own go-to-market.": ["go"],
        "<b>AWS</b> and Power BI.": ["aws", "power bi"],
        "Docker docker DOCKER": ["docker"],
        "scikit-learn, scikit learn": ["scikit-learn"],
        "go\u0301": ["go"],
        "🚀go🚀": ["go"],
        "filler " * 50_000 + "rust": ["rust"],
        "Golang, NoSQL, python3, power  bi, power\xa0bi": [],
        "égo go² 用go写 go_x 𝐀go go𝐀 𝟘go": [],
        "": [],
        None: [],
    }
    assert evaluate(spark, Vocabulary().found_in, expected) == expected
    has_any_skill = {text: bool(skills) for text, skills in expected.items()}
    assert evaluate(spark, Vocabulary().any_in, expected) == has_any_skill
    assert evaluate(spark, Vocabulary(()).found_in, ["go"]) == {"go": []}


@pytest.mark.parametrize("shortest", [0, 1, 2])
def test_random_vocabulary_matches_reference_search(spark, shortest):
    rng = random.Random(shortest)
    alphabet = "aabé  +.\\]^-&_🚀𝐀"
    terms = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(shortest, 4))) for _ in range(200)}
    )
    texts = ["".join(rng.choices(alphabet, k=30)) for _ in range(300)]
    expected = {
        text: [term for term in terms if has_whole_word(text, term)] for text in texts
    }
    assert evaluate(spark, Vocabulary(tuple(terms)).found_in, texts) == expected


def test_contains_pattern_supports_wildcards_and_escapes(spark):
    expected = {
        "ENGINEER": True,
        "": True,
        "d_ta%er": True,
        "da\\ta": True,
        "%" * 200 + "x": False,
        "data\\_": False,
        "data\\%": False,
        "data\\": False,
        "data.engineer": False,
        " data": False,
    }
    role = F.lit("Data Engineer")
    assert (
        evaluate(spark, lambda pattern: contains_pattern(role, pattern), expected)
        == expected
    )


def test_escaped_pattern_matches_literally(spark):
    pattern = F.lit(escape_pattern("a_%\\"))
    expected = {"xA_%\\y": True, "ab%\\": False, "a_b\\": False}
    assert (
        evaluate(spark, lambda text: contains_pattern(text, pattern), expected)
        == expected
    )


def test_key_digest_strips_only_surrounding_whitespace(spark):
    # Synthetic keys, padded with every character that could be treated as whitespace.
    keys = [
        f"{chr(code_point)} a b{chr(code_point)}" for code_point in range(1, 0x3001)
    ] + ["", "\ufeffa"]
    expected = {key: hashlib.sha256(key.strip().encode()).hexdigest() for key in keys}
    assert evaluate(spark, presented_digest, [*keys, None]) == {**expected, None: None}


def test_readable_size_changes_unit_at_10240(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        100 * 1024**4: "100 TB",
        20000 * 1024**4: "20000 TB",
    }
    assert evaluate(spark, readable_size, expected) == expected


def test_timestamps_convert_to_utc_dates(spark):
    expected = {
        at("2024-02-05T23:59:59.999999"): iso_date("2024-02-05"),
        at("2024-02-06T00:00:00"): iso_date("2024-02-06"),
        at("1969-12-31T23:59:59.999999"): iso_date("1969-12-31"),
        at("9999-12-30T23:59:59.999999"): iso_date("9999-12-30"),
    }
    assert evaluate(spark, utc_date, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (STRING, {'""': "", '"7"': "7", "7": None, "null": None, '["a"]': None}),
        (BOOLEAN, {"false": False, '"true"': None, "1": None}),
        (INT, {"-2147483648": -(2**31), "2147483648": None}),
        (INT, {"7.0": None, '"7"': None, "true": None}),
        (BIGINT, {"2147483648": 2**31, "9223372036854775808": None, "1e3": None}),
        (
            DATE,
            {
                '"2024-02-29"': iso_date("2024-02-29"),
                '"2023-02-29"': None,
                '"2024-2-9"': None,
            },
        ),
        (
            DATE,
            {'"2024-02-01T00:00:00Z"': None, '"2024-02-01\\n"': None, "20240201": None},
        ),
        (
            TIMESTAMP,
            {
                '"2024-01-30T23:30:00.5-05:00"': at("2024-01-31T04:30:00.5"),
                '"2024-01-30T12:15Z"': at("2024-01-30T12:15"),
                '"2024-01-30T12:00:00+0530"': at("2024-01-30T06:30"),
                '"2024-01-30T12:00:00"': None,
                '"2024-01-30T25:00:00Z"': None,
                "1706616000": None,
            },
        ),
    ],
)
def test_strict_cast_does_not_coerce_json_values(spark, data_type, expected):
    assert (
        evaluate(spark, lambda text: strict_cast(text, data_type), expected) == expected
    )
