"""The skill vocabulary and whole-word matching of its terms."""

import json
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from skilltide.functions.text import WORD_CHARACTER

# Default tracked skills, in reporting order. A skill_terms table overrides them.
DEFAULT_TERMS = (
    "python",
    "sql",
    "spark",
    "kafka",
    "airflow",
    "dbt",
    "aws",
    "gcp",
    "azure",
    "docker",
    "kubernetes",
    "terraform",
    "pandas",
    "numpy",
    "scikit-learn",
    "tensorflow",
    "pytorch",
    "react",
    "typescript",
    "javascript",
    "java",
    "scala",
    "go",
    "rust",
    "postgres",
    "mysql",
    "mongodb",
    "redis",
    "elasticsearch",
    "fastapi",
    "django",
    "flask",
    "node",
    "graphql",
    "tableau",
    "power bi",
    "looker",
    "snowflake",
    "databricks",
    "mlflow",
    "pyspark",
    "hadoop",
)


@dataclass(frozen=True)
class Vocabulary:
    """Literal lowercase terms that are matched as whole words.

    The terms are compiled into one regular expression, so text is scanned once regardless of their
    number. For thousands of terms or for synonyms, see :mod:`skilltide.operators.custom_terms`.
    """

    terms: tuple[str, ...] = DEFAULT_TERMS

    def as_array(self) -> Column:
        """Return all terms, in order, as a constant array column.

        The terms are sent as a single JSON string to avoid one JVM call per term.
        """
        return F.from_json(F.lit(json.dumps(self.terms)), "array<string>")

    def found_in(self, text: Column | str) -> Column:
        """Return the distinct terms in ``text`` in vocabulary order; empty for null input."""
        normalized = searchable_text(text)
        matches = [
            F.regexp_extract_all(normalized, F.lit(_whole_word_pattern(group)), 1)
            for group in _group_non_conflicting_terms(self.terms)
        ]
        return (
            F.array_intersect(self.as_array(), F.concat(*matches))
            if matches
            else self.as_array()
        )

    def any_in(self, text: Column | str) -> Column:
        """Check whether ``text`` contains any term, stopping at the first match."""
        if not self.terms:
            return F.lit(False)
        return searchable_text(text).rlike(_whole_word_pattern(self.terms))


def searchable_text(text: Column | str) -> Column:
    """Lowercase the text and prepend a space so that a separator precedes every word."""
    return F.concat(F.lit(" "), F.coalesce(F.lower(text), F.lit("")))


def _group_non_conflicting_terms(terms: Collection[str]) -> list[list[str]]:
    """Group terms so that no two in a group can match at the same position.

    A regex scan captures one term per position, so ``power`` and ``power bi`` need separate scans.
    Most vocabularies have no such conflicts and form a single group.
    """
    term_set = set(terms)
    groups = defaultdict(list)
    for term in terms:
        prefixes = [
            term[: separator.start()]
            for separator in re.finditer(r"\W", term, re.ASCII)
        ]
        groups[len(term_set.intersection(prefixes))].append(term)
    return list(groups.values())


def _whole_word_pattern(terms: Collection[str]) -> str:
    """Build a regex that matches the separator before a term and captures the term in a lookahead.

    The term is not consumed, so matches may overlap. Cheap checks run first: the separator must not
    be an ASCII word character, and the next two characters must be able to start a term. Unicode
    word boundaries are checked only after a term matches. The lookbehind spans up to two characters
    because Java represents letters above U+FFFF as surrogate pairs.
    """
    prefix_pattern = "".join(
        f"[{re.escape(''.join(sorted(set(characters))))}]"
        for characters in zip(*(term[:2] for term in terms))
    )
    term_pattern = f"({_build_trie_pattern(set(terms))})(?!{WORD_CHARACTER})"
    return rf"\W(?={prefix_pattern})(?={term_pattern})(?<!{WORD_CHARACTER}{{1,2}})"


def _build_trie_pattern(terms: set[str]) -> str:
    """Build a trie-based alternation of ``terms`` so that common prefixes are matched only once."""
    if len(terms) == 1:
        return re.escape(*terms)
    suffixes = defaultdict(set)
    for term in terms:
        suffixes[term[:1]].add(term[1:])
    branches = [
        re.escape(char) + _build_trie_pattern(suffixes[char])
        for char in sorted(suffixes)
    ]
    return f"(?:{'|'.join(branches)})"
