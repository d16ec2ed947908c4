"""Join-based skill matching for vocabularies of any size, with overlapping terms and synonyms.

When a term matches on word boundaries, each of its tokens is also a token of the text. Each term
is therefore indexed by its longest token, its *anchor*, which is the join key against the tokens
of the postings. A term equal to its anchor is matched by the join alone. Any other term, such as
``power bi`` or ``c++``, is then checked by regex in the few texts that contain its anchor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.functions.roles import RoleRules
from skilltide.functions.text import SEPARATOR, WORD_CHARACTER
from skilltide.functions.vocabulary import searchable_text
from skilltide.operators.joins import fits_broadcast
from skilltide.operators.tagging import mentions


def find_skills(
    postings: DataFrame, custom_terms: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the id, ``extra_cols`` and ``skills`` of each posting with at least one match."""
    terms = _with_anchor_tokens(custom_terms)
    texts = postings.select(
        "external_id", *extra_cols, searchable_text("description").alias("text")
    )
    # The leading space gives every text an empty token, the anchor of terms such as "++".
    distinct_tokens = F.array_distinct(F.split("text", f"{SEPARATOR}+"))
    posting_tokens = texts.withColumn("anchor", F.explode(distinct_tokens))
    if fits_broadcast(terms):
        candidates = posting_tokens.join(F.broadcast(terms), "anchor")
    else:
        # Shuffle tokens without the full text. AQE splits partitions skewed by common tokens.
        anchor_matches = posting_tokens.select("external_id", "anchor").join(
            terms, "anchor"
        )
        candidates = anchor_matches.join(texts, "external_id")
    is_match = (F.col("term") == F.col("anchor")) | (
        F.contains("text", "term") & F.regexp_like("text", "pattern")
    )
    skills = F.collect_set("skill").alias("skills")
    return candidates.filter(is_match).groupBy("external_id", *extra_cols).agg(skills)


def count_custom_skills(
    jobs: DataFrame, custom_terms: DataFrame, rules: RoleRules
) -> DataFrame:
    """Count stored postings by custom skill, role and first-seen day, each once per skill."""
    postings = jobs.dropna(subset=["scraped_at"]).withColumns(
        {"role": rules.classify("title"), "day": F.col("scraped_at")}
    )
    tagged = find_skills(postings, custom_terms, "role", "day")
    return mentions(tagged).groupBy("skill", "role", "day").count()


def _with_anchor_tokens(custom_terms: DataFrame) -> DataFrame:
    term = F.lower("term")
    tokens = F.split(term, SEPARATOR)
    by_length = F.transform(
        tokens, lambda token: F.struct(F.length(token), token.alias("run"))
    )
    escaped_term = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    return custom_terms.filter((F.col("term") != "") & (F.col("skill") != "")).select(
        term.alias("term"),
        "skill",
        F.array_max(by_length)["run"].alias("anchor"),
        F.concat(F.lit(SEPARATOR), escaped_term, F.lit(f"(?!{WORD_CHARACTER})")).alias(
            "pattern"
        ),
    )
