"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the schema of ``documents``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skilltide.llm import bpe, mixing
from skilltide.llm.exact_dedup import drop_exact_duplicates
from skilltide.llm.jaccard import drop_near_duplicates
from skilltide.llm.queries import (
    SOURCE_WEIGHTS,
    default_tokenizer_path,
    training_labels,
)
from skilltide.llm.toxicity import drop_toxic
from skilltide.session import build_session
from skilltide.sources.readers import repartition_if_small
from skilltide.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples.

    Classification uses only the text, so null ids and duplicate rows need no special handling.
    Null and empty texts are non-toxic, and all rows are kept if there are no labels. A score equal
    to the threshold counts as toxic.
    """
    return drop_toxic(repartition_if_small(docs), training_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null and empty texts are treated as equal. A row with a null id is kept only if all of its
    duplicates also have null ids. Identical rows are collapsed into one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match when the Jaccard similarity of their five-word shingles is at least 0.8. Texts
    with no words never match. A null or duplicate id alone never causes a row to be dropped, but
    rows with the same id and text are collapsed into one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by word count to weights of 5, 2 and 1, assigned round-robin.

    An upsampled document keeps its id and appears at most three times. The null source is ordered
    last, and sources with no words are excluded.
    """
    return mixing.mix_sources(docs, mixing.round_robin_weights(*SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, returning its ``token_ids`` and their decoded ``text``.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    return bpe.encode(docs, default_tokenizer_path(), and_decode=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Texts are never truncated. Extra columns are passed through up to the last stage regardless of
    their names, and empty input produces empty output.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded corpus")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
