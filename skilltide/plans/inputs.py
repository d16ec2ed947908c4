"""Reference time, input readers and working copies shared by the predefined queries."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skilltide.operators.tagging import Tagger
from skilltide.session import run_concurrently
from skilltide.sources.dictionaries import load_role_rules, load_vocabulary
from skilltide.sources.readers import read_table, repartition_if_small
from skilltide.sources.schemas import DEFAULT_GRAIN, FEED_PAGES, JOBS, Grain, Table
from skilltide.sources.store import Store
from skilltide.workspace import new_scratch_path

# Default reference time for queries, fixed so that results are reproducible.
NOW = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)
TODAY = NOW.date()


def load_tagger(spark: SparkSession, folder: str) -> Tagger:
    """Load the vocabulary and role rules from ``folder``, using defaults for any missing."""
    loaders = (load_vocabulary, load_role_rules)
    return Tagger(
        *run_concurrently(spark, lambda loader: loader(spark, folder), loaders)
    )


def read_pages(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Read the feed pages, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(read_table(spark, folder, FEED_PAGES, since))


def read_postings(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Read the stored postings, repartitioning small inputs so that text search uses all cores."""
    return repartition_if_small(read_table(spark, folder, JOBS, since))


def create_empty_store(spark: SparkSession, grain: Grain = DEFAULT_GRAIN) -> Store:
    """Create an empty store in the shared scratch folder."""
    return Store(spark, new_scratch_path(spark, "store"), grain)


def create_working_copy(
    spark: SparkSession, folder: str, *tables: Table, grain: Grain = DEFAULT_GRAIN
) -> Store:
    """Create a store in the shared scratch folder and copy ``tables`` into it."""
    store = create_empty_store(spark, grain)
    store.import_tables(folder, tables)
    return store
