"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skilltide.operators.joins import BROADCAST_SETTING
from skilltide.session import build_session, overriding
from skilltide.sources import staging
from skilltide.sources.schemas import Grain
from skilltide.sources.store import Store
from tests.support import write_tables


@pytest.fixture(scope="session")
def session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many short jobs, for which the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session) -> Iterator[SparkSession]:
    """Yield the session with a large, fractional-hour UTC offset to expose time zone bugs."""
    with overriding(session, {"spark.sql.session.timeZone": "Pacific/Marquesas"}):
        yield session


@pytest.fixture
def nothing_is_broadcast(spark) -> Iterator[None]:
    """Disable broadcast joins, so every join runs as if both sides were large."""
    with overriding(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def broadcast_sizes(spark, monkeypatch) -> Iterator[list[int]]:
    """Record the size in bytes of each explicit broadcast, with automatic broadcasts disabled."""
    original_broadcast, sizes = F.broadcast, []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: sizes.append(df.toArrow().nbytes) or original_broadcast(df),
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield sizes


@pytest.fixture
def check_each(subtests) -> Callable[[Callable[[str], None], Iterable[str]], None]:
    """Run query checks concurrently as subtests, since one small query barely uses a core."""

    def run_checks(check: Callable[[str], None], names: Iterable[str]) -> None:
        with ThreadPoolExecutor(6) as pool:
            for name, future in [(name, pool.submit(check, name)) for name in names]:
                with subtests.test(name):
                    future.result()

    return run_checks


@pytest.fixture
def store_with(spark, tmp_path_factory) -> Callable[..., Store]:
    """Return a factory that builds a store from a mapping of tables to rows."""

    def build_store(tables: dict | None = None, grain: Grain = Grain.DAY) -> Store:
        base_dir = tmp_path_factory.mktemp("store")
        store = Store(spark, str(base_dir / "store"), grain)
        if tables:
            store.import_tables(write_tables(base_dir / "source", tables), tables)
        return store

    return build_store


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_after_tables(monkeypatch):
    """Return a context manager that crashes a job after it publishes a given number of tables."""

    @contextmanager
    def crash_after(num_tables: int):
        original_publish = staging._publish
        remaining = iter(range(num_tables))

        def publish_or_crash(*args):
            if next(remaining, None) is None:
                raise SimulatedCrash("stopped on purpose")
            original_publish(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(staging, "_publish", publish_or_crash)
            yield

    return crash_after
