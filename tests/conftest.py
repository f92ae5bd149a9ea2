"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from aerotally.session import STARTUP_SETTINGS
from tests.support.awkward import generate_edge_case_rows
from tests.support.event_log import EventLog
from tests.support.tables import write_tables

# The tests run thousands of tiny plans, all too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> EventLog:
    """Return the Spark event log, which records read metrics for each task."""
    return EventLog(tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log) -> Iterator[SparkSession]:
    # A time zone with DST exposes any time arithmetic that depends on the session time zone.
    # Skew is measured in bytes, and the tests' hot keys are too small to detect if compressed.
    builder = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS | event_log.settings)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.shuffle.compress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    """Return the path to a dataset of a few hundred realistic orders and their searches."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a dataset of a few thousand realistic orders and their searches."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to edge-case tables with many nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a set of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that appends a data file to per-test tables and returns their folder."""
    return partial(write_tables, tmp_path / "source")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")
