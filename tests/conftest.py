"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os

import pytest

from pagetide.session import build_session
from pagetide.sources.inputs import INPUT_SCHEMAS
from pagetide.streaming.runner import StreamRunner
from tests.building import settings, write_inputs
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """A Spark session with a fractional-hour UTC offset, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            # Share the codegen cache across tests and their streaming queries.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "3g",
            # The inputs are too small to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms1g"
            ),
        },
    )
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to exercise the salted and shuffle join paths."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles keep all their partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def location(tmp_path) -> str:
    """A fresh temporary path for tables."""
    return str(tmp_path / "tables")


@pytest.fixture
def runner(tmp_path) -> StreamRunner:
    """A runner whose queries process all available input and then terminate."""
    return StreamRunner(str(tmp_path / "progress"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to sample tables with a few thousand events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to sample tables with enough events to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Path to the tables built by ``make_edge_case_tables``."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Path to a full set of empty input tables."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )
