"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the sample data directory."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.tables import SCHEMAS, generate_edge_case_tables, write_tables
from tiermill import scratch
from tiermill.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session configured to expose time zone and partitioning bugs.

    The time zone observes daylight saving time, and shuffle partition coalescing is disabled so
    that even a tiny group is split across several tasks.
    """
    session = get_session(
        "tiermill tests",
        master="local[4]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch.released(session):
        yield session


@pytest.fixture
def wide_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a shuffle partition count typical of a small cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, which are large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with an empty table for each schema."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def all_dirs(sample_dir: str, awkward_dir: str, empty_dir: str) -> list[str]:
    """Return the sample, edge-case and empty data directories."""
    return [sample_dir, awkward_dir, empty_dir]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> pytest.LogCaptureFixture:
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="tiermill")
    return caplog
