"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridemill.operators import frames
from ridemill.plans.warehouse.refresh import refresh_warehouse
from ridemill.session import get_or_create_session
from ridemill.sources import tables
from tests.making import make_edge_case_tables, make_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes accidental conversions of timezone-naive trip timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds the sample data folders"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return make_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return make_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse(spark, awkward, tmp_path_factory) -> str:
    """Build a warehouse from the edge-case dataset and return its path."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    refresh_warehouse(spark, awkward, warehouse_dir)
    return warehouse_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    """Disable size-based broadcasting so that jobs use their code paths for large data."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
