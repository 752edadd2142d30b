"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewright.session import BROADCAST_BYTES_KEY, build_session
from tablewright.sources.warehouse import Warehouse
from tests.odd_tables import write_empty_tables, write_flat_tables, write_odd_tables


def get_sample_dir(scale_factor: str) -> Path:
    """Return the sample data directory for a scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Suites that import this fixture share the active SparkContext, so they must use the same directories.
    base_dir = tmp_path_factory.getbasetemp()
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of sample data small enough for any test to collect to the driver."""
    return str(get_sample_dir("sf0.01"))


@pytest.fixture(scope="session", params=["sample", "odd", "flat", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    sample_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Parametrize a test over sample data, edge-case values, a single repeated row and empty tables."""
    if request.param == "sample":
        return sample_dir
    output_dir = tmp_path_factory.mktemp(request.param)
    write_tables = {
        "odd": write_odd_tables,
        "flat": write_flat_tables,
        "empty": write_empty_tables,
    }[request.param]
    write_tables(get_sample_dir("sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test with the default join settings, then again with broadcast joins disabled."""
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_BYTES_KEY, "0")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset(BROADCAST_BYTES_KEY)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
