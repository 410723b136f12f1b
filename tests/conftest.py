"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimdesk.session import create_session
from claimdesk.sinks.warehouse import Warehouse
from claimdesk.sources.landing import SCHEMAS
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import append_landing_files


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with deliberately adverse settings: a non-local time zone and partition type inference."""
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "true",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("claimdesk-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_landing_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return append_landing_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(params=["awkward", "small_sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case tables and the small sample."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
