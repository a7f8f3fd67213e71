"""Shared pytest fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from starforge import Warehouse, build_session
from tests.helpers import NO_BROADCASTS, create_sql_connection, with_settings
from tests.odd_tables import write_edge_case_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_START_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:+IgnoreUnrecognizedVMOptions",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare the queries with their SQL on this folder instead"
    )
    parser.addoption(
        "--setting", action="append", default=[], help="a Spark setting, as key=value"
    )


@pytest.fixture(scope="session")
def spark(request):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and daylight saving expose any accidental use of local time.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(FAST_START_JVM_OPTIONS),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            **dict(
                setting.split("=", 1)
                for setting in request.config.getoption("--setting", [])
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(request, data_dir, tmp_path_factory) -> str:
    """Return the ``--tables`` directory, or the smallest dataset with edge-case rows added."""
    tables_dir = request.config.getoption("--tables", None)
    return tables_dir or write_edge_case_tables(
        data_dir / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def odd_sql(odd_dir):
    return create_sql_connection(odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins for all lookup tables."""
    with with_settings(spark, NO_BROADCASTS):
        yield
