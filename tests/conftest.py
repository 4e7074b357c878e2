"""Shared fixtures: the Spark session and the data folders used by query tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hushroute.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import DataFolder

BUILT = "built"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default=BUILT,
        help=f"folders under TEST_DATA_DIR to check the queries on; '{BUILT}' is made by the tests",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "hushroute-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Query planning and compilation dominate the runtime on tables this small.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            # Use a large UTC offset to expose dates mistakenly computed in the session time zone.
            "spark.sql.session.timeZone": "Asia/Seoul",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_tables(tmp_path_factory: pytest.TempPathFactory) -> DataFolder:
    folder = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(folder)
    return DataFolder(str(folder))


@pytest.fixture(scope="session")
def data(request: pytest.FixtureRequest, built_tables: DataFolder) -> DataFolder:
    if request.param == BUILT:
        return built_tables
    return DataFolder.given(request.param)
