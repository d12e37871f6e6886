"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barloom.session import MIN_SPLIT_ROWS, build_session
from tests import odd_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # This session runs thousands of small jobs, and their UI history is not needed.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        # Prevent workers from importing the package from the working directory, which would fail on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Many tests generate the same code, and compiling it takes longer than running it.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_dataset_path(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR") or pytest.fail(
        f"Set TEST_DATA_DIR to the folder that holds {name}"
    )
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture
def hot_series(spark) -> Iterator[None]:
    """Lower the split threshold so that even small tables use the skew-handling plan."""
    with settings(spark, {MIN_SPLIT_ROWS.key: 20}):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample tables with the default plan and the edge-case tables with the skew-handling plan."""
    if request.param == "odd":
        request.getfixturevalue("hot_series")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
