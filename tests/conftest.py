"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from larderwatch.session import build_session
from larderwatch.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Some tests simulate shuffle output loss far more often than it would occur on a cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Use a fractional-hour UTC offset to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, at a scale factor large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders, such as sf0.01.",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results_by_folder(spark, sample_dir, awkward_dir, empty_dir):
    """Run a query on all three data directories concurrently (barely slower than on one) and cache the results."""

    @cache
    def run_query(query):
        def collect_result(directory):
            return query(spark, directory).toArrow()

        with ThreadPoolExecutor() as pool:
            return {
                directory: pool.submit(collect_result, directory)
                for directory in (sample_dir, awkward_dir, empty_dir)
            }

    return run_query


@pytest.fixture
def result_of(results_by_folder, data_dir):
    """Return a function that gets a query's result on ``data_dir`` as an Arrow table."""
    return lambda query: results_by_folder(query)[data_dir].result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from space-separated column names and row tuples."""
    return lambda columns, rows: spark.createDataFrame(
        pa.table(list(zip(*rows)), columns.split())
    )
