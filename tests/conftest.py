import os
from pathlib import Path

import pytest

from tablewright.session import build_session, create_report_df
from tablewright.warehouse import Database
from tests.awkward_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "test")


@pytest.fixture
def table(database):
    return database["target"]


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_report_df(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def test_data():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, test_data):
    """Return the path to the smallest shop dataset, with skew, duplicates and edge cases added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(test_data / "sf0.001", output_dir)
    return str(output_dir)
