"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from quotemill.operators.skew import BROADCAST_KEYS_SETTING, ROWS_PER_SPLIT_SETTING
from quotemill.runtime import build_session
from tests.samples import EdgeCaseFeed, write_tables

TINY_LIMIT = 25


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow each task to fail once, so that tests can exercise task retries.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows-per-split and broadcast thresholds so that small inputs exceed them."""
    for setting in (ROWS_PER_SPLIT_SETTING, BROADCAST_KEYS_SETTING):
        spark.conf.set(setting, TINY_LIMIT)
    yield TINY_LIMIT
    for setting in (ROWS_PER_SPLIT_SETTING, BROADCAST_KEYS_SETTING):
        spark.conf.unset(setting)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def usual_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseFeed(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
