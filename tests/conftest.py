"""Shared fixtures for the local Spark session and test data directories."""

import os

import pytest

from reelsift.session import get_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # AQE would coalesce small inputs into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the smallest generated catalogue."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small catalogue of edge cases: ties, duplicates, nulls and unusual strings."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))
