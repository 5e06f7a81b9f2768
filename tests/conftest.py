"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from inningscast.operators.joins import BROADCAST_CONFIG_KEY
from inningscast.session import build_session, override_settings
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset with a few hundred innings."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to a sample dataset with a few dozen innings."""
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return the path to small synthetic tables with hot keys, nulls, duplicates and corrupt text."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcast joins so that every lookup uses the large-table code path."""
    broadcast_thresholds = {
        BROADCAST_CONFIG_KEY: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with override_settings(spark, broadcast_thresholds):
        yield


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
