"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests import samples
from tierwise import build_session

settings.register_profile(
    "spark",
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic cluster retries."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so small inputs span several partitions, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("awkward")
    samples.write_edge_case_archive(input_dir)
    return samples.write_inputs(input_dir, *samples.make_edge_case_inputs())


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    """Write inputs with one blank sheet row and one update that has only a customer id."""
    return samples.write_inputs(
        tmp_path_factory.mktemp("blank"), [{}], [{"customer_id": 1}]
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_inputs(tmp_path_factory.mktemp("empty"), [], [], [])
