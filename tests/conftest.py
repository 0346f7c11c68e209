"""Shared fixtures. The TEST_DATA_DIR environment variable points to the sample tables."""

import os

import pytest

from tests.samples import write_edge_case_tables
from tests.support import write_tables
from vereda.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are executed like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
