"""Shared fixtures. `TEST_DATA_DIR` must name the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from reviewmill.operators.joins import BROADCAST_BYTES_KEY
from reviewmill.session import build_session
from reviewmill.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_datasets
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to realistic raw datasets."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to realistic raw datasets ten times the size of `sample`."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to raw datasets that consist of edge cases."""
    return write_datasets(tmp_path_factory.mktemp("awkward"), make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to empty raw datasets."""
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def large_lookups(configure):
    """Makes all but the tiniest lookups count as too large to broadcast."""
    configure(BROADCAST_BYTES_KEY, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
