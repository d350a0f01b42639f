"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from sunsift import Store, build_session
from sunsift.plans.setup import initialize_store
from tests.messy_tables import write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet():
    """Return the path to the sample fleet dataset: about 40 sites over 130 days."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a dataset of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["fleet", "messy", "shuffled", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    """Return a newly initialized store."""
    new_store = Store(spark, str(tmp_path / "store"))
    initialize_store(new_store)
    return new_store


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
