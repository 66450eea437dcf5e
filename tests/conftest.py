from __future__ import annotations

import os
from pathlib import Path

import pytest

from lendhouse.session import build_session
from lendhouse.sources.source import FolderSource
from lendhouse.warehouse.layout import Warehouse
from tests.support.frames import settings, write_data_dir
from tests.support.messy_bank import generate_messy_bank
from tests.support.small_bank import SMALL_BANK


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with task retries and a DST time zone, which exposes any time zone dependence."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    with build_session("local[4,2]", options) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so that small test tables exercise the large-table code paths."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def in_sixteen_tasks(spark, as_if_large):
    """Use 16 shuffle partitions and disable AQE coalescing so that partition skew can be measured."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("messy"), generate_messy_bank(seed=7))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source_with(spark, tmp_path_factory):
    """Return a factory that builds a source from `SMALL_BANK`, with keyword arguments overriding its tables."""

    def create_source(**tables):
        return FolderSource(
            spark,
            write_data_dir(tmp_path_factory.mktemp("source"), SMALL_BANK | tables),
        )

    return create_source


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
