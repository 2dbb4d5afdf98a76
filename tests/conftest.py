"""Shared fixtures: the Spark session, the sample data directory, and a small synthetic market."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.market import MarketFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session tuned for many short queries.

    The session time zone deliberately observes daylight saving time, because no result may depend on the time zone.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def market(spark, tmp_path) -> MarketFixture:
    return MarketFixture(spark, tmp_path)
