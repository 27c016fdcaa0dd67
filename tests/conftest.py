import os
from pathlib import Path

import pytest

from callcast.runtime import build_session
from tests.awkward import write_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with shuffle partition coalescing disabled and a time zone that the test data does not use."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def coalescing(spark):
    """Enable AQE coalescing of small shuffle partitions, which is Spark's default."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        yield


@pytest.fixture(scope="session")
def small_data():
    """Return the path to a dataset of about 1,500 calls with their feed, outcomes and scores."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """Return the path to a dataset of about 15,000 calls, enough for stable model quality metrics."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
