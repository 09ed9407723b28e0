"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from lanelog.session import build_session
from lanelog.sources.dataset import TABLES
from tests.awkward import make_edge_case_tables
from tests.builders import write_data_folder

pytest.register_assert_rewrite("tests.support")

# The tests are too short-lived to benefit from the JVM's optimising JIT compiler.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch unintended shifts of local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the sample dataset of a few thousand events."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return the path to a dataset with ties, malformed rows, skewed keys and boundary values."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, [])
    )
