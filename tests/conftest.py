"""Shared fixtures for the Spark session and sample data directory."""

import os
from pathlib import Path

import pytest

from cupel.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone to verify that results are time zone independent."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Skipping checksum files halves the subprocesses Hadoop spawns to write a local table.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("cupel-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
