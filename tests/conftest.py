"""Shared fixtures for the Spark session and feed data directories."""

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopsignal.settings import SLICE_ROWS
from tests.helpers import InputDirectory, configured, write_feeds
from tests.odd_feeds import generate_edge_case_feeds

# The tests run many short queries, so the session is tuned for latency rather than throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms1g -Xmn400m "
    "-Djdk.lang.Process.launchMechanism=vfork"
)
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS if sys.platform == "linux" else "",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    # Use an unusual time zone to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample feeds, in sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(
        tmp_path_factory.mktemp("empty"),
        {feed: [] for feed in generate_edge_case_feeds()},
    )


@pytest.fixture
def inbox(tmp_path) -> InputDirectory:
    return InputDirectory(tmp_path / "input")


@pytest.fixture
def second_inbox(tmp_path) -> InputDirectory:
    return InputDirectory(tmp_path / "second_input")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tiny_slices(spark):
    """Force ordered scans to split even small keys, so that matches cross slice boundaries."""
    with configured(spark, {SLICE_ROWS: "3"}):
        yield
