"""Shared Spark session and test fixtures. ``TEST_DATA_DIR`` points to the directory of sample tables."""

import os

import pytest
from pyspark.sql import SparkSession

from riskflow.runtime import CHECKPOINT_SETTING
from tests.awkward_tables import write_edge_case_tables
from tests.support import SMALL_BLOCK_CONF

# On a local disk, Spark's default checkpoint file manager spawns several processes per checkpoint file.
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared session, with a large, fractional-hour UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.streaming.checkpointFileManagerClass", _LOCAL_FILE_MANAGER)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def set_value(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_value
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_blocks(configure):
    for key, value in SMALL_BLOCK_CONF.items():
        configure(key, value)
