"""Session-scoped fixtures for the Spark session and datasets shared by all tests."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.plain.data import Tables
from tickloom.operators.scaling.blocks import MIN_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with tiny blocks and a non-UTC time zone to catch results that depend on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(MIN_ROWS_SETTING, "40")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_sets(spark, tmp_path_factory):
    data_dirs = {
        "awkward": awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.build_tables()
        ),
        "empty": awkward.write_tables(tmp_path_factory.mktemp("empty")),
        "sample": awkward.sample_dir(),
    }
    return {name: Tables(data_dir) for name, data_dir in data_dirs.items()}


@pytest.fixture(scope="session")
def tables(data_sets):
    return data_sets["awkward"]
