"""Shared Spark session and input folders for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="comarca-tests-")


@pytest.fixture(scope="session")
def spark(work_dir):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("comarca-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.comarca.output.dir", f"{work_dir}/out")
        .config("spark.checkpoint.dir", f"{work_dir}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_dir(work_dir):
    """A new empty folder for one test."""
    return tempfile.mkdtemp(prefix="case-", dir=work_dir)
