"""Shared fixtures: one local Spark session, the test tables, a fresh warehouse per session."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def warehouse_dir() -> str:
    return tempfile.mkdtemp(prefix="erpflow-test-")


@pytest.fixture(scope="session")
def spark(warehouse_dir: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("erpflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(warehouse_dir, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(warehouse_dir, "checkpoints"))
    yield session
    session.stop()
