"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citylayers-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("citylayers-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="citylayers-case-")
