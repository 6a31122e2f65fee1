"""Shared fixtures: one local Spark session per test run, and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="seqlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("seqlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")
    ) else os.path.join(data_root, "odd")


def lines_frame(spark, path: str, lines: list[str]):
    """A lines table for one made-up file: (line_id, path, line_no, line)."""
    rows = [(i + 1, path, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no int, line string")


def aggregations(df) -> list[str]:
    """The aggregations in Spark's optimised plan of ``df``, with what they compute."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [step for step in plan.splitlines() if "Aggregate" in step]
