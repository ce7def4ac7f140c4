"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sidewatch.operators import joins
from sidewatch.session import build_session
from tests import awkward
from tests.support import settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    """Return the path to a snapshot with a few thousand reports."""
    return _get_sample_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    """Return the path to a snapshot large enough for model evaluation."""
    return _get_sample_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic snapshot with nulls, duplicates, ties and hot keys."""
    return write_snapshot(tmp_path_factory.mktemp("awkward"), awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-data code paths: disable auto-broadcast joins and lower the hot key threshold to ten rows."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _get_sample_snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the snapshot {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
