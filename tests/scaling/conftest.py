"""Fixtures that capture shuffles from the physical plans of Parquet writes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from sidewatch.operators import sizing
from tests.support import parse_utc, get_physical_plan, write_snapshot


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[set[str]]:
    """Capture the input columns of every shuffle in the plan of each Parquet write."""
    shuffle_columns = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inputs = re.findall(
            r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)",
            get_physical_plan(writer._df),
            re.MULTILINE,
        )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return shuffle_columns


@pytest.fixture
def widths(monkeypatch: pytest.MonkeyPatch) -> dict[tuple[str, ...], int]:
    """Capture the minimum partition count per shuffle key across Parquet writes, targeting 50 rows per task."""
    min_partitions = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        for keys, count in re.findall(
            r"Arguments: \w+partitioning\((.*), (\d+)\), [A-Z]",
            get_physical_plan(writer._df),
        ):
            key_columns = tuple(re.findall(r"(\w+)#\d+", keys))
            min_partitions[key_columns] = min(
                int(count), min_partitions.get(key_columns, int(count))
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return min_partitions


@pytest.fixture(scope="session")
def grave_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of 1,000 synthetic fatal reports covering 200 elderly patients and four drugs."""
    fatal_fields = (
        "cardiac arrest,bleeding",
        "severe",
        "death",
        "nurse",
        parse_utc("2024-02-01"),
    )
    tables = {
        "adverse_events": [
            (i % 200, i % 4, f"2024-01-{1 + i % 28}", *fatal_fields)
            for i in range(1000)
        ],
        "patients": [(i, 80, "F", 60.0, True, i % 2 == 0, None) for i in range(200)],
        "drugs": [(i, f"drug {i}", "statin", "maker", 2000, True) for i in range(4)],
    }
    return write_snapshot(tmp_path_factory.mktemp("grave"), tables)
