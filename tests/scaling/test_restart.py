"""Tests for shuffle partition sizing when a refresh is restarted."""

from __future__ import annotations

import pytest

from sidewatch.operators import sizing


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    assert [
        sizing.estimate_partition_count(spark.range(n)) for n in (0, 501, 5_000, 80_000)
    ] == [8, 51, 200, 2_000]
