"""Shuffle tests for monthly signal detection."""

from __future__ import annotations

import pytest

from sidewatch.cli import snapshot_queries


@pytest.mark.usefixtures("as_if_large")
def test_pairs_are_not_shuffled_once_per_month(
    spark, awkward_snapshot, shuffles, tmp_path
):
    snapshot_queries()["signal_detection_history"](
        spark, awkward_snapshot
    ).write.parquet(f"{tmp_path}/history")
    assert shuffles and not any("observed" in columns for columns in shuffles)
