"""Tests for per-task aggregation state in the dashboard cube."""

from __future__ import annotations

import pytest

from sidewatch.analytics import dashboards
from sidewatch.cli import snapshot_queries
from sidewatch.definitions import get_definition_sql
from tests.support import assert_matches_sql, get_physical_plan


@pytest.mark.usefixtures("as_if_large")
def test_patients_are_counted_in_partitions_of_bounded_size(
    spark, awkward_snapshot, shuffles, tmp_path, monkeypatch
):
    monkeypatch.setattr(dashboards, "CUBE_EVENTS_PER_TASK", 50)
    cube = snapshot_queries()["risk_dashboard_cube"](spark, awkward_snapshot)
    cube.write.parquet(f"{tmp_path}/cube")
    assert not any(
        "patient_id" in columns and {"rolled_up", "spark_grouping_id"} & columns
        for columns in shuffles
    )
    event_count = (
        spark.read.parquet(f"{tmp_path}/cube")
        .where("rolled_up = 7")
        .first()
        .event_count
    )
    assert f", {1 + event_count // 50}), REPARTITION_BY_NUM" in get_physical_plan(cube)
    assert_matches_sql(
        cube, awkward_snapshot, get_definition_sql("risk_dashboard_cube")
    )
