"""Shuffle tests for the unusual reports query."""

from __future__ import annotations

from sidewatch.cli import snapshot_queries
from tests.support import assert_rows_equal, settings, collect_tuples


def test_reports_are_packed_for_deduplication_and_patient_join(
    spark, small_snapshot, shuffles
):
    expected = collect_tuples(
        snapshot_queries()["unusual_reports"](spark, small_snapshot)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert_rows_equal(
            snapshot_queries()["unusual_reports"](spark, small_snapshot), expected
        )
    assert shuffles and not any("symptoms" in columns for columns in shuffles)
