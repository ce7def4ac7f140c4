"""Tests for feed compression and for stream enrichment when the drugs table is too large to broadcast."""

from __future__ import annotations

from sidewatch import schemas
from sidewatch.cli import snapshot_queries
from sidewatch.definitions import get_definition_sql
from sidewatch.streaming.feeds import Feed
from tests.support import assert_matches_sql, make_df, settings


def test_json_batches_are_compressed(spark, tmp_path):
    rows = [
        (i, 1, "2024-01-01", "rash,fever", "mild", "recovered", "nurse")
        for i in range(5000)
    ]
    Feed(spark, str(tmp_path), schemas.REPORT).deliver(
        make_df(spark, schemas.REPORT, rows)
    )
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
        < 20 * len(rows)
    )


def test_stream_enrichment_matches_sql_when_only_frequent_drugs_are_broadcast(
    spark, small_snapshot
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        silver = snapshot_queries()["stream_enriched_events"](spark, small_snapshot)
    assert_matches_sql(
        silver, small_snapshot, get_definition_sql("stream_enriched_events")
    )
