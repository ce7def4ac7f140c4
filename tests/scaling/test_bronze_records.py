"""Tests for compression of records in the bronze layer."""

from __future__ import annotations

from sidewatch import schemas
from sidewatch.sources.bronze import append_records, read_bronze_table
from tests.support import assert_rows_equal, make_df


def test_records_are_appended_as_compressed_json_lines(spark, tmp_path):
    rows = [
        (i, 1, "2024-01-01", "rash,fever", "mild", "recovered", "nurse")
        for i in range(5000)
    ]
    append_records(
        make_df(spark, schemas.REPORT, rows), str(tmp_path), "adverse_events"
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 20 * len(
        rows
    )
    assert_rows_equal(read_bronze_table(spark, str(tmp_path), "adverse_events"), rows)
