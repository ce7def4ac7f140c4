"""Tests that scoring and rescoring keep shuffle size low without changing results."""

from __future__ import annotations

import pytest

from sidewatch import schemas
from sidewatch.cli import snapshot_queries
from sidewatch.operators.joins import filter_to_frequent_keys
from sidewatch.operators.packing import pack_strings, unpack_strings
from sidewatch.plans.silver import enrich
from tests.support import assert_rows_equal, make_df, settings, collect_tuples


def test_packed_strings_round_trip(spark):
    # These values collide with the separator and its escape sequences; the last is not valid UTF-8.
    values = [
        None,
        b"",
        b"a",
        b"\x1f",
        b"\x1b",
        b"\x1bn",
        b"\x1bs",
        b"\x1be\x1f\x1b",
        "é,".encode(),
        b"\xf0",
    ]
    pairs = [(a, b) for a in values for b in values]
    strings = make_df(spark, "a binary, b binary", pairs).selectExpr(
        "string(a) AS a", "string(b) AS b"
    )
    packed = pack_strings(strings, ["a", "b"]).distinct()
    assert_rows_equal(
        unpack_strings(packed, ["a", "b"]).selectExpr(
            "binary(a) AS a", "binary(b) AS b"
        ),
        pairs,
    )


def test_frequent_drugs_are_broadcast_when_table_exceeds_threshold(spark):
    ids = [1] * 50 + [2] * 30 + [None, 9999, *range(400)]
    reports = make_df(
        spark,
        schemas.REPORT,
        [{"patient_id": i % 9, "drug_id": drug} for i, drug in enumerate(ids)],
    )
    patients = make_df(
        spark, schemas.PATIENT, [{"patient_id": i % 60, "age": i} for i in range(63)]
    )
    drugs = make_df(
        spark,
        schemas.DRUG,
        [{"drug_id": i % 398, "drug_name": f"drug {i}"} for i in range(400)],
    )
    expected = collect_tuples(enrich(reports, patients, drugs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert_rows_equal(
            filter_to_frequent_keys(drugs, reports, "drug_id").select("drug_id"),
            [(1,), (1,), (2,)],
        )
        assert_rows_equal(enrich(reports, patients, drugs, whole_rows=True), expected)


@pytest.mark.usefixtures("as_if_large")
def test_rescoring_does_not_shuffle_unpacked_strings_or_entire_buckets(
    spark, awkward_snapshot, shuffles, tmp_path
):
    snapshot_queries()["rescore_after_changes"](spark, awkward_snapshot).write.parquet(
        f"{tmp_path}/moves"
    )
    assert shuffles and not any("symptoms" in columns for columns in shuffles)
    assert not any("slot" in columns for columns in shuffles)
