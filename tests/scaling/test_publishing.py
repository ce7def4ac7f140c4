"""Scaling tests for the jobs that write the silver and gold tables."""

from __future__ import annotations

from sidewatch import schemas
from sidewatch.plans import gold
from tests.support import assert_rows_equal, make_df, collect_tuples


def test_signals_from_stored_silver_are_grouped_by_full_signal_key(spark):
    signal_keys = [
        (1, "a", "x"),
        (1, "b", "x"),
        (1, None, None),
        (2, "c", None),
        (None, None, None),
        (None, "d", "y"),
    ]
    rows = [
        {
            **dict(zip(schemas.SIGNAL_KEY, key)),
            "patient_id": patient_id or None,
            "total_score": patient_id,
        }
        for i, key in enumerate(signal_keys)
        for patient_id in [*range(i + 1), i]
    ]
    silver = make_df(spark, schemas.SILVER, rows)
    assert_rows_equal(
        gold.build_signals_from_stored(silver),
        collect_tuples(gold.build_signals(silver)),
    )
