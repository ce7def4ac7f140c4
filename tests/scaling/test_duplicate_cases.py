"""Tests that case deduplication builds a graph only for ambiguous groups of reports."""

from __future__ import annotations

from sidewatch import schemas
from sidewatch.analytics import patients
from tests.support import assert_rows_equal, make_df


def test_edges_are_built_only_for_ambiguous_report_groups(spark, monkeypatch):
    captured, build_edges = [], patients._links
    monkeypatch.setattr(
        patients, "_links", lambda df, gap: captured.append(df) or build_edges(df, gap)
    )
    histories = {
        1: [(1, "a"), (4, "a,b"), (7, "a"), (20, None), (20, "")],
        2: [(1, "a"), (2, "a,b"), (3, "b")],
        3: [(1, "a"), (1, "b")],
        4: [(1, "a,b"), (4, "a"), (7, "b")],
    }
    rows = [
        {
            "patient_id": patient_id,
            "event_date": f"2024-01-{day:02}",
            "symptoms": symptoms,
        }
        for patient_id, history in histories.items()
        for day, symptoms in history
    ]
    cases = patients.merge_duplicate_cases(make_df(spark, schemas.REPORT, rows))
    expected = [
        (1, 3, "a,b"),
        (1, 2, ""),
        (2, 3, "a,b"),
        (3, 1, "a"),
        (3, 1, "b"),
        (4, 2, "a,b"),
        (4, 1, "b"),
    ]
    assert_rows_equal(
        cases.select("patient_id", "report_count", "symptom_terms"), expected
    )
    assert_rows_equal(captured[0].select("patient_id").distinct(), [(3,), (4,)])
