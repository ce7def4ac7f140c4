"""Tests that jobs using every silver column pack reports before the patient join shuffle."""

from __future__ import annotations

import pytest

from sidewatch.cli import snapshot_queries
from sidewatch.operators.packing import PACKED_COLUMN


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "elderly_high_risk",
    ],
)
def test_reports_are_packed_before_join(spark, awkward_snapshot, shuffles, name):
    snapshot_queries()[name](spark, awkward_snapshot)
    salted = [
        columns for columns in shuffles if {"patient_id", "drug_id", "_salt"} <= columns
    ]
    assert any(PACKED_COLUMN in columns for columns in salted) and not any(
        "symptoms" in columns for columns in salted
    )
