"""Scaling tests for dashboard queries over the stored silver table."""

from __future__ import annotations

import pytest

from sidewatch import schemas
from sidewatch.analytics import dashboards
from tests.support import assert_rows_equal, make_df, collect_tuples


@pytest.mark.usefixtures("as_if_large")
def test_comorbidities_count_distinct_patients_and_keep_null_patient_groups(spark):
    events = [
        *[(1, True)] * 30,
        (1, False),
        (2, True),
        (2, True),
        (None, True),
        (None, None),
    ]
    rows = [
        {"patient_id": patient_id, "has_diabetes": flag, "total_score": 5}
        for patient_id, flag in events
    ]
    silver = make_df(spark, schemas.SILVER, rows)
    actual = dashboards.comorbidities_of_stored(silver)
    expected = dashboards.by_comorbidities(silver)
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual, collect_tuples(expected))
