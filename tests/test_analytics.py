"""Tests for analytics and data quality checks, using synthetic reports and hand-computed expected values."""

from __future__ import annotations

from datetime import date
from math import isqrt
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from sidewatch import schemas
from sidewatch.analytics import (
    dashboards,
    disproportionality,
    exposure,
    scores,
    submissions,
)
from sidewatch.functions.contingency import ContingencyTable
from sidewatch.plans.gold import build_signals
from sidewatch.plans.silver import enrich
from sidewatch.quality import inputs, review
from sidewatch.sources.snapshot import load_reports
from tests import worked_example as example
from tests.support import assert_rows_equal, parse_utc, make_df, collect_tuples


@pytest.fixture(scope="module")
def silver(spark):
    return enrich(*example.inputs(spark))


@pytest.fixture(scope="module")
def received(spark):
    """Return the worked example inputs with `received_at` set to 2024-02-01 on every report."""
    tables = example.inputs(spark)
    return tables._replace(
        reports=tables.reports.withColumn("received_at", lit(parse_utc("2024-02-01")))
    )


def make_reports_df(spark, *batches: tuple):
    """Create reports from (count, drug_id, symptom[, month]) tuples. The month received defaults to January."""
    rows = [
        {
            "drug_id": drug_id,
            "symptoms": symptom,
            "received_at": parse_utc(f"2024-0{(*month, 1)[0]}-15"),
        }
        for count, drug_id, symptom, *month in batches
        for _ in range(count)
    ]
    return make_df(spark, schemas.RECEIVED_REPORT, rows)


def test_top_symptoms(silver):
    tied = [
        (rank, term, 1)
        for rank, term in enumerate(
            ["bleeding", "hospitalized", "paralysis", "seizure"], start=2
        )
    ]
    assert collect_tuples(dashboards.top_symptoms(silver)) == [(1, "stroke", 3), *tied]


def test_outcomes_by_warning(silver):
    columns = [
        "black_box_warning",
        "event_count",
        "deaths",
        "drug_count",
        "hospitalizations",
        "death_rate_pct",
    ]
    expected = [
        (True, 7, 1, 3, 1, 100 / 7),
        (False, 4, 1, 2, 0, 25.0),
        (None, 3, 0, 2, 0, 0.0),
    ]
    assert_rows_equal(dashboards.by_warning(silver).select(*columns), expected)


def test_threshold_curve(silver):
    curve = scores.compute_threshold_curve(silver).where("threshold IN (7, 15, 20, 47)")
    assert_rows_equal(
        curve, [(7, 14, 7, 0), (15, 11, 4, 1), (20, 8, 1, 2), (47, 7, 0, 2)]
    )


def test_finds_signals_that_depend_on_single_patient(silver):
    assert_rows_equal(
        review.find_fragile_signals(silver).select("drug_id", "deciding_patient_id"),
        [(1, 2), (2, 4), (4, 7)],
    )
    doubled = silver.unionByName(
        silver.withColumn("patient_id", col("patient_id") + 100)
    )
    assert_rows_equal(
        review.find_fragile_signals(doubled).select("drug_id", "deciding_patient_id"),
        [(5, 1)],
    )


def test_completeness(received):
    ratios = [count / 14 for count in (11, 12, 12, 12, 13, 13, 8)]
    assert_rows_equal(
        inputs.compute_completeness(received), [(None, date(2024, 1, 1), 14, *ratios)]
    )


def test_high_volume_drug_masks_signal_of_another_drug(spark):
    reports = make_reports_df(
        spark,
        (100, 1, "rash"),
        (5, 2, "rash"),
        (15, 2, "cough"),
        (2, 3, "rash"),
        (198, 3, "cough"),
    )
    masked = (
        disproportionality.find_masked_signals(reports)
        .where("symptom = 'rash'")
        .drop("chi_square")
    )
    assert_rows_equal(masked, [(2, "rash", 5, 1, 100, 0.25 / 0.34, 25.0)])


def test_signal_status_can_change_in_months_without_reports_for_pair(spark):
    january = [
        (3, 1, "rash", 1),
        (1, 2, "rash", 1),
        (20, 2, None, 1),
        (3, 3, "cough", 1),
    ]
    history = disproportionality.backtest_signal_detection(
        make_reports_df(spark, *january, (60, 2, "rash", 3), (1, 2, "cough", 3))
    )
    cleared_signal = (1, "rash", "2024-01", 0, 3, 3, False)
    new_signal = (3, "cough", "2024-03", 2, 3, 3, True)
    assert_rows_equal(history.where("drug_id != 2"), [cleared_signal, new_signal])


def test_final_backtest_month_matches_current_signals(spark, small_snapshot):
    reports = load_reports(spark, small_snapshot)
    current = collect_tuples(
        disproportionality.compute_reporting_ratios(reports)
        .where("is_signal")
        .select("drug_id", "symptom")
    )
    assert current
    active_signals = disproportionality.backtest_signal_detection(reports).where(
        "still_signal"
    )
    assert_rows_equal(active_signals.select("drug_id", "symptom"), current)


def test_finds_only_significant_gender_differences(spark):
    rng = Random(1)
    rates = {(1, "F"): 60, (1, "M"): 2, (2, "F"): 0, (2, "M"): 58, (3, "F"): 50}
    events = [
        (*key, "rash" if i < rate else None)
        for key, rate in rates.items()
        for i in range(100)
    ]
    events += [
        (drug_id, rng.choice("FM"), f"t{rng.randrange(5)}")
        for drug_id in range(10, 210)
        for _ in range(100)
    ]
    silver = make_df(spark, "drug_id bigint, gender string, symptoms string", events)
    differences = disproportionality.find_gender_differences(silver)
    expected = [(1, 60, 2, 60 * 98 / (40 * 2)), (2, 0, 58, 0.5 * 42.5 / (100.5 * 58.5))]
    assert_rows_equal(
        differences.select("drug_id", "women_with", "men_with", "odds_ratio"), expected
    )


def test_signal_threshold_boundaries_are_exact_for_large_counts(spark):
    def is_signal(a: int, b: int, c: int, d: int) -> bool:
        is_significant = (a + b + c + d) * (a * d - b * c) ** 2 >= 4 * (a + b) * (
            c + d
        ) * (a + c) * (b + d)
        return a * (c + d) >= 2 * (a + b) * c and is_significant

    tables = [
        (4, 0, 4, 0),
        (3, 1, 0, 9),
        (6, 2, 2, 6),
        (2 * 10**17, 8 * 10**17, 10**17, 9 * 10**17 - 1),
    ]
    tables += [(2 * 10**17, 8 * 10**17, 10**17, 9 * 10**17)]
    for size in (10**4, 10**12, 10**18):
        off_diagonal = isqrt(size)
        low = size // 2
        high = 4 * size
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (low, mid)
                if is_signal(3, off_diagonal, off_diagonal, mid)
                else (mid, high)
            )
        tables += [
            (3, off_diagonal, off_diagonal, low),
            (3, off_diagonal, off_diagonal, high),
        ]
    df = make_df(
        spark, ", ".join(f"{name} bigint" for name in ContingencyTable._fields), tables
    ).repartition(1)
    actual = df.withColumn("is_signal", ContingencyTable.from_columns().is_signal())
    assert_rows_equal(
        actual, [(*table, i > 0 and i % 2 == 0) for i, table in enumerate(tables)]
    )


def test_rates_count_only_months_with_known_exposure(spark, received):
    prescriptions = [
        (2, date(2024, 2, 29), 300),
        (2, date(2024, 2, 1), 100),
        (2, date(2024, 5, 1), 0),
    ]
    prescriptions += [(7, date(2024, 1, 1), 50)]
    rates = exposure.rates_per_thousand(
        received, make_df(spark, schemas.PRESCRIPTION, prescriptions)
    )
    expected = [
        (1, 0, 0, 1, 0, 0, None, None, None),
        (2, 400, 2, 2, 0, 1, 5.0, 0.0, 2.5),
        (7, 50, 0, 0, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(rates.where("drug_id IN (1, 2, 7)"), expected)


def test_submission_backlog_and_compliance_status(spark, received):
    reports = list(example.REPORTS)
    days = [
        (0, "02-05"),
        (0, "02-09"),
        (1, "03-16"),
        (2, "02-02"),
        (6, "02-02"),
        (9, "02-02"),
    ]
    submitted = [(*reports[i], None, parse_utc(f"2024-{day}")) for i, day in days] + [
        (*reports[5], "", parse_utc("2024-02-02"))
    ]
    submitted = make_df(spark, schemas.SUBMISSION, submitted)
    backlog = submissions.get_backlog(received, submitted, example.AS_OF).select(
        "days_until_deadline"
    )
    assert collect_tuples(backlog) == [(-46,), (0,), (10,), (72,), (90,)]

    delays = {"LATE": 3, "ARRIVED_LATE": 24} | dict.fromkeys(
        ["REPEATED", "NOT_REQUIRED", "NO_DEADLINE", "UNMATCHED"]
    )
    february = [
        ("2024-02", status, 1, 100 / 6, delay) for status, delay in delays.items()
    ]
    assert_rows_equal(
        submissions.compliance_by_month(received, submitted),
        [*february, ("2024-03", "ON_TIME", 1, 100.0, None)],
    )
