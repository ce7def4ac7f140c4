"""Test silver and gold tables against hand-computed results, and text and date rules against plain Python."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sidewatch import schemas
from sidewatch.analytics import compliance, trends
from sidewatch.definitions import get_definition_sql
from sidewatch.functions import dates, scoring, text
from sidewatch.functions.contingency import ContingencyTable
from sidewatch.plans import gold
from sidewatch.plans.silver import enrich, score_drugs, score_patients
from sidewatch.rules import (
    DEFAULT_RULES,
    DRUG_CLASS_WEIGHTS,
    OUTCOME_WEIGHTS,
    SYMPTOM_WEIGHTS,
)
from tests import worked_example as example
from tests.support import assert_rows_equal, make_df, run_sql, collect_tuples

SCORING_COLUMNS = [
    "severity_score",
    "total_score",
    "risk_tier",
    "fda_reportable",
    "reporting_deadline",
]


@pytest.fixture(scope="module")
def silver(spark):
    return enrich(*example.inputs(spark))


def test_patient_and_drug_scores(spark):
    _, patients, drugs = example.inputs(spark)
    assert_rows_equal(
        score_patients(patients),
        [(*record, score) for record, score in example.PATIENTS.items()],
    )
    assert_rows_equal(
        score_drugs(drugs),
        [(*record, score) for record, score in example.DRUGS.items()],
    )


def test_silver(silver):
    assert silver.dtypes == [
        (column.name, column.dataType.simpleString()) for column in schemas.SILVER
    ]
    expected = [
        (*report, *scoring_values) for report, scoring_values in example.REPORTS.items()
    ]
    assert_rows_equal(
        silver.select(*schemas.REPORT.names[:-1], *SCORING_COLUMNS), expected
    )


def test_signals(silver):
    expected = [
        (None, 1, 0, 0, 1, 9.0, 9, 1, "MINIMAL", False),
        (1, 1, 1, 1, 1, 44.0, 44, 1, "STRONG", True),
        (2, 4, 0, 3, 3, 24.5, 30, 2, "MODERATE", True),
        (3, 3, 0, 0, 0, 12.0, 17, 1, "WEAK", False),
        (4, 1, 1, 1, 1, 47.0, 47, 1, "STRONG", True),
        (5, 2, 0, 1, 2, 15.0, 23, 2, "WEAK", False),
        (6, 1, 0, 0, 0, 15.0, 15, 1, "MINIMAL", False),
        (99, 1, 0, 0, 0, 10.0, 10, 1, "MINIMAL", False),
    ]
    assert_rows_equal(
        gold.build_signals(silver).drop("drug_name", "drug_class"), expected
    )


def test_trends_are_sorted_by_month(silver):
    assert collect_tuples(gold.build_trends(silver)) == [
        (None, 2, 0, 1, 20.0, 1),
        ("2023-12", 1, 0, 1, 29.0, 1),
        ("2024-01", 4, 1, 1, 17.5, 2),
        ("2024-02", 2, 0, 1, 19.5, 1),
        ("2024-03", 3, 1, 1, 24.0, 1),
        ("2024-05", 2, 0, 1, 19.5, 2),
    ]


def test_month_over_month_change_is_null_after_missing_month(silver):
    changes = trends.month_over_month(gold.build_trends(silver))
    assert [row.mom_pct_change for row in changes.collect()] == [
        None,
        300.0,
        -50.0,
        50.0,
        None,
    ]


def test_worklist_is_sorted_by_deadline(silver):
    worklist = compliance.label_urgency(gold.build_worklist(silver, example.AS_OF))
    assert collect_tuples(worklist.select("days_until_deadline", "urgency")) == [
        (None, "UNKNOWN"),
        *[(days, "OVERDUE") for days in (-57, -46, -33)],
        (0, "URGENT"),
        *[(days, "ON_TRACK") for days in (10, 72, 90)],
    ]


def test_worklist_as_of_date_defaults_to_today(silver):
    max_days = gold.build_worklist(silver).agg(F.max("days_until_deadline")).first()[0]
    assert max_days == (date(2024, 6, 4) - dates.today()).days


def test_duplicate_patient_causes_join_fan_out(spark):
    patients = [*example.PATIENTS, list(example.PATIENTS)[2]]
    assert enrich(*example.inputs(spark, patients=patients)).count() == 16


def test_duplicate_report_increases_signal_strength(spark):
    silver = enrich(
        *example.inputs(spark, reports=[*example.REPORTS, list(example.REPORTS)[10]])
    )
    assert (
        gold.build_signals(silver).where("drug_id = 6").first().signal_strength
        == "WEAK"
    )


def test_custom_rules_override_default_scoring(spark):
    rules = replace(
        DEFAULT_RULES,
        symptom_weights={"sepsis": 12},
        reportable_score=13,
        reporting_days=7,
    )
    silver = enrich(*example.inputs(spark), rules)
    assert collect_tuples(
        silver.where("symptoms = 'sepsis'").select(SCORING_COLUMNS)
    ) == [(12, 13, "MEDIUM", True, "2024-01-12")]


def test_weights_match_sql_definition(empty_snapshot):
    weights_by_kind = {
        "symptom": SYMPTOM_WEIGHTS,
        "outcome": OUTCOME_WEIGHTS,
        "drug_class": DRUG_CLASS_WEIGHTS,
    }
    expected = [
        (kind, term, weight)
        for kind, weights in weights_by_kind.items()
        for term, weight in weights.items()
    ]
    assert_rows_equal(
        run_sql(empty_snapshot, get_definition_sql("clinical_weights")), expected
    )


TEXT_FRAGMENTS = st.sampled_from(
    [*SYMPTOM_WEIGHTS, *OUTCOME_WEIGHTS, *",,,,, \t\n\x1f\x85\xa0 ​É😷", "RASH"]
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=8).map("".join), min_size=40, max_size=40
    )
)
def test_text_normalization_matches_python(spark, texts):
    reports = make_df(
        spark, "symptoms string, outcome string", [(value, value) for value in texts]
    )
    results = collect_tuples(
        reports.select(
            text.terms(),
            text.has_terms(),
            scoring.symptom_score(),
            scoring.outcome_score(),
        )
    )
    for value, result in zip(texts, results):
        terms = [term for token in value.split(",") if (term := token.strip().lower())]
        expected_score = sum(SYMPTOM_WEIGHTS.get(term, 0) for term in terms)
        assert result == (
            terms,
            bool(terms),
            expected_score,
            OUTCOME_WEIGHTS.get(value.strip().lower(), 0),
        )


def test_long_texts_are_scored_without_truncation(spark):
    texts = [
        ",".join(["rash"] * 50_000),
        "x" * 200_000 + ",stroke",
        "stroke" + " " * 200_000 + ",é😷 " * 20_000,
    ]
    scores = make_df(spark, "symptoms string", [(value,) for value in texts]).select(
        scoring.symptom_score()
    )
    assert collect_tuples(scores) == [(100_000,), (10,), (10,)]


def test_screening_criteria_handle_boundary_values_and_large_counts(spark):
    expected = [
        (12, 6, 6, 12, True),
        (12, 6, 6, 11, False),
        (10, 5, 5, 10, False),
        (2, 0, 1, 500, False),
        (9, 1, 0, 500, False),
        (4 * 10**12, 2 * 10**12, 2 * 10**12, 4 * 10**12, True),
        (4 * 10**12 - 1, 2 * 10**12, 2 * 10**12, 4 * 10**12, False),
    ]
    cells = make_df(
        spark,
        ", ".join(f"{name} bigint" for name in ContingencyTable._fields),
        expected,
    )
    assert (
        collect_tuples(cells.select("*", ContingencyTable.from_columns().is_signal()))
        == expected
    )


def test_event_day_and_month_use_different_parsing_rules(spark):
    expected = [
        ("2024-03-05", date(2024, 3, 5), "2024-03"),
        ("2024-3-5", date(2024, 3, 5), "2024-03"),
        ("2024-03-31T23:30:00-05:00", date(2024, 3, 31), "2024-03"),
        ("2024-03-05?", date(2024, 3, 5), None),
        ("1500-01-01", date(1500, 1, 1), "1500-01"),
        ("2024-3-5 9:00", None, "2024-03"),
        (" 2024-03-05", None, "2024-03"),
        ("2024-03", None, "2024-03"),
        ("2024", None, "2024-01"),
        *[
            (value, None, None)
            for value in (
                "2023-02-29",
                "20240305",
                "2024030",
                "-2024-03",
                "2024/03/05",
                "",
                None,
            )
        ],
    ]
    raw_dates = make_df(spark, "event_date string", [row[:1] for row in expected])
    assert (
        collect_tuples(
            raw_dates.select(
                "event_date", dates.event_day(), dates.month_label(dates.event_month())
            )
        )
        == expected
    )
