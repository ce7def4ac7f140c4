"""Individual refresh steps, each returning its output alongside its inputs to trace how a value was derived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sidewatch.functions import dates, scoring
from sidewatch.functions.measures import SIGNAL_COUNTS
from sidewatch.operators.joins import skew_aware_join
from sidewatch.plans import gold
from sidewatch.plans.silver import drug_context, load_silver, patient_context
from sidewatch.schemas import REPORT, SIGNAL_KEY
from sidewatch.sources.snapshot import YEAR_END, load_inputs, load_reports

_IDS = ("patient_id", "drug_id")


def symptom_score(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each report's symptom list and symptom score."""
    return load_reports(spark, snapshot).select(
        *_IDS, "symptoms", scoring.symptom_score().alias("symptom_score")
    )


def outcome_score(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each report's outcome and outcome score."""
    return load_reports(spark, snapshot).select(
        *_IDS, "outcome", scoring.outcome_score().alias("outcome_score")
    )


def join_patients(spark: SparkSession, snapshot: str) -> DataFrame:
    """Left-join reports to patient records on `patient_id`, keeping all matches."""
    reports, patients, _ = load_inputs(spark, snapshot)
    return skew_aware_join(
        reports.select(*REPORT.names), patient_context(patients), ["patient_id"]
    )


def join_drugs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Left-join reports to drug records on `drug_id`, keeping all matches."""
    reports, _, drugs = load_inputs(spark, snapshot)
    return skew_aware_join(
        reports.select(*REPORT.names), drug_context(drugs), ["drug_id"]
    )


def total_score(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event's three component scores and their total."""
    score_columns = ["severity_score", "patient_risk_score", "drug_risk_score"]
    return load_silver(spark, snapshot).select(*_IDS, *score_columns, "total_score")


def risk_tier(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event's total score and risk tier."""
    return load_silver(spark, snapshot).select(*_IDS, "total_score", "risk_tier")


def fda_reportable(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event's severity, outcome and total score, and whether it is FDA-reportable."""
    return load_silver(spark, snapshot).select(
        *_IDS, "severity", "outcome", "total_score", "fda_reportable"
    )


def reporting_deadline(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event's raw date and the reporting deadline derived from it."""
    return load_silver(spark, snapshot).select(
        *_IDS, "event_date", "fda_reportable", "reporting_deadline"
    )


def reportable_filter(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the events selected for the worklist, before adding `days_until_deadline` and sorting."""
    return gold.reportable_events(load_silver(spark, snapshot))


def days_until_deadline(
    spark: SparkSession, snapshot: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each reportable event's deadline and the number of days remaining."""
    with_days_remaining = gold.with_days_until_deadline(
        reportable_filter(spark, snapshot), as_of
    )
    return with_days_remaining.select(
        *_IDS, "reporting_deadline", "days_until_deadline"
    )


def event_month(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each event's raw date and the month used for trend aggregation."""
    year_month = dates.month_label(dates.event_month()).alias("year_month")
    return load_silver(spark, snapshot).select(*_IDS, "event_date", year_month)


def drug_event_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each drug's event counts and score statistics, before signal classification."""
    return gold.drug_event_stats(load_silver(spark, snapshot))


def signal_strength(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each drug's event counts and the resulting signal strength."""
    return gold.build_signals(load_silver(spark, snapshot)).select(
        *SIGNAL_KEY, *SIGNAL_COUNTS, "signal_strength"
    )


def requires_investigation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each drug's death and high-risk event counts, and whether it requires investigation."""
    signals = gold.build_signals(load_silver(spark, snapshot))
    return signals.select(
        *SIGNAL_KEY, "deaths", "high_risk_events", "requires_investigation"
    )


def monthly_event_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly event statistics, before they are sorted and written."""
    return gold.monthly_event_stats(load_silver(spark, snapshot))
