"""Queries that replay a snapshot's history through a streaming job and return its final output table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sidewatch.plans.changes import DRUGS
from sidewatch.plans.silver import enrich
from sidewatch.sources.scratch import create_scratch_folder
from sidewatch.sources.snapshot import YEAR_END, load_inputs, load_reports, load_table
from sidewatch.streaming import alerts, deadlines, tables
from sidewatch.streaming.feeds import replay, replay_tables
from sidewatch.streaming.job import StreamJob


def stream_upload_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Route uploaded lines to typed tables or quarantine as they land, and return counts per destination."""
    job = tables.UploadIngest(spark, create_scratch_folder(spark, "stream"))
    return replay(load_table(spark, snapshot, "upload_lines"), "landed_at", job)


def stream_report_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate the report stream so that resent reports do not inflate signals."""
    job = tables.FirstArrivals(spark, create_scratch_folder(spark, "stream"))
    return replay(load_reports(spark, snapshot), "received_at", job)


def stream_drug_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Update the drug table and its risk scores from a CDC stream."""
    job = tables.DimensionCdcSink(
        spark,
        create_scratch_folder(spark, "stream"),
        DRUGS,
        load_table(spark, snapshot, "drugs"),
    )
    return replay(load_table(spark, snapshot, "drug_changes"), "changed_at", job)


def stream_outcome_escalations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Alert when a follow-up shows a worse outcome for the same patient and drug."""
    job = alerts.OutcomeEscalations(spark, create_scratch_folder(spark, "stream"))
    return replay(load_reports(spark, snapshot), "received_at", job)


def stream_enriched_events(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score reports as their JSON files arrive, appending them to silver exactly once."""
    return _replay_enriched(spark, snapshot, tables.SilverLog, "json", whole_rows=True)


def stream_safety_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally update the signal table from the report stream."""
    return _replay_enriched(spark, snapshot, tables.LiveSignals)


def stream_monthly_trends(spark: SparkSession, snapshot: str) -> DataFrame:
    """Update the monthly trends, counting late-arriving reports in their event month."""
    return _replay_enriched(spark, snapshot, tables.LiveTrends)


def stream_deadline_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Alert on arrival for reportable events that are overdue, nearly due or without a usable date."""
    return _replay_enriched(spark, snapshot, alerts.DeadlineAlerts)


def stream_investigation_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Emit one alert per drug when it first requires a safety investigation."""
    return _replay_enriched(spark, snapshot, alerts.InvestigationAlerts)


def stream_weekly_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect weeks in which a drug meets the investigation rule on that week's reports alone."""
    return _replay_enriched(spark, snapshot, alerts.WeeklySignals)


def stream_missed_deadlines(
    spark: SparkSession, snapshot: str, as_of: date = YEAR_END
) -> DataFrame:
    """Stream reports and submissions, and alert once for each deadline that passes without a submission."""
    reports, patients, drugs = load_inputs(spark, snapshot)
    job = deadlines.MissedDeadlines(
        spark, create_scratch_folder(spark, "stream"), patients, drugs
    )
    sources_by_time_col = {
        "received_at": reports,
        "submitted_at": load_table(spark, snapshot, "submissions"),
    }
    replay_tables(sources_by_time_col, job, deadlines.follow_both)
    return job.missed_before(as_of)


def _replay_enriched(
    spark: SparkSession,
    snapshot: str,
    kind: type[StreamJob],
    file_format: str = "parquet",
    whole_rows: bool = False,
) -> DataFrame:
    reports, patients, drugs = load_inputs(spark, snapshot)
    to_silver = partial(
        enrich,
        patients=patients,
        drugs=drugs,
        typical_reports=reports,
        whole_rows=whole_rows,
    )
    return replay(
        reports,
        "received_at",
        kind(spark, create_scratch_folder(spark, "stream")),
        to_silver,
        file_format,
    )
