"""Data quality checks that run on a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sidewatch.plans import gold
from sidewatch.plans.silver import load_silver
from sidewatch.quality import inputs, review, uploads
from sidewatch.sources import outputs
from sidewatch.sources.scratch import create_scratch_folder
from sidewatch.sources.snapshot import (
    YEAR_END,
    load_inputs,
    load_reports,
    load_table,
    load_uploads,
)


def upload_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write valid uploaded lines to typed tables and return the quarantined lines with their rejection reasons."""
    store = uploads.UploadStore(spark, create_scratch_folder(spark, "uploads"))
    store.ingest(load_uploads(spark, snapshot), batch_id=0)
    return store.quarantined()


def upload_schema_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the fields and JSON types observed in the uploads."""
    return uploads.detect_schema_drift(load_uploads(spark, snapshot))


def upload_file_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each uploaded file's line counts and the earlier file it duplicates, if any."""
    return uploads.audit_files(load_table(spark, snapshot, "upload_lines"))


def bronze_column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the completeness and cardinality of every input column."""
    return inputs.profile_columns(load_inputs(spark, snapshot).by_name())


def dimension_key_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return missing or duplicate patient and drug ids, with the number of affected reports."""
    return inputs.audit_keys(load_inputs(spark, snapshot))


def unscored_terms(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return symptoms and outcomes that silently score zero, with spelling suggestions."""
    return inputs.find_unscored_terms(load_reports(spark, snapshot))


def implausible_event_dates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return reports whose event date is unparseable or implausible."""
    return inputs.find_implausible_dates(
        load_reports(spark, snapshot), load_table(spark, snapshot, "drugs")
    )


def report_completeness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute report completeness by reporter type and quarter."""
    return inputs.compute_completeness(load_inputs(spark, snapshot))


def fragile_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return drugs that require investigation only because of a single patient's reports."""
    return review.find_fragile_signals(load_silver(spark, snapshot))


def cleaned_safety_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return signals corrected for duplicate reports, join fan-out and missed deaths, alongside the raw signals."""
    return review.build_cleaned_signals(load_silver(spark, snapshot))


def review_sample(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a reproducible random sample of 100 events per risk tier."""
    return review.sample_per_tier(load_silver(spark, snapshot))
