"""Loaders for a raw data snapshot: a folder with one Parquet table, `<name>.parquet`, per input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sidewatch import schemas
from sidewatch.sources import files
from sidewatch.sources.bronze import Inputs

# Default reporting period for snapshot queries.
COLLECTION_START = date(2022, 1, 1)
MID_YEAR = date(2024, 7, 1)
YEAR_END = date(2024, 12, 31)

TABLES = {
    "adverse_events": schemas.RECEIVED_REPORT,
    "patients": schemas.PATIENT,
    "drugs": schemas.DRUG,
    "upload_lines": schemas.UPLOAD_LINE,
    "patient_changes": schemas.PATIENT_CHANGE,
    "drug_changes": schemas.DRUG_CHANGE,
    "weight_proposals": schemas.WEIGHT_PROPOSAL,
    "prescriptions": schemas.PRESCRIPTION,
    "submissions": schemas.SUBMISSION,
}


def load_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Load a snapshot table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(
        files.join_path(snapshot, f"{name}.parquet")
    )


def load_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the adverse event reports, including their `received_at` timestamps."""
    return load_table(spark, snapshot, "adverse_events")


def load_uploads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the raw, unparsed upload lines."""
    return load_table(spark, snapshot, "upload_lines")


def load_inputs(spark: SparkSession, snapshot: str) -> Inputs:
    """Load the reports, patients and drugs used for scoring."""
    return Inputs(*(load_table(spark, snapshot, name) for name in schemas.BRONZE))
