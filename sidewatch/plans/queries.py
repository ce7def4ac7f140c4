"""Table-building jobs that run on a snapshot. All writes go to a scratch folder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sidewatch import schemas
from sidewatch.analytics import published
from sidewatch.operators.sizing import estimate_fits_broadcast, estimate_partition_count
from sidewatch.plans import gold, history
from sidewatch.plans.changes import (
    DRUGS,
    PATIENTS,
    Dimension,
    DimensionTable,
    rescore_silver,
)
from sidewatch.plans.silver import (
    enrich,
    load_silver,
    score_drugs,
    score_patients,
    score_reports,
)
from sidewatch.session import run_in_parallel
from sidewatch.sources import files, outputs
from sidewatch.sources.bronze import Inputs, append_uploads, read_bronze, seed_bronze
from sidewatch.sources.scratch import (
    checkpoint_preserving_order,
    materialize,
    create_scratch_folder,
)
from sidewatch.sources.snapshot import YEAR_END, load_inputs, load_reports, load_table
from sidewatch.sources.tables import BucketedTable, store

WEEK_AFTER_YEAR_END = YEAR_END + timedelta(weeks=1)


def event_severity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each report with its symptom and outcome scores."""
    return score_reports(load_reports(spark, snapshot).select(*schemas.REPORT.names))


def patient_risk_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each patient record with a risk score based on age and comorbidities."""
    return score_patients(load_table(spark, snapshot, "patients"))


def drug_risk_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each drug record with a risk score based on drug class and black box warning."""
    return score_drugs(load_table(spark, snapshot, "drugs"))


def patients_apply_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the patient table and merge the CDC inserts, updates and deletes into it."""
    return _merge_changes(
        PATIENTS,
        load_table(spark, snapshot, "patients"),
        load_table(spark, snapshot, "patient_changes"),
    )


def rescore_after_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply all patient and drug changes to the silver table and return the reports whose risk tier changed."""
    reports, patients, drugs = load_inputs(spark, snapshot)
    patient_changes = load_table(spark, snapshot, "patient_changes")
    drug_changes = load_table(spark, snapshot, "drug_changes")
    silver = BucketedTable(spark, create_scratch_folder(spark, "silver"), "drug_id")
    enriched = enrich(
        reports.select(*schemas.REPORT.names), patients, drugs, whole_rows=True
    )
    silver.replace(enriched, gather=estimate_fits_broadcast(reports))
    dimension_inputs = [
        (PATIENTS, patients, patient_changes),
        (DRUGS, drugs, drug_changes),
    ]
    updated_inputs = Inputs(
        reports,
        *run_in_parallel(spark, lambda args: _merge_changes(*args), dimension_inputs),
    )
    return rescore_silver(silver, updated_inputs, patient_changes, drug_changes)


def drug_label_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write every version of each drug's class, manufacturer and warning with its validity period."""
    versions = history.build_label_history(
        load_table(spark, snapshot, "drugs"),
        load_table(spark, snapshot, "drug_changes"),
    )
    return store(
        versions,
        files.join_path(create_scratch_folder(spark, "history"), "drug_label_history"),
    )


def point_in_time_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each report using the patient and drug records as of the time it was received."""
    change_logs = [
        load_table(spark, snapshot, name)
        for name in ("patient_changes", "drug_changes")
    ]
    return history.score_as_of_arrival(load_inputs(spark, snapshot), *change_logs)


def _run_backfill(spark: SparkSession, snapshot: str) -> str:
    root = create_scratch_folder(spark, "refresh")
    seed_bronze(load_inputs(spark, snapshot), root)
    return root


def _merge_changes(
    dimension: Dimension, records: DataFrame, changes: DataFrame
) -> DataFrame:
    table = DimensionTable(
        records.sparkSession,
        create_scratch_folder(records.sparkSession, "records"),
        dimension,
    )
    table.initialize(records)
    table.merge(changes)
    return table.read()
