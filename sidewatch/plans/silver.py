"""The silver table: reports enriched with patient and drug attributes, scores, risk tier and reporting requirements.

No rows are deduplicated or dropped. Duplicate reports are counted separately, duplicate patient or
drug ids fan out the join, and reports with an unmatched id are kept with nulls for that dimension.
`sidewatch.quality` measures how much each of these distorts the metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sidewatch import schemas
from sidewatch.functions import scoring
from sidewatch.operators.joins import (
    find_hot_keys,
    skew_aware_join,
    filter_to_frequent_keys,
    input_split_id,
)
from sidewatch.operators.packing import pack_strings, unpack_strings
from sidewatch.operators.sizing import (
    broadcast_budget,
    fits_size_limit,
    estimate_partition_count,
)
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.sources.bronze import Inputs
from sidewatch.sources.scratch import materialize
from sidewatch.sources.snapshot import load_inputs

_ORIGIN_COLUMN = "_origin"


def score_reports(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `symptom_score`, `outcome_score` and their sum, `severity_score`."""
    component_scores = {
        "symptom_score": scoring.symptom_score(rules),
        "outcome_score": scoring.outcome_score(rules),
    }
    return reports.withColumns(component_scores).withColumn(
        "severity_score", col("symptom_score") + col("outcome_score")
    )


def score_patients(patients: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `patient_risk_score`."""
    return patients.withColumn("patient_risk_score", scoring.patient_risk_score(rules))


def score_drugs(drugs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `drug_risk_score`."""
    return drugs.withColumn("drug_risk_score", scoring.drug_risk_score(rules))


def patient_context(patients: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the patient columns used in silver, scoring once per record rather than once per report."""
    return score_patients(patients, rules).select(
        "patient_id", *schemas.PATIENT_CONTEXT.names
    )


def drug_context(drugs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score the drug records and select the columns used in silver."""
    return score_drugs(drugs, rules).select("drug_id", *schemas.DRUG_CONTEXT.names)


def should_broadcast(dimension_df: DataFrame, key: str) -> bool:
    """Return whether to broadcast a table keyed by `patient_id` or `drug_id` when joining it to reports.

    A drug row matches many reports, so drugs get the full broadcast budget. A patient row matches few, so copying
    patients to the driver and every executor would transfer about as much data as the shuffle it avoids.
    """
    return fits_size_limit(
        dimension_df,
        (
            broadcast_budget(dimension_df)
            if key == "drug_id"
            else broadcast_budget(dimension_df, expansion=1)
        ),
    )


def find_hot_ids(
    reports: DataFrame, per_patient: DataFrame, per_drug: DataFrame
) -> list[int]:
    """Return the patient and drug ids that would skew the joins. Skip detection if both tables are broadcast."""
    if should_broadcast(per_patient, "patient_id") and should_broadcast(
        per_drug, "drug_id"
    ):
        return []
    return find_hot_keys(reports, ["patient_id"], ["drug_id"])


def join_by_ids(
    reports: DataFrame,
    per_patient: DataFrame,
    per_drug: DataFrame,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Left-join reports to `per_patient` on `patient_id` and to `per_drug` on `drug_id`."""
    tagged_reports = (
        reports.withColumn(_ORIGIN_COLUMN, input_split_id(reports))
        if hot_keys
        else reports
    )
    return _join_dimension(
        _join_dimension(tagged_reports, per_patient, "patient_id", hot_keys),
        per_drug,
        "drug_id",
        hot_keys,
    ).drop(_ORIGIN_COLUMN)


def assess_risk(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `total_score`, `risk_tier`, `fda_reportable` and `reporting_deadline` using the three component scores."""
    total = col("total_score")
    return (
        scored.withColumn("total_score", scoring.total_score())
        .withColumn("risk_tier", scoring.risk_tier(total, rules))
        .withColumn("fda_reportable", scoring.fda_reportable(total, rules))
        .withColumn("reporting_deadline", scoring.reporting_deadline(rules))
    )


def enrich(
    reports: DataFrame,
    patients: DataFrame,
    drugs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    typical_reports: DataFrame | None = None,
    *,
    whole_rows: bool = False,
    partitions: int = 0,
) -> DataFrame:
    """Build silver rows. Extra columns in `reports`, such as `received_at`, are kept after the silver columns.

    `reports` may be a streaming DataFrame. A stream cannot be sampled for hot keys, so it requires
    `typical_reports`, a static DataFrame with a similar key distribution. Patients and drugs are
    then scored and materialized once, rather than in every micro-batch.

    Set `whole_rows` if all columns will be used. It produces the same rows with a much smaller shuffle,
    but prevents pruning of unused string columns. `partitions` sets the partition count for that join
    and defaults to an estimate based on the typical reports.
    """
    per_patient = patient_context(patients, rules)
    per_drug = drug_context(drugs, rules)
    if reports.isStreaming:
        per_patient = materialize(per_patient, "patients")
        per_drug = materialize(per_drug, "drugs")
    reference_reports = reports if typical_reports is None else typical_reports
    if whole_rows and not (
        should_broadcast(per_patient, "patient_id")
        and should_broadcast(per_drug, "drug_id")
    ):
        if not (partitions or reports.isStreaming):
            partitions = estimate_partition_count(reference_reports, per_patient)
        joined = score_reports(
            _join_whole_rows(
                reports, per_patient, per_drug, reference_reports, partitions
            ),
            rules,
        )
    else:
        hot_keys = find_hot_ids(reference_reports, per_patient, per_drug)
        joined = join_by_ids(
            score_reports(reports, rules), per_patient, per_drug, hot_keys
        )
    extra_columns = [
        name for name in reports.columns if name not in schemas.SILVER.names
    ]
    return assess_risk(joined, rules).select(*schemas.SILVER.names, *extra_columns)


def assess_risk_per_report(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assess each report once, using the highest patient and drug scores to avoid fan-out from duplicate ids."""
    reports, patients, drugs = inputs
    max_scores = [
        patients.groupBy("patient_id").agg(
            F.max(scoring.patient_risk_score(rules)).alias("patient_risk_score")
        ),
        drugs.groupBy("drug_id").agg(
            F.max(scoring.drug_risk_score(rules)).alias("drug_risk_score")
        ),
    ]
    return assess_risk(
        join_by_ids(
            score_reports(reports, rules),
            *max_scores,
            find_hot_ids(reports, *max_scores),
        ),
        rules,
    )


def load_silver(
    spark: SparkSession, snapshot: str, *, whole_rows: bool = False
) -> DataFrame:
    """Return a snapshot's silver rows, including `received_at`. Only columns used downstream are computed."""
    return enrich(*load_inputs(spark, snapshot), whole_rows=whole_rows)


def _join_dimension(
    reports: DataFrame,
    dimension_df: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    partitions: int = 0,
) -> DataFrame:
    broadcast = should_broadcast(dimension_df, key)
    return skew_aware_join(
        reports,
        dimension_df,
        [key],
        hot_keys=hot_keys,
        origin=_ORIGIN_COLUMN,
        broadcast=broadcast,
        partitions=partitions,
    )


def _join_whole_rows(
    reports: DataFrame,
    per_patient: DataFrame,
    per_drug: DataFrame,
    reference_reports: DataFrame,
    partitions: int,
) -> DataFrame:
    """Return the same rows as `join_by_ids`, packing string columns to reduce shuffle size.

    A report is shuffled a second time only if its drug record cannot be broadcast.
    """
    hot_keys = find_hot_ids(reference_reports, per_patient, per_drug)
    packed = pack_strings(
        (
            reports.withColumn(_ORIGIN_COLUMN, input_split_id(reports))
            if hot_keys
            else reports
        ),
        schemas.REPORT_STRING_COLUMNS,
    )

    def join_patients(df: DataFrame) -> DataFrame:
        return _join_dimension(df, per_patient, "patient_id", hot_keys, partitions)

    def join_drugs(df: DataFrame) -> DataFrame:
        return _join_dimension(df, per_drug, "drug_id", hot_keys, partitions)

    if should_broadcast(per_drug, "drug_id") or broadcast_budget(per_drug) <= 0:
        joined = join_drugs(join_patients(packed))
    else:
        frequent_drugs = filter_to_frequent_keys(per_drug, reference_reports, "drug_id")
        frequent_ids = F.broadcast(frequent_drugs.select("drug_id"))
        frequent_drug_reports, rare_drug_reports = (
            join_patients(packed.join(frequent_ids, "drug_id", how))
            for how in ("left_semi", "left_anti")
        )
        joined = frequent_drug_reports.join(
            F.broadcast(frequent_drugs), "drug_id", "left"
        ).unionByName(join_drugs(rare_drug_reports))
    return unpack_strings(joined.drop(_ORIGIN_COLUMN), schemas.REPORT_STRING_COLUMNS)
