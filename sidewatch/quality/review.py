"""Cross-checks on the scoring: cleaned signals, single-patient sensitivity and sampling for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, struct, when

from sidewatch.functions import measures
from sidewatch.functions.literals import label_at
from sidewatch.operators.sampling import stratified_sample
from sidewatch.rules import SIGNAL_STRENGTHS
from sidewatch.schemas import REPORT, SIGNAL_KEY


def build_cleaned_signals(silver: DataFrame) -> DataFrame:
    """Compute each drug id's signal from deduplicated reports, counting deaths by normalized outcome.

    The raw event count and strength are included for comparison. Grouping sets aggregate by report
    and by signal key in a single pass over silver.
    """
    grouped = silver.groupingSets(
        [REPORT.names, list(SIGNAL_KEY)], *REPORT.names, "drug_name", "drug_class"
    ).agg(*measures.signal_counts(), (grouping("drug_name") == 1).alias("is_report"))
    is_report = col("is_report")
    strongest_raw_rank = F.min(
        when(~is_report, measures.strength_rank(measures.signal_strength()))
    )
    per_drug = grouped.groupBy("drug_id").agg(
        count_if(is_report).alias("total_events"),
        count_if(is_report & measures.is_normalized_death()).alias("deaths"),
        count_if(is_report & (col("high_risk_events") > 0)).alias("high_risk_events"),
        measures.sum_if(~is_report, "total_events").alias("raw_events"),
        label_at(SIGNAL_STRENGTHS, strongest_raw_rank).alias("raw_strength"),
    )
    strength = measures.signal_strength()
    return per_drug.select(
        "drug_id",
        *measures.SIGNAL_COUNTS,
        strength.alias("signal_strength"),
        "raw_events",
        "raw_strength",
        (strength != col("raw_strength")).alias("strength_differs"),
    )


def find_fragile_signals(silver: DataFrame) -> DataFrame:
    """Return drugs that would no longer require investigation if one patient's reports were excluded.

    Those reports should be verified first. Ties between patients are broken by the lowest id.
    Reports with a null `patient_id` cannot be attributed to one patient and are never excluded.
    """
    fatal_or_high_risk = silver.where(measures.is_death() | measures.is_high_risk())
    per_patient = fatal_or_high_risk.groupBy(*SIGNAL_KEY, "patient_id").agg(
        *measures.signal_counts()
    )

    # Only the patient with the most deaths, then the most high-risk events, needs to be tested for exclusion.
    deaths = col("deaths")
    high_risk = col("high_risk_events")
    patient_id = col("patient_id")
    sort_key = struct(
        (-deaths).alias("deaths"), (-high_risk).alias("high_risk_events"), patient_id
    )
    per_drug = per_patient.groupBy(*SIGNAL_KEY).agg(
        F.sum(deaths).alias("deaths"),
        F.sum(high_risk).alias("high_risk_events"),
        F.min(when(patient_id.isNotNull(), sort_key)).alias("withdrawn"),
    )
    remaining_counts = {
        f"remaining_{name}": col(name) + col("withdrawn")[name]
        for name in ("deaths", "high_risk_events")
    }
    return (
        per_drug.withColumns(
            {"deciding_patient_id": col("withdrawn.patient_id"), **remaining_counts}
        )
        .where(
            measures.requires_investigation()
            & ~measures.requires_investigation("remaining_")
        )
        .drop("withdrawn", *remaining_counts)
    )


def sample_per_tier(silver: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample `size` random events per risk tier. The result is deterministic for the same data and seed."""
    output_columns = [*REPORT.names, "total_score"]
    sampled = stratified_sample(
        silver.select("risk_tier", *output_columns), "risk_tier", size, seed
    )
    return sampled.select(
        "risk_tier",
        "sample_no",
        col("stratum_rows").alias("tier_rows"),
        *output_columns,
    )
