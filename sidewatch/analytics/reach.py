"""Approximate distinct patient counts per drug over any range of months, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    year,
)

from sidewatch.functions.dates import utc_day

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def build_monthly_sketches(reports: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of patient IDs per drug and `received_month`."""
    return (
        reports.where(col("drug_id").isNotNull() & col("patient_id").isNotNull())
        .groupBy(
            "drug_id", trunc(utc_day("received_at"), "month").alias("received_month")
        )
        .agg(
            count("*").alias("report_count"),
            hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
    )


def estimate_patients_per_year(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per drug and year. Rows with a null `received_year` cover all years."""
    return (
        sketches.withColumn("received_year", year("received_month"))
        .groupingSets(
            [["drug_id", "received_year"], ["drug_id"]], "drug_id", "received_year"
        )
        .agg(
            F.sum("report_count").alias("report_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )
