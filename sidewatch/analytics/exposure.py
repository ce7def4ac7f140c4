"""Report rates normalized by patient exposure, so that a widely used drug is not mistaken for a dangerous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from sidewatch.functions.dates import event_month, month_number
from sidewatch.functions.measures import is_death, is_high_risk
from sidewatch.plans.silver import assess_risk_per_report
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.sources.bronze import Inputs

_RATES = {
    "reports_per_1000": "report_count",
    "deaths_per_1000": "deaths",
    "high_risk_per_1000": "high_risk_reports",
}


def rates_per_thousand(
    inputs: Inputs, prescriptions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each drug's reports, deaths and high-risk reports per 1,000 patient-months.

    Only months with a valid patient count contribute to the numerator and denominator. The drug's other reports are
    counted in `uncovered_reports`, and a drug with no valid month has null rates.
    """
    valid_prescriptions = prescriptions.dropna().where(col("patients_treated") >= 1)
    exposure = valid_prescriptions.select(
        "drug_id", month_number(col("month")).alias("month"), "patients_treated"
    )
    scored_reports = assess_risk_per_report(
        inputs._replace(reports=inputs.reports.dropna(subset="drug_id")), rules
    )
    reports = scored_reports.select(
        "drug_id", event_month().alias("month"), "outcome", "risk_tier"
    )
    monthly = (
        reports.unionByName(exposure, allowMissingColumns=True)
        .groupBy("drug_id", "month")
        .agg(
            zeroifnull(F.sum("patients_treated")).alias("patients"),
            F.count("risk_tier").alias("report_count"),
            count_if(is_death()).alias("deaths"),
            count_if(is_high_risk()).alias("high_risk_reports"),
        )
    )
    is_covered = (col("patients") > 0).cast("int")
    report_count, deaths, high_risk = (
        F.sum(is_covered * col(count)).alias(count) for count in _RATES.values()
    )
    uncovered = F.sum((1 - is_covered) * col("report_count")).alias("uncovered_reports")
    patient_months = F.sum("patients").alias("patient_months")
    rates = {
        rate: try_divide(1000 * col(count), "patient_months")
        for rate, count in _RATES.items()
    }
    return (
        monthly.groupBy("drug_id")
        .agg(patient_months, report_count, uncovered, deaths, high_risk)
        .withColumns(rates)
    )
