"""Analytics query entry points that run against a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sidewatch.analytics import (
    compliance,
    dashboards,
    disproportionality,
    exposure,
    interactions,
    patients,
    reach,
    scores,
    submissions,
    trends,
)
from sidewatch.operators.sizing import estimate_partition_count
from sidewatch.plans import gold
from sidewatch.plans.silver import load_silver
from sidewatch.sources.scratch import materialize
from sidewatch.sources.snapshot import (
    COLLECTION_START,
    MID_YEAR,
    YEAR_END,
    load_inputs,
    load_reports,
    load_table,
)


def risk_tier_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize event counts and outcomes per risk tier."""
    return dashboards.by_risk_tier(load_silver(spark, snapshot))


def drug_class_risk(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare event severity across drug classes."""
    return dashboards.by_drug_class(load_silver(spark, snapshot))


def black_box_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare outcomes for drugs with and without a black box warning."""
    return dashboards.by_warning(load_silver(spark, snapshot))


def comorbidity_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize event severity by combination of diabetes, hypertension and kidney disease."""
    return dashboards.by_comorbidities(load_silver(spark, snapshot))


def demographic_risk_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize event severity by age band and gender."""
    return dashboards.by_demographics(load_silver(spark, snapshot))


def manufacturer_scorecard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize events, reporting workload and drugs under investigation per manufacturer."""
    return dashboards.by_manufacturer(load_silver(spark, snapshot))


def risk_dashboard_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a cube of dashboard metrics over drug class, risk tier and month, including subtotals."""
    return dashboards.risk_cube(load_silver(spark, snapshot))


def elderly_high_risk(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return high-risk events for patients aged 65 or older with a comorbidity."""
    return dashboards.elderly_high_risk(load_silver(spark, snapshot, whole_rows=True))


def top_symptoms(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the ten most frequent symptoms in HIGH and CRITICAL events."""
    return dashboards.top_symptoms(load_silver(spark, snapshot))


def month_over_month(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return monthly trends with the month-over-month percentage change."""
    return trends.month_over_month(
        gold.monthly_event_stats(load_silver(spark, snapshot))
    )


def trend_restatement(
    spark: SparkSession, snapshot: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Measure how late-arriving reports changed previously published monthly metrics."""
    return trends.find_restated_months(load_silver(spark, snapshot), cutoff)


def drug_monthly_spikes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect months in which a drug's report count spikes above its rolling baseline."""
    return trends.detect_monthly_spikes(load_reports(spark, snapshot))


def late_report_nowcast(
    spark: SparkSession, snapshot: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate final report counts for recent months, accounting for late-arriving reports."""
    return trends.nowcast(load_reports(spark, snapshot), COLLECTION_START, as_of)


def deadline_urgency(
    spark: SparkSession, snapshot: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each reportable event with the days until its deadline and an urgency label."""
    events = materialize(
        gold.reportable_events(load_silver(spark, snapshot)), "reportable"
    )
    return compliance.label_urgency(
        gold.with_days_until_deadline(events, as_of),
        estimate_partition_count(load_reports(spark, snapshot)),
    )


def reporting_triggers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count reporting rule matches, their overlaps, and serious events missed due to untrimmed whitespace."""
    return compliance.count_reporting_triggers(load_silver(spark, snapshot))


def reporting_timeliness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize arrival delays and late arrivals of reportable events per reporter type."""
    return compliance.summarize_timeliness(load_silver(spark, snapshot))


def open_deadlines_by_day(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the daily reporting workload: events received, within their reporting window, or due."""
    return compliance.compute_daily_workload(load_silver(spark, snapshot))


def submission_backlog(
    spark: SparkSession, snapshot: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return unsubmitted reportable events, ordered by deadline."""
    return submissions.get_backlog(
        load_inputs(spark, snapshot), load_table(spark, snapshot, "submissions"), as_of
    )


def submission_compliance(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count monthly submissions by status, such as on time, late, not required or unmatched."""
    return submissions.compliance_by_month(
        load_inputs(spark, snapshot), load_table(spark, snapshot, "submissions")
    )


def exposure_adjusted_rates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each drug's event rate per thousand patients treated in a month."""
    return exposure.rates_per_thousand(
        load_inputs(spark, snapshot), load_table(spark, snapshot, "prescriptions")
    )


def score_composition(spark: SparkSession, snapshot: str) -> DataFrame:
    """Break down each risk tier by which of the four score components is largest."""
    return scores.summarize_score_components(load_silver(spark, snapshot))


def approx_score_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the median and upper percentiles of total score per drug, for evaluating tier thresholds."""
    return scores.quantiles_per_drug(load_silver(spark, snapshot))


def reporting_threshold_curve(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count reportable events and missed serious events at each candidate score threshold."""
    return scores.compute_threshold_curve(load_silver(spark, snapshot))


def rescore_with_proposals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Evaluate the impact of each weight proposal on risk tiers and reporting workload."""
    proposed_rules = scores.build_proposed_rules(
        load_table(spark, snapshot, "weight_proposals")
    )
    return scores.compare_rules(load_silver(spark, snapshot), proposed_rules)


def drug_symptom_disproportionality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute reporting ratios to identify symptoms reported disproportionately often with a drug."""
    return disproportionality.compute_reporting_ratios(load_reports(spark, snapshot))


def masked_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find drug-symptom signals masked by another drug's high report volume for the same symptom."""
    return disproportionality.find_masked_signals(load_reports(spark, snapshot))


def signal_detection_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the month each drug-symptom signal was first detected and whether it has persisted."""
    return disproportionality.backtest_signal_detection(load_reports(spark, snapshot))


def gender_specific_reactions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find drug reactions whose reporting rates differ markedly between women and men."""
    return disproportionality.find_gender_differences(load_silver(spark, snapshot))


def stratified_odds_ratios(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute drug-symptom odds ratios adjusted for age and gender."""
    return disproportionality.compute_stratified_odds_ratios(
        load_silver(spark, snapshot)
    )


def approx_top_drug_symptoms(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find the most frequently reported drug-symptom pairs."""
    return disproportionality.find_frequent_pairs(load_reports(spark, snapshot))


def drug_pair_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find potential interactions between drugs reported for the same patient on the same day."""
    return interactions.find_pair_signals(load_reports(spark, snapshot))


def co_reported_drug_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster frequently co-reported drugs so that a regimen can be investigated as a whole."""
    return interactions.cluster_regimens(drug_pair_signals(spark, snapshot))


def patient_episodes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group each patient's reports into illness episodes and flag those that worsened."""
    return patients.build_episodes(load_reports(spark, snapshot))


def recurring_reactions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find symptoms that recur for the same patient and drug."""
    return patients.find_recurring_reactions(load_reports(spark, snapshot))


def duplicate_case_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster duplicates, follow-ups and reports from multiple reporters into cases."""
    return patients.merge_duplicate_cases(load_reports(spark, snapshot))


def approx_patients_affected(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct patients per drug and year from materialized monthly HyperLogLog sketches."""
    return reach.estimate_patients_per_year(
        materialize(
            reach.build_monthly_sketches(load_reports(spark, snapshot)), "sketches"
        )
    )
