"""Query entry points that fit each model to a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sidewatch.models import (
    anomalies,
    forecast,
    profiles,
    regression,
    shrinkage,
    syndromes,
    triage,
    watch_list,
)
from sidewatch.models.profiles import SymptomProfiles
from sidewatch.plans.silver import load_silver
from sidewatch.sources.snapshot import MID_YEAR, load_inputs, load_reports, load_table


def empirical_bayes_signals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute observed-to-expected ratios per drug and symptom, shrunk to reduce false positives for rare pairs."""
    return shrinkage.compute_shrunk_ratios(load_reports(spark, snapshot))


def serious_outcome_model(
    spark: SparkSession, snapshot: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Predict the probability of a serious outcome for post-cutoff reports, alongside the rule-based score."""
    return triage.predict_serious_outcomes(load_silver(spark, snapshot), cutoff)


def severity_imputation(
    spark: SparkSession, snapshot: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Impute missing or invalid severity values, which can otherwise hide reportable events."""
    return triage.impute_severity(load_inputs(spark, snapshot).reports, cutoff)


def learned_symptom_weights(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fit symptom weights to observed outcomes and return them alongside the rule-based weights."""
    return regression.learn_symptom_weights(load_reports(spark, snapshot))


def risk_factor_odds_ratios(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the odds ratios of a serious outcome for age, each comorbidity and a black box warning."""
    return regression.estimate_odds_ratios(load_silver(spark, snapshot))


def similar_drug_profiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find each drug's five most similar drugs by symptom profile, so an investigation can be extended to them."""
    return profiles.look_alikes(SymptomProfiles.of(load_reports(spark, snapshot)))


def drug_profile_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster drugs by symptom profile to find groups with similar side effects across drug classes."""
    return profiles.families(SymptomProfiles.of(load_reports(spark, snapshot)))


def likely_unreported_reactions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a watch list of likely but unreported symptoms for each drug, based on similar drugs and its class."""
    all_profiles = SymptomProfiles.of(load_reports(spark, snapshot), min_reports=1)
    return watch_list.predict_unreported_reactions(
        all_profiles, load_table(spark, snapshot, "drugs")
    )


def frequent_symptom_sets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find frequently co-occurring symptom sets and how often each has a fatal outcome."""
    return syndromes.mine_symptom_sets(load_reports(spark, snapshot))


def symptom_syndromes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer latent syndromes from the symptom lists and estimate each drug's mixture of them."""
    return syndromes.fit_syndrome_mixture(load_reports(spark, snapshot))


def unusual_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag reports with an anomalous mix of symptoms, outcome, patient and drug as possible new reactions or errors."""
    return anomalies.detect_anomalies(load_inputs(spark, snapshot))


def class_volume_forecast(
    spark: SparkSession, snapshot: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Forecast monthly event volume per drug class six months ahead, alongside the actual counts."""
    return forecast.forecast_class_volumes(load_silver(spark, snapshot), cutoff)
