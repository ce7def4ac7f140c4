"""Column expressions for a report's four score components, risk tier, reportability and reporting deadline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    lower,
    try_element_at,
    try_to_date,
    when,
    zeroifnull,
)

from sidewatch.functions.dates import event_day
from sidewatch.functions.literals import bucketize, collection_literal
from sidewatch.functions.text import normalize_text, terms
from sidewatch.rules import DEFAULT_RULES, DUE_SOON_DAYS, URGENT_DAYS, Rules


def term_weight(term: Column, weights: Mapping[str, int]) -> Column:
    """Look up the weight of `term`, returning 0 if it is null or not in `weights`."""
    return coalesce(
        try_element_at(collection_literal(dict(weights), "map<string,int>"), term),
        lit(0),
    )


def sum_term_weights(term_list: Column, weights: Mapping[str, int]) -> Column:
    """Sum the weights of an array of terms."""
    return aggregate(
        term_list, lit(0), lambda total, term: total + term_weight(term, weights)
    )


def symptom_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Sum the term weights in `symptoms`, including duplicates. The score is not capped."""
    return sum_term_weights(terms(), rules.symptom_weights)


def outcome_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Look up the weight of `outcome`, ignoring case and surrounding whitespace.

    The raw value is tried first because normalization is expensive and most values do not need it.
    """
    clean_weights = {
        term: weight
        for term, weight in rules.outcome_weights.items()
        if term == term.strip().lower()
    }
    exact_match_weight = try_element_at(
        collection_literal(clean_weights, "map<string,int>"), col("outcome")
    )
    return coalesce(
        exact_match_weight,
        term_weight(normalize_text("outcome"), rules.outcome_weights),
    )


def severity_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Sum the symptom and outcome scores. The sender-reported `severity` column is not used."""
    return symptom_score(rules) + outcome_score(rules)


def patient_risk_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Sum the points for the age band and each comorbidity. Nulls contribute 0."""
    age_score = bucketize(col("age"), rules.age_points, below=0)
    return sum(
        (_points_if(flag, points) for flag, points in rules.comorbidity_points.items()),
        age_score,
    )


def drug_risk_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the weight of `drug_class` (lowercased but not trimmed) plus points for a black box warning."""
    class_score = term_weight(lower("drug_class"), rules.drug_class_weights)
    return class_score + _points_if("black_box_warning", rules.warning_points)


def total_score() -> Column:
    """Sum `severity_score` and both risk scores. A null patient or drug risk score counts as 0."""
    return (
        col("severity_score")
        + zeroifnull("patient_risk_score")
        + zeroifnull("drug_risk_score")
    )


def risk_tier(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Bucket a total score into a risk tier."""
    return bucketize(
        score,
        [(min_score, tier) for tier, min_score in rules.tier_floors.items()],
        below="LOW",
    )


def is_reportable_severity(
    severity: Column | str, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return whether the sender-reported severity alone requires a report. Case-insensitive, but not trimmed."""
    return _is_one_of(severity, rules.reportable_severities)


def is_reportable_outcome(
    outcome: Column | str, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return whether the outcome alone requires a report. Case-insensitive, but not trimmed."""
    return _is_one_of(outcome, rules.reportable_outcomes)


def fda_reportable(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the total score, `severity` or `outcome` requires a report to the FDA."""
    meets_threshold = score >= rules.reportable_score
    return (
        meets_threshold
        | is_reportable_severity("severity", rules)
        | is_reportable_outcome("outcome", rules)
    )


def reporting_deadline(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the reporting deadline as yyyy-MM-dd, or null if the event is not reportable or has no parseable date."""
    return when(
        col("fda_reportable"),
        date_add(event_day(), rules.reporting_days).cast("string"),
    )


def days_to_deadline(as_of_date: Column) -> Column:
    """Return the number of calendar days from `as_of_date` to `reporting_deadline`, negative if overdue."""
    return datediff(try_to_date("reporting_deadline"), as_of_date)


def urgency(days_left: Column) -> Column:
    """Map the days remaining until a deadline to an urgency label."""
    thresholds = [
        (0, "URGENT"),
        (URGENT_DAYS + 1, "DUE_SOON"),
        (DUE_SOON_DAYS + 1, "ON_TRACK"),
    ]
    return when(days_left.isNull(), "UNKNOWN").otherwise(
        bucketize(days_left, thresholds, below="OVERDUE")
    )


def _points_if(flag: str, points: int) -> Column:
    return when(col(flag), points).otherwise(0)


def _is_one_of(text: Column | str, values: Sequence[str]) -> Column:
    return coalesce(lower(text).isin(*values), lit(False))
