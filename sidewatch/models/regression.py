"""Regression models that validate the rule-based weights against observed outcomes.

The predictors are a few binary features, so one aggregation yields fixed-size sufficient
statistics, and the fit is exact without another pass over the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count_if

from sidewatch.functions import measures, scoring
from sidewatch.functions.text import terms
from sidewatch.operators.tokens import compute_gram_matrices, vocabulary_indices
from sidewatch.rules import COMORBIDITIES, DEFAULT_RULES, Rules
from sidewatch.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from sidewatch.sources.tables import create_small_dataframe

LEARNED_WEIGHT_SCHEMA = build_schema(
    term=STRING, current_weight=INT, learned_weight=DOUBLE, report_count=BIGINT
)
ODDS_RATIO_SCHEMA = build_schema(
    factor=STRING, odds_ratio=DOUBLE, event_count=BIGINT, serious_events=BIGINT
)

_MAX_NEWTON_ITERATIONS = 50
_TOLERANCE = 1e-10


def learn_symptom_weights(
    reports: DataFrame, penalty: float = 1.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit a ridge regression of outcome score on one indicator per weighted symptom, with an unpenalized intercept."""
    vocabulary = list(rules.symptom_weights)
    intercept_index = len(vocabulary)
    patterns = (
        reports.where(measures.has_known_outcome())
        .groupBy(
            array_append(
                vocabulary_indices(vocabulary, terms()), intercept_index
            ).alias("slots")
        )
        .agg(
            F.count("*").alias("reports"),
            F.sum(scoring.outcome_score(rules)).alias("score"),
        )
    )
    counts, scores = compute_gram_matrices(
        patterns, "slots", intercept_index + 1, col("reports"), col("score")
    )
    if not counts.any():
        return create_small_dataframe(reports.sparkSession, [], LEARNED_WEIGHT_SCHEMA)

    coefficients = np.linalg.solve(
        counts + np.diag([penalty] * intercept_index + [0.0]), scores.diagonal()
    )
    rows = [
        (term, rules.symptom_weights.get(term), float(weight), int(count))
        for term, weight, count in zip(
            [*vocabulary, "(intercept)"], coefficients, counts.diagonal()
        )
    ]
    return create_small_dataframe(reports.sparkSession, rows, LEARNED_WEIGHT_SCHEMA)


def estimate_odds_ratios(silver: DataFrame) -> DataFrame:
    """Estimate the adjusted odds ratios of a serious outcome for age, each comorbidity and a black box warning.

    Events with an unknown factor or outcome are excluded. If the model has no unique finite solution,
    the odds ratios are null.
    """
    flags = [*COMORBIDITIES, "black_box_warning"]
    factors = {
        f"age_{band}": measures.age_band() == band for band in ("50_to_64", "65_plus")
    }
    factors |= {flag: col(flag) for flag in flags}
    grouped_counts = (
        silver.dropna(subset=["age", *flags])
        .where(measures.has_known_outcome())
        .groupBy(*[indicator.alias(name) for name, indicator in factors.items()])
        .agg(F.count("*"), count_if(measures.is_serious()))
        .collect()
    )
    table = np.array([(1, *row) for row in grouped_counts], dtype=np.int64).reshape(
        -1, len(factors) + 3
    )
    design = table[:, :-2]
    event_counts = table[:, -2]
    serious_counts = table[:, -1]

    coefficients = fit_logistic(design, event_counts, serious_counts)
    odds_ratios = (
        [None] * design.shape[1]
        if coefficients is None
        else np.exp(coefficients).tolist()
    )
    rows = zip(
        ["intercept", *factors],
        odds_ratios,
        (event_counts @ design).tolist(),
        (serious_counts @ design).tolist(),
    )
    return create_small_dataframe(silver.sparkSession, rows, ODDS_RATIO_SCHEMA)


def fit_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray | None:
    """Return maximum likelihood coefficients for grouped data by Newton's method, or None if it does not converge."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        fisher_information = (
            design.T * (trials * probabilities * (1 - probabilities))
        ) @ design
        if np.linalg.matrix_rank(fisher_information) < len(coefficients):
            return None
        step = np.linalg.solve(
            fisher_information, design.T @ (successes - trials * probabilities)
        )
        coefficients += step
        if np.abs(step).max() < _TOLERANCE:
            return coefficients
    return None
