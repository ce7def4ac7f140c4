"""Report-level predictions from classifiers trained on reports received before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    col,
    concat,
    lit,
    when,
    zeroifnull,
)

from sidewatch.functions import measures, scoring
from sidewatch.functions.dates import received_before
from sidewatch.functions.literals import collection_literal, label_at, label_position
from sidewatch.functions.text import normalize_text, term_set
from sidewatch.models.classifier import TokenClassifier
from sidewatch.rules import COMORBIDITIES, DEFAULT_RULES, SEVERITIES, Rules

_SCORE_THRESHOLDS = (1, 3, 5, 7, 9, 12, 16, 20)
_AGE_THRESHOLDS = (18, 35, 50, 65, 80)


def predict_serious_outcomes(
    silver: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the `probability` of a serious outcome for events with a known outcome received on or after `cutoff`.

    The model uses symptom, patient and drug features, and excludes outcome and severity. `rule_score` is
    a rule-based baseline computed from the same inputs.
    """
    events = silver.where(measures.has_known_outcome()).withColumns(
        {
            "serious": measures.is_serious(),
            "symptom_score": scoring.symptom_score(rules),
        }
    )
    flag_tokens = [
        when(col(flag), _feature_token(flag, lit("yes")))
        for flag in (*COMORBIDITIES, "black_box_warning")
    ]
    tokens = concat(
        term_set(),
        _threshold_tokens("symptom_score", col("symptom_score"), _SCORE_THRESHOLDS),
        _threshold_tokens("age", col("age"), _AGE_THRESHOLDS),
        array_compact(
            array(*flag_tokens, _feature_token("class", normalize_text("drug_class")))
        ),
    )
    events = events.withColumns({"tokens": tokens, "label": col("serious").cast("int")})

    model = TokenClassifier.fit(events.where(received_before(cutoff)), classes=2)
    rule_score = (
        col("symptom_score")
        + zeroifnull("patient_risk_score")
        + zeroifnull("drug_risk_score")
    )
    return model.predict(events.where(~received_before(cutoff))).select(
        "patient_id",
        "drug_id",
        "event_date",
        "symptoms",
        "received_at",
        "serious",
        rule_score.alias("rule_score"),
        col("probabilities")[1].alias("probability"),
    )


def impute_severity(
    reports: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the most likely severity, from symptoms and outcome only, for every report outside the training set.

    This covers reports without a valid severity and reports received on or after `cutoff`. For the latter,
    `stated_severity` can be used to measure accuracy.
    """
    severity = normalize_text("severity")
    stated_severity = col("stated_severity")
    tokens = concat(
        term_set(),
        _threshold_tokens(
            "symptom_score", scoring.symptom_score(rules), _SCORE_THRESHOLDS
        ),
        array_compact(array(_feature_token("outcome", normalize_text("outcome")))),
    )
    labelled = reports.withColumn(
        "stated_severity", when(severity.isin(*SEVERITIES), severity)
    )
    labelled = labelled.withColumns(
        {"tokens": tokens, "label": label_position(SEVERITIES, stated_severity) - 1}
    )

    is_training_row = stated_severity.isNotNull() & received_before(cutoff)
    model = TokenClassifier.fit(
        labelled.where(is_training_row), classes=len(SEVERITIES)
    )
    predicted_severity = label_at(
        SEVERITIES, array_position("probabilities", array_max("probabilities"))
    )
    return model.predict(labelled.where(~is_training_row)).select(
        "patient_id",
        "drug_id",
        "event_date",
        "symptoms",
        "outcome",
        "received_at",
        "stated_severity",
        predicted_severity.alias("predicted_severity"),
    )


def _feature_token(name: str, value: Column) -> Column:
    """Build a "name,value" feature token. The comma prevents collisions with symptom terms."""
    return concat(lit(f"{name},"), value)


def _threshold_tokens(name: str, value: Column, thresholds: tuple[int, ...]) -> Column:
    """Return a token for each of the ascending `thresholds` that `value` reaches, so adjacent ranges share features."""
    num_reached = sum(
        when(value >= threshold, 1).otherwise(0) for threshold in thresholds
    )
    return F.slice(
        collection_literal(
            [f"{name},{threshold}+" for threshold in thresholds], "array<string>"
        ),
        1,
        num_reached,
    )
