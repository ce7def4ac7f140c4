"""Clinical weights and regulatory thresholds used for risk scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Points per symptom term, most severe first. Unlisted terms score 0.
SYMPTOM_WEIGHTS = {
    "cardiac arrest": 10,
    "death": 10,
    "stroke": 10,
    "anaphylaxis": 9,
    "respiratory failure": 9,
    "kidney failure": 8,
    "liver failure": 8,
    "sepsis": 8,
    "breathing difficulty": 7,
    "seizure": 7,
    "bleeding": 6,
    "paralysis": 6,
    "chest pain": 5,
    "hospitalized": 5,
    "edema": 4,
    "jaundice": 4,
    "bruising": 3,
    "rash": 2,
    "swelling": 2,
    "anxiety": 1,
    "dizziness": 1,
    "fatigue": 1,
    "headache": 1,
    "insomnia": 1,
    "itching": 1,
    "nausea": 1,
    "vomiting": 1,
}

# Points per outcome, most severe first.
OUTCOME_WEIGHTS = {
    "death": 20,
    "life-threatening": 15,
    "hospitalized": 8,
    "severe": 6,
    "moderate": 3,
    "mild": 1,
    "recovered": 0,
}

# Points per drug class, highest risk first.
DRUG_CLASS_WEIGHTS = {
    "chemotherapy": 5,
    "anticoagulant": 4,
    "immunosuppressant": 4,
    "antiplatelet": 3,
    "ace_inhibitor": 2,
    "corticosteroid": 2,
    "ssri": 2,
    "antibiotic": 1,
    "antidiabetic": 1,
}

# Points per patient comorbidity flag.
COMORBIDITY_POINTS = {"has_diabetes": 2, "has_hypertension": 1, "has_kidney_disease": 3}
COMORBIDITIES = tuple(COMORBIDITY_POINTS)

# Minimum total score for each risk tier above LOW.
TIER_THRESHOLDS = {"CRITICAL": 30, "HIGH": 20, "MEDIUM": 10}

# Labels, most severe first.
RISK_TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
HIGH_RISK_TIERS = ("CRITICAL", "HIGH")
SIGNAL_STRENGTHS = ("STRONG", "MODERATE", "WEAK", "MINIMAL")
SEVERITIES = ("life-threatening", "severe", "moderate", "mild")
SERIOUS_OUTCOMES = ("death", "life-threatening", "hospitalized")

# Minimum event count for a safety signal. A single event is treated as an isolated incident.
MIN_SIGNAL_EVENTS = 2

# Maximum days remaining for a deadline to be classified as urgent or due soon, respectively.
URGENT_DAYS = 3
DUE_SOON_DAYS = 7


@dataclass(frozen=True)
class Rules:
    """Configuration for report scoring and regulatory reporting.

    `age_points` holds (minimum age, points) pairs; the highest matching age band applies.
    """

    symptom_weights: Mapping[str, int] = field(default_factory=SYMPTOM_WEIGHTS.copy)
    outcome_weights: Mapping[str, int] = field(default_factory=OUTCOME_WEIGHTS.copy)
    drug_class_weights: Mapping[str, int] = field(
        default_factory=DRUG_CLASS_WEIGHTS.copy
    )
    comorbidity_points: Mapping[str, int] = field(
        default_factory=COMORBIDITY_POINTS.copy
    )
    age_points: Sequence[Sequence[int]] = ((50, 1), (65, 3))
    warning_points: int = 3
    tier_floors: Mapping[str, int] = field(default_factory=TIER_THRESHOLDS.copy)
    reportable_severities: Sequence[str] = ("life-threatening", "severe")
    reportable_outcomes: Sequence[str] = ("death", "hospitalized")
    reportable_score: int = 20
    reporting_days: int = 15


DEFAULT_RULES = Rules()
