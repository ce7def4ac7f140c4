"""Shared predicates, grouping expressions and aggregations for silver-layer data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring,
    upper,
    when,
    zeroifnull,
)

from sidewatch.functions.literals import bucketize, label_position
from sidewatch.functions.text import normalize_text
from sidewatch.rules import (
    COMORBIDITIES,
    HIGH_RISK_TIERS,
    OUTCOME_WEIGHTS,
    SERIOUS_OUTCOMES,
    MIN_SIGNAL_EVENTS,
    SIGNAL_STRENGTHS,
)

AGE_BANDS = ("under_50", "50_to_64", "65_plus", "unknown")
GENDER_GROUPS = ("F", "M", "unknown")
SIGNAL_COUNTS = ("total_events", "deaths", "high_risk_events")


def is_death() -> Column:
    """Return whether the outcome is exactly 'death'. The published tables do not count 'Death' or ' death'."""
    return col("outcome").eqNullSafe("death")


def is_normalized_death() -> Column:
    """Return whether the outcome is 'death', ignoring case and surrounding whitespace."""
    return normalize_text("outcome").eqNullSafe("death")


def has_known_outcome() -> Column:
    """Return whether the outcome is in `OUTCOME_WEIGHTS`, ignoring case and surrounding whitespace."""
    return normalize_text("outcome").isin(*OUTCOME_WEIGHTS)


def is_serious() -> Column:
    """Return whether the outcome is death, a life-threatening condition or hospitalization."""
    return coalesce(normalize_text("outcome").isin(*SERIOUS_OUTCOMES), lit(False))


def is_high_risk() -> Column:
    """Return whether the event's risk tier is HIGH or CRITICAL."""
    return col("risk_tier").isin(*HIGH_RISK_TIERS)


def comorbidity_count() -> Column:
    """Count the patient's comorbidity flags that are true, treating null as false."""
    return sum(col(flag).eqNullSafe(True).cast("int") for flag in COMORBIDITIES)


def age_band() -> Column:
    """Bucket `age` into one of `AGE_BANDS`."""
    band = bucketize(col("age"), [(50, "50_to_64"), (65, "65_plus")], below="under_50")
    return when(col("age").isNull(), "unknown").otherwise(band)


def gender_group() -> Column:
    """Map the first letter of `gender` to one of `GENDER_GROUPS`."""
    initial = upper(substring("gender", 1, 1))
    return when(initial.isin("F", "M"), initial).otherwise("unknown")


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return zeroifnull(
        F.sum(when(condition, col(amount) if isinstance(amount, str) else amount))
    )


def signal_counts() -> list[Column]:
    """Return the `SIGNAL_COUNTS` aggregations used to classify signal strength."""
    return [
        count("*").alias("total_events"),
        count_if(is_death()).alias("deaths"),
        count_if(is_high_risk()).alias("high_risk_events"),
    ]


def event_measures() -> list[Column]:
    """Return the event aggregations shared by all dashboards."""
    return [
        count("*").alias("event_count"),
        count_if(is_death()).alias("deaths"),
        count_if(is_high_risk()).alias("high_risk_events"),
        count_if("fda_reportable").alias("fda_reportable_count"),
        avg("total_score").alias("avg_total_score"),
    ]


def signal_strength(prefix: str = "") -> Column:
    """Classify signal strength from the `SIGNAL_COUNTS` columns, with `prefix` prepended to each column name."""
    return (
        when(col(f"{prefix}deaths") > 0, "STRONG")
        .when(col(f"{prefix}high_risk_events") >= MIN_SIGNAL_EVENTS, "MODERATE")
        .when(col(f"{prefix}total_events") >= MIN_SIGNAL_EVENTS, "WEAK")
        .otherwise("MINIMAL")
    )


def requires_investigation(prefix: str = "") -> Column:
    """Return whether the prefixed `SIGNAL_COUNTS` columns indicate a STRONG or MODERATE signal."""
    return (col(f"{prefix}deaths") > 0) | (
        col(f"{prefix}high_risk_events") >= MIN_SIGNAL_EVENTS
    )


def strength_rank(strength: Column) -> Column:
    """Rank signal strength from 1 (STRONG) to 4 (MINIMAL)."""
    return label_position(SIGNAL_STRENGTHS, strength)
