"""Detect reports with unusual field combinations, which may indicate new reactions or data entry errors.

Each report yields a few (value, context) pairs, called claims: symptom given drug, outcome given
symptom severity, severity grade given outcome, and patient group given drug class. A claim's
surprisal is the negative base-2 logarithm of its relative frequency among the *other* reports with
that context, so duplicates do not make a report look normal, and rare contexts cannot produce very
high scores. The context's mean surprisal is then subtracted, so a typical claim scores zero, the
same as a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    desc,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from sidewatch.functions import measures, scoring
from sidewatch.functions.literals import bucketize
from sidewatch.functions.text import distinct_terms, normalize_or_null
from sidewatch.operators.joins import is_hot_key, skew_aware_join
from sidewatch.operators.packing import pack_strings, unpack_strings
from sidewatch.operators.quantiles import cumulative_histogram, percentile
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.sizing import broadcast_budget, fits_size_limit
from sidewatch.plans.silver import find_hot_ids, should_broadcast
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.schemas import REPORT, REPORT_STRING_COLUMNS
from sidewatch.session import run_in_parallel
from sidewatch.sources.bronze import Inputs
from sidewatch.sources.scratch import materialize

# Maps each aspect to its (value column, context column).
ASPECTS = {
    "outcome": ("outcome_term", "gravity"),
    "severity": ("severity_term", "outcome_term"),
    "patient": ("patient", "drug_class"),
    "symptom": ("symptom", "drug_id"),
}
MAX_PLAUSIBLE_AGE = 120

_SYMPTOM_SEVERITY_BANDS = [
    (3, "moderate symptoms"),
    (7, "grave symptoms"),
    (12, "very grave symptoms"),
]


def detect_anomalies(
    inputs: Inputs, top_percent: int = 1, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `top_percent` percent of distinct reports with the highest surprisal, each with its top-scoring claim.

    `surprise_bits` is the sum over the four aspects. Only a report's highest-scoring symptom counts.
    """
    reports = _build_report_features(inputs, rules)
    frequency_tables = run_in_parallel(
        reports.sparkSession,
        lambda aspect: _compute_frequencies(reports, aspect),
        ASPECTS,
    )

    def score_reports(df: DataFrame) -> DataFrame:
        # Keep a running total so that each exploded symptom row only needs one score column.
        df = df.withColumn("surprise_bits", lit(0.0))
        for aspect, frequencies in zip(ASPECTS, frequency_tables):
            df = _with_surprisal(_extract_claims(df, aspect), aspect, frequencies)
            df = df.withColumn(
                "surprise_bits", col("surprise_bits") + col(f"{aspect}_bits")
            )
        return df

    scores = materialize(
        score_reports(reports)
        .groupBy("report")
        .agg(F.max("surprise_bits").alias("bits")),
        "surprise",
    )
    histogram = cumulative_histogram(
        scores.select(ceil("bits", 2).alias("bits")), [], "bits"
    )
    threshold = histogram.agg(percentile("bits", 100 - top_percent)).scalar()
    flagged_ids = materialize(
        scores.where(col("bits") > threshold).select("report"), "unusual"
    )
    can_broadcast = fits_size_limit(flagged_ids, broadcast_budget(flagged_ids))
    flagged = materialize(
        skew_aware_join(
            reports,
            flagged_ids,
            ["report"],
            "left_semi",
            hot_keys=[],
            broadcast=can_broadcast,
        ),
        "unusual",
    )

    # Rescore only the small set of flagged reports to identify their top-scoring claim.
    rescored = top_n_per_group(
        score_reports(flagged), ["report"], [desc("surprise_bits"), asc("position")], 1
    )
    top_claim = greatest(*map(_claim_struct, ASPECTS))
    return rescored.select(
        *REPORT.names,
        "report_count",
        "surprise_bits",
        top_claim["aspect"].alias("oddest_aspect"),
        top_claim["claim"].alias("oddest_claim"),
    )


def _build_report_features(inputs: Inputs, rules: Rules) -> DataFrame:
    """Deduplicate reports and materialize them with a `report` ID, `report_count` and the features for `ASPECTS`."""
    is_plausible_age = col("age").between(0, MAX_PLAUSIBLE_AGE)
    age_band = when(is_plausible_age, measures.age_band()).when(
        ~is_plausible_age, "implausible_age"
    )
    patient_group = concat(age_band, lit(" "), measures.gender_group())
    patients = inputs.patients.groupBy("patient_id").agg(
        F.min(patient_group).alias("patient")
    )
    drugs = inputs.drugs.groupBy("drug_id").agg(
        F.min(normalize_or_null("drug_class")).alias("drug_class")
    )
    patients = materialize(patients, "patients")
    drugs = materialize(drugs, "drugs")
    packed = pack_strings(inputs.reports.select(*REPORT.names), REPORT_STRING_COLUMNS)
    hot_keys = find_hot_ids(inputs.reports, patients, drugs)

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*packed.columns).agg(count("*").alias("report_count"))

    if should_broadcast(patients, "patient_id"):
        enriched = skew_aware_join(
            deduplicate(packed), patients, ["patient_id"], broadcast=True
        )
    else:
        # For non-hot keys, one shuffle on patient_id serves both the deduplication and the join.
        is_hot = is_hot_key(["patient_id"], hot_keys)
        non_hot_reports = deduplicate(packed.where(~is_hot).repartition("patient_id"))
        enriched = skew_aware_join(
            non_hot_reports, patients, ["patient_id"], hot_keys=[], broadcast=False
        ).unionByName(
            skew_aware_join(
                deduplicate(packed.where(is_hot)),
                patients.where(is_hot),
                ["patient_id"],
                broadcast=True,
            )
        )
    enriched = skew_aware_join(
        enriched,
        drugs,
        ["drug_id"],
        hot_keys=hot_keys,
        broadcast=should_broadcast(drugs, "drug_id"),
    )
    features = (
        unpack_strings(enriched, REPORT_STRING_COLUMNS)
        .withColumns(
            {
                f"{name}_term": normalize_or_null(name)
                for name in ("outcome", "severity")
            }
        )
        .withColumn("terms", distinct_terms())
        .withColumn(
            "gravity", scoring.sum_term_weights(col("terms"), rules.symptom_weights)
        )
        .withColumn(
            "gravity",
            bucketize(col("gravity"), _SYMPTOM_SEVERITY_BANDS, below="light symptoms"),
        )
    )
    return materialize(
        features.withColumn("report", monotonically_increasing_id()),
        "reports",
        compression="zstd",
    )


def _extract_claims(reports: DataFrame, aspect: str) -> DataFrame:
    """Return one row per claim for `aspect`, with its `position` among the report's claims for that aspect."""
    if aspect != "symptom":
        return reports.withColumn("position", lit(0))
    return reports.drop("position").select(
        "*", posexplode_outer("terms").alias("position", "symptom")
    )


def _compute_frequencies(reports: DataFrame, aspect: str) -> DataFrame:
    """Build the frequency table for `aspect`, with one row per (value, context) pair.

    `with_value` and `in_context` count the reports with the pair and with the context. `usual_bits` is the context's
    mean surprisal.
    """
    value_col, context_col = ASPECTS[aspect]
    first_claims = measures.sum_if(col("position") == 0, "report_count").alias(
        "first_claims"
    )
    per_value = (
        _extract_claims(reports, aspect)
        .dropna(subset=[value_col, context_col])
        .groupBy(value_col, context_col)
    )
    per_value = materialize(
        per_value.agg(F.sum("report_count").alias("with_value"), first_claims), "claims"
    )

    context_count = F.sum("first_claims")
    mean_surprisal = log2(context_count) + F.sum(
        col("with_value") * _rarity_score(lit(1))
    ) / F.sum("with_value")
    per_context = per_value.groupBy(context_col).agg(
        context_count.alias("in_context"), mean_surprisal.alias("usual_bits")
    )
    return materialize(
        skew_aware_join(per_value.drop("first_claims"), per_context, [context_col]),
        "claims",
    )


def _with_surprisal(df: DataFrame, aspect: str, frequencies: DataFrame) -> DataFrame:
    report_count = col("report_count")
    surprisal = (
        log2(col("in_context") - report_count + 1)
        + _rarity_score(report_count)
        - col("usual_bits")
    )
    return skew_aware_join(df, frequencies, ASPECTS[aspect]).select(
        *df.columns, zeroifnull(surprisal).alias(f"{aspect}_bits")
    )


def _rarity_score(excluded_count: Column) -> Column:
    return -log2(col("with_value") - excluded_count + 0.5)


def _claim_struct(aspect: str) -> Column:
    value_col, context_col = ASPECTS[aspect]
    claim = concat_ws(
        " given drug " if context_col == "drug_id" else " given ",
        value_col,
        context_col,
    )
    return struct(
        col(f"{aspect}_bits").alias("bits"),
        lit(aspect).alias("aspect"),
        claim.alias("claim"),
    )
