"""Audits of the three input tables for data quality issues that the refresh silently ignores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    transform,
    trunc,
    when,
    year,
)
from pyspark.sql.types import StructField

from sidewatch.functions.dates import event_day, utc_day
from sidewatch.functions.literals import collection_literal
from sidewatch.functions.measures import (
    gender_group,
    has_known_outcome,
    is_normalized_death,
)
from sidewatch.functions.text import (
    distinct_terms,
    has_terms,
    normalize_text,
    normalize_or_null,
    trim_whitespace,
)
from sidewatch.plans.changes import DRUGS, PATIENTS, Dimension
from sidewatch.plans.silver import find_hot_ids, join_by_ids
from sidewatch.rules import DEFAULT_RULES, SEVERITIES, Rules
from sidewatch.schemas import STRING
from sidewatch.sources.bronze import Inputs

MAX_EDIT_DISTANCE = 2


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts for every column, in one scan per table."""

    def profile_column(field: StructField) -> Column:
        blank_count = (
            count_if(trim_whitespace(field.name) == "")
            if field.dataType == STRING
            else lit(0).cast("bigint")
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
            blank_count.alias("blank_count"),
            count_distinct(field.name).alias("distinct_count"),
        )

    profiles = [
        df.agg(array(*map(profile_column, df.schema)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def audit_keys(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return patient and drug ids that are MISSING, COPIED or CONFLICTING, with the number of affected reports.

    `score_spread` is the difference between the highest and lowest risk score among an id's records.
    """

    def audit_dimension(
        table_name: str, dimension: Dimension, records: DataFrame
    ) -> DataFrame:
        key, score = dimension.key, dimension.score(rules)
        per_id = (
            dimension.identified(records)
            .groupBy(key)
            .agg(
                count("*").alias("row_count"),
                count_distinct(struct(*records.columns)).alias("distinct_rows"),
                (F.max(score) - F.min(score)).alias("score_spread"),
            )
        )
        report_counts = (
            dimension.identified(inputs.reports)
            .groupBy(key)
            .agg(count("*").alias("report_count"))
        )
        count_columns = ["row_count", "distinct_rows", "report_count"]
        distinct_rows = col("distinct_rows")
        problem = (
            when(distinct_rows == 0, "MISSING")
            .when(distinct_rows == 1, "COPIED")
            .otherwise("CONFLICTING")
        )
        invalid_keys = (
            per_id.join(report_counts, key, "full")
            .fillna(0, count_columns)
            .where(col("row_count") != 1)
        )
        return invalid_keys.select(
            lit(table_name).alias("table_name"),
            col(key).alias("record_id"),
            problem.alias("problem"),
            *count_columns,
            "score_spread",
        )

    return audit_dimension("patients", PATIENTS, inputs.patients).unionByName(
        audit_dimension("drugs", DRUGS, inputs.drugs)
    )


def find_unscored_terms(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return symptoms and outcomes that have no scoring weight, with spelling suggestions from the known terms."""
    term = col("term")

    def count_unknown_terms(
        kind: str, term_expr: Column, weights: Mapping[str, int]
    ) -> DataFrame:
        counts = (
            reports.select(term_expr.alias("term"))
            .groupBy("term")
            .agg(count("*").alias("report_count"))
        )
        return counts.where(~term.isin("", *weights)).select(
            lit(kind).alias("kind"),
            "term",
            "report_count",
            _closest_term(term, list(weights)).alias("nearest"),
        )

    symptoms = count_unknown_terms(
        "symptom", explode(distinct_terms()), rules.symptom_weights
    )
    outcomes = count_unknown_terms(
        "outcome", normalize_text("outcome"), rules.outcome_weights
    )
    return symptoms.unionByName(outcomes).select(
        "kind", "term", "report_count", "nearest.suggestion", "nearest.edit_distance"
    )


def find_implausible_dates(reports: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return reports whose event date is unparseable, after receipt, before approval or after the patient's death."""
    day = col("event_day")
    with_event_day = reports.withColumn("event_day", event_day())
    deaths = (
        with_event_day.where(is_normalized_death())
        .groupBy("patient_id")
        .agg(F.max(day).alias("death_day"))
    )
    approvals = drugs.groupBy("drug_id").agg(
        F.min("approval_year").alias("approval_year")
    )
    problem = (
        when(day.isNull(), "NO_DAY")
        .when(day > utc_day("received_at"), "AFTER_RECEIPT")
        .when(year(day) < col("approval_year"), "BEFORE_APPROVAL")
        .when(day > col("death_day"), "AFTER_DEATH")
    )
    return (
        join_by_ids(
            with_event_day, deaths, approvals, find_hot_ids(reports, deaths, approvals)
        )
        .select(
            "patient_id",
            "drug_id",
            "event_date",
            "outcome",
            "received_at",
            "event_day",
            problem.alias("problem"),
        )
        .where(col("problem").isNotNull())
    )


def compute_completeness(inputs: Inputs) -> DataFrame:
    """Compute the fraction of reports with each field needed for assessment, by reporter type and quarter received.

    A patient is known if a record has both age and gender. A drug is known if it has any record.
    """
    has_demographics = col("age").isNotNull() & (gender_group() != "unknown")
    patients = (
        inputs.patients.where(has_demographics)
        .select("patient_id", lit(True).alias("known_patient"))
        .distinct()
    )
    drugs = inputs.drugs.select("drug_id", lit(True).alias("known_drug")).distinct()
    checks = {
        "with_patient": col("known_patient"),
        "with_drug": col("known_drug"),
        "with_event_day": event_day().isNotNull(),
        "with_symptoms": has_terms(),
        "with_severity": normalize_text("severity").isin(*SEVERITIES),
        "with_outcome": has_known_outcome(),
    }
    reporter = normalize_or_null("reported_by")
    quarter = trunc(utc_day("received_at"), "quarter")
    pass_rates = [
        (count_if(name) / count("*")).alias(name) for name in (*checks, "complete")
    ]
    return (
        join_by_ids(
            inputs.reports,
            patients,
            drugs,
            find_hot_ids(inputs.reports, patients, drugs),
        )
        .withColumns(checks)
        .withColumn("complete", reduce(and_, map(col, checks)))
        .groupBy(reporter.alias("reporter"), quarter.alias("quarter_start"))
        .agg(count("*").alias("report_count"), *pass_rates)
    )


def _closest_term(term: Column, known_terms: list[str]) -> Column:
    """Return the closest known term within `MAX_EDIT_DISTANCE`.

    Candidates whose length differs by more than that cannot match, so they are skipped.
    """
    candidates = F.filter(
        collection_literal(known_terms, "array<string>"),
        lambda candidate: F.abs(length(candidate) - length(term)) <= MAX_EDIT_DISTANCE,
    )
    distances = transform(
        candidates,
        lambda candidate: struct(
            levenshtein(term, candidate).alias("edit_distance"),
            candidate.alias("suggestion"),
        ),
    )
    return array_min(
        F.filter(distances, lambda match: match["edit_distance"] <= MAX_EDIT_DISTANCE)
    )
