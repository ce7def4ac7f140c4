"""Historical views built from the change logs: drug label history and point-in-time report scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, max_by, struct, when

from sidewatch.functions.scoring import drug_risk_score
from sidewatch.operators.asof import join_as_of
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from sidewatch.plans.changes import DRUGS, PATIENTS, Dimension, is_delete
from sidewatch.plans.silver import assess_risk, score_reports
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.sources.bronze import Inputs

LABEL_COLUMNS = ("drug_class", "manufacturer", "black_box_warning")


def build_label_history(
    drugs: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history of each drug's `LABEL_COLUMNS`.

    Each numbered version covers a continuous period in which the drug existed with the same label.
    `valid_from` is null for a label from the initial load, and `valid_to` is null for the current one.
    A change that does not modify the label does not create a version.
    """
    order_columns = ["changed_at", "change_seq"]
    drug_exists = col("label").isNotNull()

    changelog = _build_label_changelog(drugs, changes, rules)
    changelog = with_running_aggregates(
        changelog,
        ["drug_id"],
        order_columns,
        previous=max_before(struct(*order_columns, "label")),
    )
    transitions = changelog.where(~col("label").eqNullSafe(col("previous.label"))).drop(
        "previous"
    )
    periods = with_running_aggregates(
        transitions,
        ["drug_id"],
        order_columns,
        earlier=sum_before(drug_exists.cast("int")),
        valid_to=min_after(col("changed_at")),
    )
    return (
        periods.where(drug_exists)
        .select("*", "label.*")
        .select(
            "drug_id",
            (col("earlier") + 1).cast("int").alias("version"),
            *LABEL_COLUMNS,
            drug_risk_score(rules).alias("drug_risk_score"),
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def score_as_of_arrival(
    inputs: Inputs,
    patient_changes: DataFrame,
    drug_changes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each report once, using the patient and drug records as of its `received_at`.

    Later changes never alter a row, so the result can be used to audit past reporting decisions.
    """
    reports = inputs.reports
    scored = score_reports(reports, rules)
    dimension_inputs = [
        (PATIENTS, inputs.patients, patient_changes),
        (DRUGS, inputs.drugs, drug_changes),
    ]
    for dimension, records, changes in dimension_inputs:
        score_history = _build_score_history(
            dimension, records, changes, rules
        ).withColumnRenamed("changed_at", "received_at")
        scored = join_as_of(
            scored,
            score_history,
            dimension.key,
            "received_at",
            dimension.score_name,
            moments=reports,
        )
    return assess_risk(scored, rules).select(
        *reports.columns,
        PATIENTS.score_name,
        DRUGS.score_name,
        "total_score",
        "risk_tier",
        "fda_reportable",
    )


def _build_label_changelog(
    drugs: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Return each drug's `label` in the initial load and after every change, with null for deletes.

    If a drug has conflicting initial records, the one with the highest risk score is used.
    """
    highest_risk_first = [
        drug_risk_score(rules).desc(),
        *map(asc_nulls_last, LABEL_COLUMNS),
    ]
    initial = top_n_per_group(
        DRUGS.identified(drugs), ["drug_id"], highest_risk_first, 1
    )
    label = struct(*LABEL_COLUMNS)
    changed = DRUGS.identified(changes).select(
        "drug_id", "changed_at", "change_seq", when(~is_delete(), label).alias("label")
    )
    return changed.distinct().unionByName(
        initial.select("drug_id", label.alias("label")), allowMissingColumns=True
    )


def _build_score_history(
    dimension: Dimension, records: DataFrame, changes: DataFrame, rules: Rules
) -> DataFrame:
    """Return each id's highest initial score and its score as of each `changed_at`, with null for deletes."""
    score = dimension.score(rules)
    score_name = dimension.score_name
    initial = (
        dimension.identified(records)
        .groupBy(dimension.key)
        .agg(F.max(score).alias(score_name))
    )
    latest_score = max_by(when(~is_delete(), score), "change_seq").alias(score_name)
    changed = (
        dimension.identified(changes)
        .groupBy(dimension.key, "changed_at")
        .agg(latest_score)
    )
    return changed.unionByName(initial, allowMissingColumns=True)
