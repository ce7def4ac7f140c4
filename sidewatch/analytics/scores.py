"""Risk score analysis: component breakdowns, distributions and the impact of proposed weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from sidewatch.functions import scoring
from sidewatch.functions.literals import label_at
from sidewatch.functions.measures import is_serious
from sidewatch.functions.text import normalize_text, terms
from sidewatch.operators.quantiles import cumulative_histogram, percentile
from sidewatch.rules import DEFAULT_RULES, Rules

COMPONENTS = ("symptom", "outcome", "patient", "drug")
WEIGHT_KINDS = ("symptom", "outcome", "drug_class")
MAX_PROPOSAL_ROWS = 10_000


def summarize_score_components(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count events by risk tier and largest score component, with the mean of each component.

    Ties are broken by `COMPONENTS` order. Events with a zero score are assigned the component 'none'.
    """
    outcome_score = col("outcome_score")
    component_scores = array(
        col("severity_score") - outcome_score,
        outcome_score,
        zeroifnull("patient_risk_score"),
        zeroifnull("drug_risk_score"),
    )
    max_score = array_max("parts")
    main_driver = when(
        max_score > 0, label_at(COMPONENTS, array_position("parts", max_score))
    ).otherwise("none")
    avg_exprs = {
        f"avg_{name}_score": avg(col("parts")[index])
        for index, name in enumerate(COMPONENTS)
    }
    summary = (
        silver.withColumn("outcome_score", scoring.outcome_score(rules))
        .withColumn("parts", component_scores)
        .groupBy("risk_tier", main_driver.alias("main_driver"))
        .agg(
            count("*").alias("event_count"),
            *[expr.alias(name) for name, expr in avg_exprs.items()],
        )
    )
    tier_share = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("risk_tier")
    )
    return summary.select(
        "risk_tier",
        "main_driver",
        "event_count",
        tier_share.alias("tier_share"),
        *avg_exprs,
    )


def quantiles_per_drug(silver: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of total score per drug.

    Scores are small integers, so a histogram is both exact and smaller than a quantile sketch.
    """
    return (
        cumulative_histogram(silver, ["drug_id"], "total_score")
        .groupBy("drug_id")
        .agg(
            F.sum("rows").alias("event_count"),
            *[
                percentile("total_score", percent).alias(f"p{percent}_score")
                for percent in (50, 90, 99)
            ],
        )
    )


def compute_threshold_curve(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count reportable events and missed serious events using each observed score as the reporting threshold.

    The severity and outcome rules still apply. The unpartitioned windows process only one row per score.
    """
    always_reportable = scoring.is_reportable_severity(
        "severity", rules
    ) | scoring.is_reportable_outcome("outcome", rules)
    counts_by_score = silver.groupBy(col("total_score").alias("threshold")).agg(
        count_if(always_reportable).alias("anyway"),
        count_if(~always_reportable).alias("undecided"),
        count_if(~always_reportable & is_serious()).alias("serious"),
    )
    score_only_count = F.sum("undecided").over(Window.orderBy(desc("threshold")))
    return counts_by_score.select(
        "threshold",
        (F.sum("anyway").over(Window.partitionBy()) + score_only_count).alias(
            "reportable_events"
        ),
        score_only_count.alias("by_score_alone"),
        (F.sum("serious").over(Window.orderBy("threshold")) - col("serious")).alias(
            "serious_missed"
        ),
    )


def build_proposed_rules(
    proposals: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, Rules]:
    """Build one rule set per proposal from a configuration table of (`proposal`, `kind`, `term`, `weight`)."""
    rows = proposals.take(MAX_PROPOSAL_ROWS + 1)
    if len(rows) > MAX_PROPOSAL_ROWS:
        raise ValueError(
            f"Weight proposals are configuration and may have at most {MAX_PROPOSAL_ROWS} rows"
        )
    proposed_rules = {row.proposal: rules for row in rows}
    for row in rows:
        if row.kind in WEIGHT_KINDS and row.term:
            field = f"{row.kind}_weights"
            weights = {
                **getattr(proposed_rules[row.proposal], field),
                row.term: row.weight,
            }
            proposed_rules[row.proposal] = replace(
                proposed_rules[row.proposal], **{field: weights}
            )
    return proposed_rules


def compare_rules(silver: DataFrame, proposed_rules: Mapping[str, Rules]) -> DataFrame:
    """Summarize risk tier transitions and reportability changes under each proposed rule set.

    All rule sets are evaluated in a single pass, and each event's text is tokenized only once.
    """

    def build_assessment(name: str, rules: Rules, score: Column) -> Column:
        tier = scoring.risk_tier(score, rules)
        reportable = scoring.fda_reportable(score, rules)
        return struct(lit(name), score.alias("new_score"), tier, reportable)

    def compute_total_score(rules: Rules) -> Column:
        symptom_score = scoring.sum_term_weights(col("terms"), rules.symptom_weights)
        outcome_score = scoring.term_weight(col("outcome_term"), rules.outcome_weights)
        return (
            symptom_score
            + outcome_score
            + scoring.patient_risk_score(rules)
            + scoring.drug_risk_score(rules)
        )

    score_cols = {
        f"score_{index}": compute_total_score(rules)
        for index, rules in enumerate(proposed_rules.values())
    }
    assessments = array(
        *[
            build_assessment(name, rules, col(score_col))
            for (name, rules), score_col in zip(proposed_rules.items(), score_cols)
        ]
    )
    assessments = assessments.cast(
        "array<struct<proposal:string,new_score:int,new_tier:string,now_reportable:boolean>>"
    )
    was_reportable = col("fda_reportable")
    now_reportable = col("now_reportable")
    return (
        silver.withColumns(
            {"terms": terms(), "outcome_term": normalize_text("outcome")}
        )
        .withColumns(score_cols)
        .select("risk_tier", "total_score", "fda_reportable", inline(assessments))
        .groupBy("proposal", col("risk_tier").alias("old_tier"), "new_tier")
        .agg(
            count("*").alias("event_count"),
            (F.sum("new_score") - F.sum("total_score")).alias("score_change"),
            count_if(now_reportable & ~was_reportable).alias("newly_reportable"),
            count_if(was_reportable & ~now_reportable).alias("no_longer_reportable"),
        )
    )
