"""Longitudinal patient analytics: episodes, recurring reactions and case deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    forall,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sidewatch.functions import scoring
from sidewatch.functions.dates import event_day
from sidewatch.functions.text import term_set, terms
from sidewatch.operators.components import connected_components
from sidewatch.operators.joins import find_hot_keys, is_hot_key, skew_aware_join
from sidewatch.operators.sessions import with_sessions
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.sources.scratch import materialize


def build_episodes(
    reports: DataFrame, max_gap_days: int = 30, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each patient's reports into episodes whose consecutive event days are at most `max_gap_days` apart.

    `worsened` is true if a later day has a higher severity score than the first.
    """
    dated = _filter_dated_reports(reports)
    day = col("event_day")
    patient_days = dated.select("patient_id", "event_day").distinct()
    sessions = with_sessions(
        patient_days, ["patient_id"], "event_day", max_gap_days, first_day=day
    )
    score = col("severity_score")
    first_day_score = F.max(when(day == col("first_day"), score))
    return (
        skew_aware_join(
            dated.withColumn("severity_score", scoring.severity_score(rules)),
            sessions,
            ["patient_id", "event_day"],
        )
        .groupBy("patient_id", col("session_no").alias("episode_no"), "first_day")
        .agg(
            F.max(day).alias("last_day"),
            count("*").alias("report_count"),
            count_distinct("drug_id").alias("drug_count"),
            F.max(score).alias("max_severity_score"),
            (F.max(score) > first_day_score).alias("worsened"),
        )
    )


def find_recurring_reactions(reports: DataFrame, follow_up_days: int = 30) -> DataFrame:
    """Count, per drug and symptom, the patients whose symptom recurred after more than `follow_up_days`."""
    mentions = (
        _filter_dated_reports(reports)
        .where(col("drug_id").isNotNull())
        .select("drug_id", "patient_id", "event_day", explode(terms()).alias("symptom"))
    )
    spans = mentions.groupBy("drug_id", "symptom", "patient_id").agg(
        datediff(F.max("event_day"), F.min("event_day")).alias("span")
    )
    is_recurring = col("span") > follow_up_days
    return (
        spans.groupBy("drug_id", "symptom")
        .agg(
            count("*").alias("patient_count"),
            count_if(is_recurring).alias("recurring_patients"),
            avg(when(is_recurring, col("span"))).alias("avg_span_days"),
        )
        .where(col("recurring_patients") > 0)
    )


def merge_duplicate_cases(
    reports: DataFrame, max_gap_days: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate resubmissions, follow-ups and reports from multiple reporters into one row per case.

    Two reports for a patient are linked if their event days are at most `max_gap_days` apart and
    they share a term, or both have none. A case is a connected component of these links.

    A case never spans patient sessions, and most sessions are trivially a single case. Graph clustering is used only
    for the remaining sessions and for hot-key patients, who have too many reports to collect into an array.
    """
    derived_cols = {
        "terms": array_join(term_set(), ","),
        "outcome_score": scoring.outcome_score(rules),
    }
    dated = (
        _filter_dated_reports(reports)
        .withColumns(derived_cols)
        .select("patient_id", "event_day", "drug_id", *derived_cols)
    )
    is_hot = is_hot_key(["patient_id"], find_hot_keys(reports, ["patient_id"]))
    all_terms = array_distinct(_split_terms(array_join("run.terms", ",")))
    sessions = (
        with_sessions(dated.where(~is_hot), ["patient_id"], "event_day", max_gap_days)
        .groupBy("patient_id", "session_no")
        .agg(collect_list(struct("event_day", "drug_id", *derived_cols)).alias("run"))
        .select(
            "patient_id",
            array_min("run.event_day").alias("first_day"),
            array_max("run.event_day").alias("last_day"),
            size("run").cast("bigint").alias("report_count"),
            size(array_compact(array_distinct("run.drug_id")))
            .cast("bigint")
            .alias("drug_count"),
            array_join(sort_array(all_terms), ",").alias("symptom_terms"),
            array_max("run.outcome_score").alias("max_outcome_score"),
            when(~_is_single_case(col("run"), max_gap_days), col("run")).alias(
                "unsettled"
            ),
        )
    )
    sessions = materialize(sessions, "runs")
    unresolved_reports = sessions.select("patient_id", inline("unsettled")).unionByName(
        dated.where(is_hot)
    )
    resolved_cases = sessions.where(col("unsettled").isNull()).drop("unsettled")
    return resolved_cases.unionByName(
        _cluster_linked_reports(unresolved_reports, max_gap_days)
    )


def _split_terms(joined_terms: Column) -> Column:
    return split(joined_terms, ",")


def _is_single_case(session: Column, max_gap_days: int) -> Column:
    """Check whether a session's reports all share a term, or span at most `max_gap_days` and link up in one pass."""
    term_arrays = transform(array_distinct(session["terms"]), _split_terms)
    first_terms = _split_terms(session[0]["terms"])

    def merge_overlapping(acc: Column, report_terms: Column) -> Column:
        return when(
            arrays_overlap(acc, report_terms), array_union(acc, report_terms)
        ).otherwise(acc)

    def overlaps_all(acc: Column) -> Column:
        return forall(
            term_arrays, lambda report_terms: arrays_overlap(acc, report_terms)
        )

    shared = aggregate(
        term_arrays,
        first_terms,
        lambda acc, report_terms: array_intersect(acc, report_terms),
    )
    within_gap = (
        datediff(array_max(session["event_day"]), array_min(session["event_day"]))
        <= max_gap_days
    )
    return (size(shared) > 0) | (
        within_gap
        & aggregate(term_arrays, first_terms, merge_overlapping, overlaps_all)
    )


def _cluster_linked_reports(reports: DataFrame, max_gap_days: int) -> DataFrame:
    """Cluster any number of reports into cases using connected components."""
    versions = reports.groupBy("patient_id", "event_day", "drug_id", "terms").agg(
        count("*").alias("copies"), F.max("outcome_score").alias("outcome_score")
    )
    # The generated IDs are non-deterministic, so materialize them before reuse.
    versions = materialize(
        versions.withColumn("node", monotonically_increasing_id()), "versions"
    )
    components = connected_components(
        materialize(_links(versions, max_gap_days), "links")
    )
    clustered = skew_aware_join(
        versions, materialize(components, "cases"), ["node"], hot_keys=[]
    )
    clustered = clustered.withColumn("case", coalesce("component", "node"))

    cases = clustered.groupBy("case", "patient_id").agg(
        F.min("event_day").alias("first_day"),
        F.max("event_day").alias("last_day"),
        F.sum("copies").alias("report_count"),
        count_distinct("drug_id").alias("drug_count"),
        F.max("outcome_score").alias("max_outcome_score"),
    )
    case_terms = (
        clustered.select("case", explode(split("terms", ",")).alias("term"))
        .groupBy("case")
        .agg(array_join(sort_array(collect_set("term")), ",").alias("symptom_terms"))
    )
    return cases.join(case_terms, "case").select(
        "patient_id",
        "first_day",
        "last_day",
        "report_count",
        "drug_count",
        "symptom_terms",
        "max_outcome_score",
    )


def _filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null `patient_id` and a parseable `event_day`."""
    dated = reports.where(col("patient_id").isNotNull()).withColumn(
        "event_day", event_day()
    )
    return dated.where(col("event_day").isNotNull())


def _links(versions: DataFrame, max_gap_days: int) -> DataFrame:
    """Build at most one edge per report and term, yielding the same components as an all-pairs comparison.

    All reports in a session for the same patient and term belong to one case, so each is
    linked to the session's first report. Reports without terms share the empty term.
    """
    join_keys = ["patient_id", "term", "event_day"]
    mentions = versions.select(
        "node", "patient_id", "event_day", explode(split("terms", ",")).alias("term")
    )
    daily = mentions.groupBy(*join_keys).agg(
        F.min("node").alias("first_node"), F.max("node").alias("last_node")
    )
    sessions = with_sessions(
        daily,
        ["patient_id", "term"],
        "event_day",
        max_gap_days,
        opener=col("first_node"),
    )
    session_roots = sessions.where(col("last_node") != col("opener")).select(
        *join_keys, "opener"
    )
    edges = skew_aware_join(mentions, session_roots, join_keys, "inner").where(
        col("node") != col("opener")
    )
    return edges.select("node", "opener").toDF("a", "b").distinct()
