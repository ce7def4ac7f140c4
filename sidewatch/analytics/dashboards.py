"""Event measures aggregated by risk tier, drug, manufacturer and patient segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)

from sidewatch.functions import measures
from sidewatch.functions.dates import event_month, month_label
from sidewatch.functions.literals import label_position
from sidewatch.functions.measures import event_measures, is_high_risk
from sidewatch.functions.text import distinct_terms, normalize_or_null
from sidewatch.operators.distinct import distinct_counts
from sidewatch.operators.joins import find_hot_keys, is_hot_key, null_safe_join
from sidewatch.operators.ranking import sort_packed, top_n
from sidewatch.operators.sizing import estimate_partition_count
from sidewatch.rules import COMORBIDITIES, RISK_TIERS
from sidewatch.schemas import REPORT_STRING_COLUMNS, SIGNAL_KEY, SILVER
from sidewatch.sources.scratch import materialize

ELDERLY_AGE = 65
CUBE_EVENTS_PER_TASK = 100_000

# The bit that each cube dimension sets in the `rolled_up` grouping ID when it is rolled up.
_CUBE = {"drug_class": 4, "risk_tier": 2, "year_month": 1}


def by_risk_tier(silver: DataFrame) -> DataFrame:
    """Aggregate event measures by risk tier, highest risk first."""
    return (
        silver.groupBy("risk_tier")
        .agg(*event_measures())
        .orderBy(label_position(RISK_TIERS, col("risk_tier")))
    )


def by_drug_class(silver: DataFrame) -> DataFrame:
    """Aggregate event measures by unnormalized drug class, highest mean score first."""
    return (
        silver.groupBy("drug_class")
        .agg(
            *event_measures(),
            _drug_count(),
            F.max("total_score").alias("max_total_score"),
        )
        .orderBy(desc("avg_total_score"), asc_nulls_last("drug_class"))
    )


def by_warning(silver: DataFrame) -> DataFrame:
    """Aggregate event measures, hospitalizations and death rate by black box warning (true, false or null)."""
    hospitalizations = count_if(col("outcome") == "hospitalized").alias(
        "hospitalizations"
    )
    return (
        silver.groupBy("black_box_warning")
        .agg(*event_measures(), _drug_count(), hospitalizations)
        .withColumn("death_rate_pct", 100 * col("deaths") / col("event_count"))
    )


def by_comorbidities(silver: DataFrame) -> DataFrame:
    """Aggregate event measures by combination of comorbidity flags, treating null as distinct from false."""
    return (
        silver.groupBy(
            *COMORBIDITIES, measures.comorbidity_count().alias("comorbidity_count")
        )
        .agg(_patient_count(), *event_measures())
        .orderBy(desc("avg_total_score"))
    )


def comorbidities_of_stored(silver: DataFrame) -> DataFrame:
    """Compute `by_comorbidities`, counting patients in tasks of bounded size. `silver` should be cheap to rescan."""
    metrics = silver.groupBy(*COMORBIDITIES).agg(*event_measures())
    patient_counts = distinct_counts(silver, COMORBIDITIES, "patient_id", "patients")
    counts = [
        measures.comorbidity_count().alias("comorbidity_count"),
        zeroifnull("patients").alias("patient_count"),
    ]
    return (
        null_safe_join(metrics, patient_counts, COMORBIDITIES, "left")
        .select(*COMORBIDITIES, *counts, *metrics.drop(*COMORBIDITIES).columns)
        .orderBy(desc("avg_total_score"))
    )


def by_demographics(silver: DataFrame) -> DataFrame:
    """Aggregate event measures by age band and gender."""
    group_cols = [
        measures.age_band().alias("age_band"),
        measures.gender_group().alias("gender_group"),
    ]
    return silver.groupBy(*group_cols).agg(_patient_count(), *event_measures())


def by_manufacturer(silver: DataFrame) -> DataFrame:
    """Aggregate event measures by manufacturer, with counts of its drugs and of those under investigation.

    A drug's investigation status uses all its events, even if conflicting records list different manufacturers.
    """
    events = silver.withColumn("manufacturer", normalize_or_null("manufacturer"))
    per_product = events.groupBy("manufacturer", *SIGNAL_KEY).agg(
        *measures.signal_counts(),
        count_if("fda_reportable").alias("fda_reportable_count"),
        F.sum("total_score").alias("score_sum"),
    )
    signal_window = Window.partitionBy(*SIGNAL_KEY)
    flagged = per_product.withColumns(
        {
            f"signal_{name}": F.sum(name).over(signal_window)
            for name in ("deaths", "high_risk_events")
        }
    ).withColumn(
        "listed",
        bool_or(measures.requires_investigation("signal_")).over(
            Window.partitionBy("drug_id")
        ),
    )

    scorecard = flagged.groupBy("manufacturer").agg(
        F.sum("total_events").alias("event_count"),
        *[
            F.sum(name).alias(name)
            for name in ("deaths", "high_risk_events", "fda_reportable_count")
        ],
        (F.sum("score_sum") / F.sum("total_events")).alias("avg_total_score"),
        _drug_count(),
        count_distinct(when(col("listed"), col("drug_id"))).alias(
            "drugs_under_investigation"
        ),
    )
    return null_safe_join(
        scorecard,
        events.groupBy("manufacturer").agg(_patient_count()),
        ["manufacturer"],
    )


def risk_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of event measures and exact distinct patient counts over drug class, risk tier and month.

    `rolled_up` is the grouping ID, which distinguishes subtotals from null values. Its bits are 4 for drug class,
    2 for risk tier and 1 for month.
    """
    input_cols = ["patient_id", *_CUBE, "outcome", "fda_reportable", "total_score"]
    events = materialize(
        silver.withColumn("year_month", event_month()).select(*input_cols), "cube"
    )
    metrics = events.cube(*_CUBE).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *event_measures()
    )
    cells = null_safe_join(
        metrics, _count_patients_per_cell(events), ["rolled_up", *_CUBE], "left"
    ).withColumns(
        {
            "year_month": month_label(col("year_month")),
            "patient_count": zeroifnull("patient_count"),
        }
    )
    return cells.select("rolled_up", *cells.drop("rolled_up").columns)


def elderly_high_risk(silver: DataFrame) -> DataFrame:
    """Return high-risk events for elderly patients with a comorbidity, highest score first."""
    events = silver.select(
        *SILVER.names, measures.comorbidity_count().alias("comorbidity_count")
    )
    matches = events.where(
        (col("age") >= ELDERLY_AGE) & (col("comorbidity_count") > 0) & is_high_risk()
    )
    # Materialize because a global sort scans its input twice, first to sample the range partition boundaries.
    materialized = materialize(matches, "elderly")
    string_cols = (
        "gender",
        "risk_tier",
        *REPORT_STRING_COLUMNS,
        "reporting_deadline",
        "drug_name",
        "drug_class",
        "manufacturer",
    )
    return sort_packed(
        materialized,
        string_cols,
        desc("total_score"),
        partitions=estimate_partition_count(materialized),
    )


def top_symptoms(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the symptom terms found in the most high-risk events, whether or not they have a scoring weight."""
    mentions = silver.where(is_high_risk()).select(
        explode(distinct_terms()).alias("symptom")
    )
    per_term = mentions.groupBy("symptom").agg(F.count("*").alias("event_count"))
    return top_n(per_term, [desc("event_count"), asc("symptom")], count)


def _count_patients_per_cell(events: DataFrame) -> DataFrame:
    """Count distinct patients per cube cell, partitioning by patient with a bounded number of events per task."""
    patient_events = events.select("patient_id", *_CUBE).dropna(subset="patient_id")
    is_hot = is_hot_key(["patient_id"], find_hot_keys(patient_events, ["patient_id"]))
    grouping_id = col("rolled_up")
    return (
        patient_events.where(~is_hot)
        .union(patient_events.where(is_hot).distinct())
        .repartition(1 + events.count() // CUBE_EVENTS_PER_TASK, "patient_id")
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(_CUBE))))))
        .withColumns(
            {
                name: when(grouping_id.bitwiseAND(bit) == 0, col(name))
                for name, bit in _CUBE.items()
            }
        )
        .distinct()
        .groupBy("rolled_up", *_CUBE)
        .agg(F.count("*").alias("patient_count"))
    )


def _drug_count() -> Column:
    return count_distinct("drug_id").alias("drug_count")


def _patient_count() -> Column:
    return count_distinct("patient_id").alias("patient_count")
