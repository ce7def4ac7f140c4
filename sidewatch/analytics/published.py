"""The safety team's predefined queries, run against the published tables without recomputing scores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from sidewatch.analytics import compliance, dashboards, signals, trends
from sidewatch.operators.sizing import estimate_partition_count
from sidewatch.quality.validation import compliance_summary
from sidewatch.session import run_in_parallel
from sidewatch.sources import files
from sidewatch.sources.outputs import SIGNALS, SILVER, TRENDS, WORKLIST, OutputTable
from sidewatch.sources.tables import COMPRESSION


class PublishedQuery(NamedTuple):
    """A query definition: the smallest sufficient source table, its transformation, and the control total column."""

    table: OutputTable
    ask: Callable[[DataFrame], DataFrame]
    control_column: str


def _with_urgency(worklist: DataFrame) -> DataFrame:
    return compliance.label_urgency(worklist, estimate_partition_count(worklist))


PUBLISHED_QUERIES = {
    "risk_tier_summary": PublishedQuery(SILVER, dashboards.by_risk_tier, "event_count"),
    "most_dangerous_drugs": PublishedQuery(SIGNALS, signals.most_dangerous, "deaths"),
    "deadline_urgency": PublishedQuery(WORKLIST, _with_urgency, "total_score"),
    "drug_class_risk": PublishedQuery(SILVER, dashboards.by_drug_class, "drug_count"),
    "elderly_high_risk": PublishedQuery(
        SILVER, dashboards.elderly_high_risk, "comorbidity_count"
    ),
    "month_over_month": PublishedQuery(
        TRENDS, trends.month_over_month, "prev_month_events"
    ),
    "top_symptoms": PublishedQuery(SILVER, dashboards.top_symptoms, "event_count"),
    "investigation_list": PublishedQuery(
        SIGNALS, signals.to_investigate, "high_risk_events"
    ),
    "comorbidity_profile": PublishedQuery(
        SILVER, dashboards.comorbidities_of_stored, "patient_count"
    ),
    "black_box_outcomes": PublishedQuery(
        SILVER, dashboards.by_warning, "hospitalizations"
    ),
    "fda_check": PublishedQuery(WORKLIST, compliance_summary, "due_within_3_days"),
}


def answer(spark: SparkSession, target_root: str, name: str) -> DataFrame:
    """Run the named query from `PUBLISHED_QUERIES`. Days until deadline are as of the last refresh."""
    return PUBLISHED_QUERIES[name].ask(
        PUBLISHED_QUERIES[name].table.read(spark, target_root)
    )


def write_query_results(
    spark: SparkSession,
    target_root: str,
    output_dir: str,
    names: Iterable[str] = tuple(PUBLISHED_QUERIES),
) -> DataFrame:
    """Write each full result to a new directory in `output_dir`, and return its written row count and control total."""

    def write_result(name: str) -> DataFrame:
        result = answer(spark, target_root, name)
        path = files.join_path(output_dir, name)
        result.write.parquet(path, compression=COMPRESSION)
        control_total = zeroifnull(F.sum(PUBLISHED_QUERIES[name].control_column)).alias(
            "figure"
        )
        written = spark.read.schema(result.schema).parquet(path)
        return written.agg(
            lit(name).alias("query_name"), count("*").alias("row_count"), control_total
        )

    return reduce(DataFrame.unionByName, run_in_parallel(spark, write_result, names))
