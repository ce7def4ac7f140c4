"""Drug co-occurrence analysis. A case consists of all reports for one patient on one event day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, struct

from sidewatch.functions.dates import event_day
from sidewatch.functions.measures import is_serious
from sidewatch.operators.components import connected_components
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.overlap import find_overlapping_pairs
from sidewatch.sources.scratch import materialize


def find_pair_signals(reports: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find drug pairs that share at least `min_shared` cases, with their serious case count and lift.

    A lift of 1 means that the two drugs co-occur as often as expected by chance.
    """
    valid = reports.withColumn("event_day", event_day()).dropna(
        subset=["patient_id", "drug_id", "event_day"]
    )
    exposures = valid.groupBy("patient_id", "event_day", "drug_id").agg(
        bool_or(is_serious()).alias("serious")
    )
    exposures = materialize(exposures, "exposures")

    case_key = ["patient_id", "event_day"]
    cases = exposures.groupBy(*case_key).agg(
        count("*").alias("group_size"), bool_or("serious").alias("flag")
    )
    members = skew_aware_join(
        exposures, cases.where(col("group_size") > 1), case_key, "inner"
    ).select(
        struct(*case_key).alias("group"),
        col("drug_id").alias("item"),
        "group_size",
        "flag",
    )
    pairs = find_overlapping_pairs(materialize(members, "exposures"), min_shared)
    pairs = materialize(
        pairs.toDF("drug_a", "drug_b", "shared_cases", "serious_cases"), "pairs"
    )

    per_drug = exposures.groupBy("drug_id").count()
    joined = pairs
    for side in ("a", "b"):
        joined = skew_aware_join(
            joined,
            per_drug.toDF(f"drug_{side}", f"cases_{side}"),
            [f"drug_{side}"],
            typical=pairs,
        )
    total_cases = cases.agg(count("*").cast("double")).scalar()
    lift = (
        col("shared_cases")
        * total_cases
        / (col("cases_a").cast("double") * col("cases_b"))
    )
    return joined.select(
        "drug_a",
        "drug_b",
        "shared_cases",
        "serious_cases",
        "cases_a",
        "cases_b",
        lift.alias("lift"),
    )


def cluster_regimens(pairs: DataFrame, min_percent: int = 2) -> DataFrame:
    """Cluster drugs into the connected components of the pairs from `find_pair_signals`.

    A pair is an edge if it covers at least `min_percent` of each drug's cases. A group's ID is its smallest drug ID.
    """
    is_frequent = (
        col("shared_cases") * 100 >= greatest("cases_a", "cases_b") * min_percent
    )
    edges = materialize(
        pairs.where(is_frequent).select("drug_a", "drug_b").toDF("a", "b"), "links"
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )

    members = materialize(connected_components(edges), "regimens")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        skew_aware_join(members, groups, ["component"])
        .join(degrees, "node")
        .select(
            col("node").alias("drug_id"),
            "group_id",
            "group_size",
            col("count").alias("link_count"),
        )
    )
