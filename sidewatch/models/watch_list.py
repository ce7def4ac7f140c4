"""Predict reactions not yet reported for a drug, based on similar drugs and its drug class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    zeroifnull,
)

from sidewatch.functions.text import normalize_or_null
from sidewatch.models.profiles import MIN_REPORTS, SymptomProfiles
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.sizing import get_shuffle_partitions
from sidewatch.sources.scratch import materialize

NUM_SIMILAR_DRUGS = 10

# A symptom is established for a peer if it reaches both this rate and this report count, which filters out typos.
MIN_ESTABLISHED_RATE = 0.005
MIN_ESTABLISHED_REPORTS = 2

# The drug's class weighs as much as all similar drugs combined would at a similarity of 1.
CLASS_WEIGHT = float(NUM_SIMILAR_DRUGS)

PEERS_PER_TASK = 100_000


def predict_unreported_reactions(
    profiles: SymptomProfiles,
    drugs: DataFrame,
    top_n: int = 5,
    established_rate: float = MIN_ESTABLISHED_RATE,
) -> DataFrame:
    """Return each drug's `top_n` unreported symptoms, ranked by their rate among its peers.

    A drug's peers are the drugs with the most similar profiles, weighted by similarity, and its class as
    a whole; a drug without reports has only its class. `expected_rate` is the weighted share of peer
    reports containing the symptom, and `look_alikes` counts the similar drugs for which it is established.
    """
    classes = drugs.groupBy("drug_id").agg(
        F.min(_peer_key("class", normalize_or_null("drug_class"))).alias("peer")
    )
    classes = materialize(classes.dropna(), "classes")
    class_peers = classes.withColumns({"say": lit(CLASS_WEIGHT), "is_drug": lit(False)})
    similar_drugs = profiles.neighbours(NUM_SIMILAR_DRUGS).where(col("closeness") > 0)
    peers = class_peers.union(
        similar_drugs.select(
            "id", _peer_key("drug", col("other")), "closeness", lit(True)
        )
    )

    # Each peer has dozens of symptoms, so shuffle them as one row and explode afterwards.
    # The drug's own reported symptoms are shuffled as one row each.
    peer_symptoms = skew_aware_join(
        peers,
        _get_established_symptoms(profiles, classes, established_rate),
        ["peer"],
        "inner",
    ).drop("peer")
    reported_symptoms = profiles.counts.select(
        "drug_id", col("symptom").alias("symptoms")
    )
    num_partitions = max(get_shuffle_partitions(peers), peers.count() // PEERS_PER_TASK)
    exploded = (
        peer_symptoms.unionByName(reported_symptoms, allowMissingColumns=True)
        .repartition(num_partitions, "drug_id")
        .select("*", posexplode(split("symptoms", ",")).alias("place", "symptom"))
    )
    rate = get("observed", "place") / col("reports")
    symptom_scores = exploded.groupBy("drug_id", "symptom").agg(
        F.sum(col("say") * rate).alias("weighted_rate"),
        count_if("is_drug").alias("look_alikes"),
        bool_or(col("say").isNull()).alias("reported"),
    )
    unreported = symptom_scores.where(~col("reported"))
    return (
        top_n_per_group(
            unreported, ["drug_id"], [desc("weighted_rate"), asc("symptom")], top_n
        )
        .join(peers.groupBy("drug_id").agg(F.sum("say").alias("say")), "drug_id")
        .join(profiles.drugs, "drug_id", "left")
        .select(
            "drug_id",
            "rank_no",
            "symptom",
            (col("weighted_rate") / col("say")).alias("expected_rate"),
            "look_alikes",
            zeroifnull("report_count").alias("drug_reports"),
        )
    )


def _peer_key(peer_type: str, name: Column) -> Column:
    return concat(lit(f"{peer_type} "), name.cast("string"))


def _get_established_symptoms(
    profiles: SymptomProfiles, classes: DataFrame, established_rate: float
) -> DataFrame:
    """Return the established symptoms as one row per `peer` (a class, or a drug with at least MIN_REPORTS reports).

    `symptoms` is comma-separated, `observed` holds the matching report counts, and `reports` is the peer's total.
    """
    eligible_drugs = profiles.drugs.where(col("report_count") >= MIN_REPORTS)
    members = classes.union(
        eligible_drugs.select("drug_id", _peer_key("drug", col("drug_id")))
    )
    peer_totals = (
        profiles.drugs.join(members, "drug_id")
        .groupBy("peer")
        .agg(F.sum("report_count").alias("reports"))
    )
    grouped = skew_aware_join(profiles.counts, members, ["drug_id"], "inner").groupBy(
        "peer", "symptom"
    )
    candidates = grouped.agg(F.sum("observed").alias("observed")).where(
        col("observed") >= MIN_ESTABLISHED_REPORTS
    )
    candidates = materialize(candidates, "rates")
    established = skew_aware_join(candidates, peer_totals, ["peer"]).where(
        col("observed") / col("reports") >= established_rate
    )
    symptom_counts = sort_array(collect_list(struct("symptom", "observed")))
    agg_exprs = [
        array_join(symptom_counts["symptom"], ",").alias("symptoms"),
        symptom_counts["observed"].alias("observed"),
    ]
    return materialize(established.groupBy("peer", "reports").agg(*agg_exprs), "rates")
