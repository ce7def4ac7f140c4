"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges between bigint nodes `a` and `b`.

    A component is identified by one of its nodes. Each iteration assigns every node to the lowest-hash
    node among itself and its neighbours, then contracts those groups into a smaller graph.
    Ordering by hash rather than by id lets long chains contract at many points in parallel. A node's
    neighbours are only aggregated, never collected, so high-degree nodes cost no more than others.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges), "components"))
        prev_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]), "components")
        if len(mappings) > 1:
            release(prev_edges)

    components = mappings.pop()
    for mapping in reversed(mappings):
        parents = components.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined = skew_aware_join(mapping, parents, ["component"])
        components = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def _choose_representatives(edges: DataFrame) -> DataFrame:
    representative = when(xxhash64("a") <= xxhash64("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), representative.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64("leader")).alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped_edges = edges
    for endpoint in ("a", "b"):
        mapped_edges = skew_aware_join(
            mapped_edges,
            representatives.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            "inner",
            typical=edges,
        )
    cross_edges = mapped_edges.where(col("leader_a") != col("leader_b"))
    endpoints = [
        least("leader_a", "leader_b").alias("a"),
        greatest("leader_a", "leader_b").alias("b"),
    ]
    return cross_edges.select(*endpoints).distinct()
