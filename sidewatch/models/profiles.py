"""Similarity search and clustering of drugs by symptom profile, a drug's vector of report counts per term."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from sidewatch.analytics.disproportionality import symptom_counts
from sidewatch.functions.text import has_terms
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.neighbours import find_nearest_neighbours
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.vectors import compute_cosine_similarities, embed
from sidewatch.session import run_in_parallel
from sidewatch.sources.scratch import materialize

# A profile built from fewer reports than this is mostly noise.
MIN_REPORTS = 20

# Clustering has converged when less than this fraction of the drugs would be reassigned.
SETTLED_SHARE = 0.005
MAX_MOVES = 30


@dataclass(frozen=True)
class SymptomProfiles:
    """Materialized symptom profiles.

    `counts` holds the `observed` report count per `drug_id` and `symptom`. `drugs` lists the eligible
    drugs, each with its `report_count` and the L2 norm (`length`) of its profile.
    """

    counts: DataFrame
    drugs: DataFrame

    @classmethod
    def of(cls, reports: DataFrame, min_reports: int = MIN_REPORTS) -> SymptomProfiles:
        """Build profiles for drugs with at least `min_reports` reports that contain a symptom term."""
        counts = symptom_counts(reports)
        norms = counts.groupBy("drug_id").agg(
            sqrt(F.sum(F.pow("observed", 2))).alias("length")
        )
        report_counts = (
            reports.where(has_terms())
            .groupBy("drug_id")
            .agg(F.count("*").alias("report_count"))
        )
        drugs = report_counts.where(col("report_count") >= min_reports).join(
            norms, "drug_id"
        )
        return cls(counts, materialize(drugs, "profiles"))

    def unit_entries(self) -> DataFrame:
        """Return the L2-normalized profiles of `drugs` as rows of `id`, `feature` and `weight`."""
        joined = skew_aware_join(self.counts, self.drugs, ["drug_id"], "inner")
        return joined.select(
            "drug_id", "symptom", col("observed") / col("length")
        ).toDF("id", "feature", "weight")

    def vectors(self) -> DataFrame:
        """Embed the normalized profiles and materialize them as `id`, dense `vector` and `report_count`."""
        report_counts = self.drugs.select(col("drug_id").alias("id"), "report_count")
        # Use a shuffle hash join, since a sort-merge join would sort the dense vectors.
        return materialize(
            embed(self.unit_entries()).join(report_counts.hint("shuffle_hash"), "id"),
            "vectors",
        )

    def neighbours(self, count: int) -> DataFrame:
        """Materialize the `count` approximate nearest neighbours (`other`) of each drug `id`.

        Only drugs with at least `MIN_REPORTS` reports qualify as neighbours.
        """
        has_min_reports = col("report_count") >= MIN_REPORTS
        return materialize(
            find_nearest_neighbours(self.vectors(), count, has_min_reports),
            "neighbours",
        )


def look_alikes(profiles: SymptomProfiles, count: int = 5) -> DataFrame:
    """For each drug, return the `count` other drugs with the most similar profiles.

    An approximate search retrieves twice as many candidates, which are reranked by exact cosine `similarity`.
    """
    pairs = compute_cosine_similarities(
        profiles.neighbours(2 * count), profiles.counts.toDF("id", "feature", "weight")
    )
    order_by = [desc("similarity"), asc("similar_drug_id")]
    ranked = top_n_per_group(
        pairs.toDF("drug_id", "similar_drug_id", "similarity"),
        ["drug_id"],
        order_by,
        count,
    )
    return ranked.select("drug_id", "similar_drug_id", "rank_no", "similarity")


def families(
    profiles: SymptomProfiles, clusters: int = 8, num_runs: int = 3
) -> DataFrame:
    """Group drugs into at most `clusters` clusters using k-means over all their terms.

    The best of `num_runs` runs on the embeddings gives the initial assignments. Drugs are then reassigned to the
    nearest full-profile centroid until convergence. `distance` is from a drug's normalized profile to its centroid.
    """
    entries = materialize(profiles.unit_entries(), "families")
    assignments = materialize(
        _k_means(profiles.vectors(), clusters, num_runs), "families"
    )
    for _ in range(MAX_MOVES):
        distances = materialize(
            _find_nearest_centroids(entries, assignments), "families"
        )
        if (
            distances.agg(
                avg((col("nearest") != col("cluster_id")).cast("int"))
            ).first()[0]
            or 0
        ) < SETTLED_SHARE:
            break
        assignments = distances.select("id", col("nearest").alias("cluster_id"))
    clustered_drugs = profiles.drugs.join(
        distances.withColumnRenamed("id", "drug_id"), "drug_id"
    )
    return clustered_drugs.select("drug_id", "report_count", "cluster_id", "distance")


def _k_means(vectors: DataFrame, clusters: int, num_runs: int) -> DataFrame:
    """Assign each `id` a `cluster_id` using the lowest-cost model from `num_runs` k-means runs."""
    # MLlib fails unless initialization finds k distinct points; each initialization step finds at least one more.
    k = min(clusters, vectors.select(xxhash64("vector")).distinct().count())
    if k < 2:
        return vectors.select("id", lit(0).alias("cluster_id"))
    points = vectors.select("id", array_to_vector(col("vector")).alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            initSteps=k - 1,
            maxIter=40,
            tol=5e-3,
            seed=seed,
            predictionCol="cluster_id",
        ).fit(points)

    best_model = min(
        run_in_parallel(points.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).select("id", "cluster_id")


def _find_nearest_centroids(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each point's `distance` to its assigned centroid and the ID of the `nearest` cluster.

    Centroids are stored as a table with one row per feature. A squared distance is the sum of squared differences over
    the point's own features, plus the centroid's squared values for all other features.
    """
    sizes = dict(assignments.groupBy("cluster_id").count().collect()) or {0: 1}
    labelled = skew_aware_join(entries, assignments, ["id"], "inner")
    centroids = [
        expr(f"sum(if(cluster_id = {cluster}, weight, 0)) / {size} AS mean_{cluster}")
        for cluster, size in sizes.items()
    ]
    centroids = materialize(labelled.groupBy("feature").agg(*centroids), "families")
    squared_norms = centroids.agg(
        *[expr(f"sum(pow(mean_{cluster}, 2))") for cluster in sizes]
    ).first()

    distance_exprs = [
        expr(
            f"sum(pow(weight - mean_{cluster}, 2)) + greatest({squared_norm or 0}D - sum(pow(mean_{cluster}, 2)), 0) AS to_{cluster}"
        )
        for cluster, squared_norm in zip(sizes, squared_norms)
    ]
    squared_distances = (
        skew_aware_join(labelled, centroids, ["feature"], typical=entries)
        .groupBy("id", "cluster_id")
        .agg(*distance_exprs)
    )
    assigned_sq_distance = coalesce(
        *[when(col("cluster_id") == cluster, col(f"to_{cluster}")) for cluster in sizes]
    )
    candidates = [
        struct(col(f"to_{cluster}").alias("square"), lit(cluster).alias("no"))
        for cluster in sizes
    ]
    nearest = array_min(array(*candidates)).no
    return squared_distances.select(
        "id",
        "cluster_id",
        sqrt(assigned_sq_distance).alias("distance"),
        nearest.alias("nearest"),
    )
