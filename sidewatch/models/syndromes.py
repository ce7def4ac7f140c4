"""Symptom co-occurrence models: exact frequent itemsets and a mixture of latent syndromes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    md5,
    pmod,
    posexplode,
    sort_array,
    to_json,
    transform,
    try_divide,
    when,
)

from sidewatch.functions.literals import label_at, label_position
from sidewatch.functions.measures import is_death
from sidewatch.functions.text import has_terms, term_set
from sidewatch.operators.itemsets import mine_frequent_itemsets
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.tokens import (
    get_top_tokens,
    compute_gram_matrices,
    with_probabilities,
    with_softmax,
)
from sidewatch.sources.scratch import materialize, release

NUM_LABEL_TERMS = 5
MAX_REFINEMENTS = 30

# The fit has converged when every syndrome's prevalence changes by less than this between iterations.
_CONVERGENCE_TOLERANCE = 0.002
# Additive smoothing per term, so that a term seen only once is not locked to a single syndrome.
_PSEUDOCOUNT = 0.5
_INIT_NUM_FEATURES = 256
_NUM_RESTARTS = 4
_EM_ITERATIONS = 200
_EPSILON = 1e-6


def mine_symptom_sets(
    reports: DataFrame, min_reports: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of two or more symptom terms.

    A set must appear in at least `min_reports` reports and in at least 1 / `support_denominator` of those with terms.
    """
    weights = [count("*").alias("report_count"), count_if(is_death()).alias("deaths")]
    baskets = materialize(
        reports.where(has_terms()).groupBy(term_set().alias("items")).agg(*weights),
        "baskets",
    )
    total = baskets.agg(F.sum("report_count")).first()[0] or 0
    itemsets = mine_frequent_itemsets(
        baskets,
        ["report_count", "deaths"],
        max(min_reports, math.ceil(total / support_denominator)),
    )
    return itemsets.where(col("set_size") > 1).select(
        col("itemset").alias("symptom_set"),
        "set_size",
        "report_count",
        "deaths",
        try_divide("report_count", lit(total)).alias("support"),
    )


def fit_syndrome_mixture(
    reports: DataFrame, syndromes: int = 12, seed: int = 0
) -> DataFrame:
    """Return each drug's `share` of every syndrome, labelled by its `top_symptoms`. Shares sum to 1 per drug.

    A report lists only a few symptoms, so it is assumed to come from a single syndrome and is soft-assigned by Bayes'
    rule. The mixture is fitted by expectation maximisation (EM) on Spark, with one row per term, including rare terms.
    """
    drug_lists = (
        reports.where(has_terms())
        .groupBy("drug_id", term_set().alias("terms"))
        .agg(count("*").alias("reports"))
    )
    drug_lists = materialize(
        drug_lists.withColumn("list_id", md5(to_json("terms"))), "symptom-lists"
    )
    term_lists = materialize(
        drug_lists.groupBy("list_id", "terms").agg(F.sum("reports").alias("reports")),
        "symptom-lists",
    )
    weighted_sums = [
        expr(f"sum(reports * probabilities[{syndrome}])")
        for syndrome in range(syndromes)
    ]

    posteriors, prevalence = materialize(
        _initialize_posteriors(term_lists, syndromes, seed), "syndromes"
    ), np.zeros(syndromes)
    for _ in range(MAX_REFINEMENTS):
        mentions = posteriors.withColumn("term", explode("terms"))
        masses = materialize(
            mentions.groupBy("term").agg(array(*weighted_sums).alias("masses")),
            "syndromes",
        )
        sizes = (
            np.array([size or 0 for size in posteriors.agg(*weighted_sums).first()])
            + _EPSILON
        )
        prev_prevalence = prevalence
        prevalence = sizes / sizes.sum()
        if np.abs(prevalence - prev_prevalence).max() < _CONVERGENCE_TOLERANCE:
            break
        prev_posteriors, posteriors = posteriors, materialize(
            _compute_posteriors(term_lists, masses, prevalence), "syndromes"
        )
        release(prev_posteriors, masses)

    term_masses = masses.select("term", posexplode("masses").alias("syndrome", "mass"))
    top_terms = top_n_per_group(
        term_masses, ["syndrome"], [desc("mass"), asc("term")], NUM_LABEL_TERMS
    )
    top_terms = sorted(top_terms.collect(), key=lambda row: row.rank_no)
    labels = [
        ", ".join(row.term for row in top_terms if row.syndrome == syndrome)
        for syndrome in range(syndromes)
    ]

    drug_posteriors = skew_aware_join(
        drug_lists.dropna(subset="drug_id"),
        posteriors.select("list_id", "probabilities"),
        ["list_id"],
    )
    totals = array(*weighted_sums).alias("totals")
    drug_totals = drug_posteriors.groupBy("drug_id").agg(
        F.sum("reports").alias("report_count"), totals
    )
    return drug_totals.select(
        "*", posexplode("totals").alias("syndrome_id", "total")
    ).select(
        "drug_id",
        "syndrome_id",
        label_at(labels, col("syndrome_id") + 1).alias("top_symptoms"),
        (col("total") / col("report_count")).alias("share"),
        "report_count",
    )


def _compute_posteriors(
    term_lists: DataFrame, masses: DataFrame, prevalence: np.ndarray
) -> DataFrame:
    """Compute posterior syndrome `probabilities` for each term list from the per-term `masses` (the E-step)."""
    syndromes = range(len(prevalence))
    totals = masses.agg(
        *[
            expr(f"sum(masses[{k}] + {_PSEUDOCOUNT * prevalence[k]}D)")
            for k in syndromes
        ]
    ).first()
    term_probs = [
        f"(masses[{k}] + {_PSEUDOCOUNT * prevalence[k]}D) / {totals[k] or 1}D"
        for k in syndromes
    ]
    log_joint_sql = ", ".join(
        f"ln({prevalence[k]}D) + sum(ln({term_probs[k]}))" for k in syndromes
    )
    mentions = skew_aware_join(
        term_lists.select("list_id", "reports", explode("terms").alias("term")),
        masses,
        ["term"],
    )
    grouped = mentions.groupBy("list_id", "reports")
    scored = grouped.agg(
        collect_list("term").alias("terms"), expr(f"array({log_joint_sql}) AS evidence")
    )
    return with_softmax(scored, col("evidence")).drop("evidence")


def _initialize_posteriors(
    term_lists: DataFrame, syndromes: int, seed: int
) -> DataFrame:
    """Warm-start the posteriors from a biterm model (Yan et al., 2013), which saves hundreds of EM passes.

    The model is fitted on feature co-occurrence counts. The most frequent terms each get their own feature, and the
    rest are hashed into an equal number of buckets. Later passes over the full term table resolve the collisions.
    """
    vocabulary = get_top_tokens(term_lists, "terms", "reports", _INIT_NUM_FEATURES // 2)

    def to_feature_index(term: Column) -> Column:
        hashed_index = len(vocabulary) + pmod(
            F.hash(term), lit(_INIT_NUM_FEATURES // 2)
        )
        position = label_position(vocabulary, term)
        return when(position > 0, position - 1).otherwise(hashed_index)

    encoded = term_lists.withColumn(
        "slots", sort_array(array_distinct(transform("terms", to_feature_index)))
    )
    # Split each mention's weight across its pairs so that a very long term list cannot dominate.
    pair_weight = col("reports") / greatest(F.size("slots") - 1, lit(1))
    (cooccurrence,) = compute_gram_matrices(
        encoded, "slots", _INIT_NUM_FEATURES, pair_weight
    )
    prevalence, term_probs = fit_biterm_model(cooccurrence, syndromes, seed)
    return with_probabilities(
        encoded, col("slots"), np.log(prevalence), np.log(term_probs + _EPSILON)
    ).drop("slots")


def fit_biterm_model(
    cooccurrence: np.ndarray, syndromes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each syndrome's prevalence and term distribution from pair counts, most prevalent syndrome first."""
    rng = np.random.default_rng(seed)
    initial_masses = [
        rng.gamma(1.0, size=(syndromes, len(cooccurrence))) * cooccurrence.any(axis=0)
        for _ in range(_NUM_RESTARTS)
    ]
    fits = [_expectation_maximisation(cooccurrence, mass) for mass in initial_masses]
    _, prevalence, term_probs = max(fits, key=lambda fit: fit[0])
    order = np.argsort(-prevalence, kind="stable")
    return prevalence[order], term_probs[order]


def _expectation_maximisation(
    cooccurrence: np.ndarray, mass: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM from an initial syndrome-by-term `mass`; return the log likelihood, prevalences and term distributions."""
    off_diagonal = ~np.eye(len(cooccurrence), dtype=bool)
    observed = np.where(off_diagonal, cooccurrence, 0.0)
    observed /= max(observed.sum(), 1.0)
    for _ in range(_EM_ITERATIONS):
        mass = mass + _EPSILON / max(mass.size, 1)
        sizes = mass.sum(axis=1) + _EPSILON
        prevalence = sizes / sizes.sum()
        term_probs = mass / sizes[:, None]
        expected = (term_probs.T * prevalence) @ term_probs
        # A term is never paired with itself, so impute the diagonal with the model's expected values.
        off_diagonal_mass = max(expected[off_diagonal].sum(), _EPSILON)
        ratios = np.where(off_diagonal, observed * off_diagonal_mass / expected, 1.0)
        mass = prevalence[:, None] * term_probs * (term_probs @ ratios)
    return (
        float(np.sum(observed * np.log(expected / off_diagonal_mass))),
        prevalence,
        term_probs,
    )
