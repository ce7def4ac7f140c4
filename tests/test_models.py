"""Test models, sketches and samples against brute-force results, synthetic patterns or held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from sidewatch import schemas
from sidewatch.cli import snapshot_queries
from sidewatch.definitions import with_definitions
from sidewatch.models import (
    anomalies,
    forecast,
    profiles,
    queries,
    regression,
    syndromes,
    triage,
    watch_list,
)
from sidewatch.models.classifier import TokenClassifier
from sidewatch.models.profiles import SymptomProfiles
from sidewatch.plans.silver import enrich
from sidewatch.rules import (
    OUTCOME_WEIGHTS,
    SERIOUS_OUTCOMES,
    SEVERITIES,
    SYMPTOM_WEIGHTS,
)
from sidewatch.sources.snapshot import MID_YEAR, load_inputs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_utc,
    make_df,
    read_records,
    collect_records,
    run_sql,
    build_symptom_profiles,
    parse_symptom_terms,
    collect_tuples,
)

QUERIES = snapshot_queries()
KNOWN_OUTCOME_PREDICATE = f"outcome_term IN {tuple(OUTCOME_WEIGHTS)}"
BEFORE_CUTOFF_PREDICATE = "received_day < DATE '2024-07-01'"


@pytest.fixture(params=["medium_snapshot", "awkward_snapshot"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def select(snapshot: str, statement: str) -> pd.DataFrame:
    return run_sql(snapshot, with_definitions(statement)).to_pandas()


def build_profile_matrix(snapshot: str, min_reports: int) -> pd.DataFrame:
    return (
        pd.DataFrame(
            build_symptom_profiles(
                read_records(snapshot, "adverse_events"), min_reports
            )
        )
        .fillna(0)
        .T
    )


def build_normalized_profiles(snapshot: str) -> pd.DataFrame:
    counts = build_profile_matrix(snapshot, profiles.MIN_REPORTS)
    return counts.div(np.linalg.norm(counts, axis=1), axis=0)


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_prior_strength_maximises_likelihood_over_all_cells(spark, snapshot):
    counts = build_profile_matrix(snapshot, 1)
    observed = counts.to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()

    def log_likelihood_gradient(strength: float) -> float:
        digamma_diff = np.concatenate(
            [[0], np.cumsum(1 / (strength + np.arange(observed.max())))]
        )[observed.astype(int)]
        return np.sum(
            digamma_diff
            - np.log1p(expected / strength)
            + (expected - observed) / (expected + strength)
        )

    result = queries.empirical_bayes_signals(spark, snapshot).toArrow()
    strength = result["prior_strength"][0].as_py()
    assert log_likelihood_gradient(strength * (1 - 1e-6)) > 0
    assert log_likelihood_gradient(
        strength * (1 + 1e-6)
    ) < 0 or strength == pytest.approx(100)
    cells = [
        (counts.index[i], counts.columns[j], observed[i, j], expected[i, j])
        for i, j in np.argwhere(observed)
    ]
    assert_rows_equal(
        result,
        [
            (int(d), s, int(o), e, strength, (o + strength) / (e + strength))
            for d, s, o, e in cells
        ],
    )


def test_learned_weights_match_ridge_regression(spark, snapshot):
    reports = select(
        snapshot,
        f"SELECT terms, outcome_score FROM scored_reports WHERE {KNOWN_OUTCOME_PREDICATE}",
    )
    design = np.array(
        [
            [term in terms for term in SYMPTOM_WEIGHTS] + [True]
            for terms in map(set, reports.terms)
        ],
        float,
    )
    penalty = np.eye(28)[:27]
    weights = np.linalg.lstsq(
        np.vstack([design, penalty]),
        np.append(reports.outcome_score, [0] * 27),
        rcond=None,
    )[0]

    result = queries.learned_symptom_weights(spark, snapshot).toPandas()
    assert list(result.term) == [*SYMPTOM_WEIGHTS, "(intercept)"]
    assert list(result.current_weight.dropna()) == list(SYMPTOM_WEIGHTS.values())
    assert list(result.report_count) == list(design.sum(axis=0))
    assert list(result.learned_weight) == pytest.approx(weights, abs=1e-9)


def test_odds_ratios_satisfy_likelihood_equations(spark, snapshot):
    events = select(
        snapshot,
        f"""SELECT true AS intercept, age BETWEEN 50 AND 64 AS age_50_to_64, age >= 65 AS age_65_plus, has_diabetes,
            has_hypertension, has_kidney_disease, black_box_warning, outcome_term IN {SERIOUS_OUTCOMES} AS serious
        FROM assessed_events WHERE {KNOWN_OUTCOME_PREDICATE}""",
    )
    events = events.dropna().astype(float)
    result = (
        queries.risk_factor_odds_ratios(spark, snapshot).toPandas().set_index("factor")
    )
    design = events[result.index]
    probabilities = 1 / (1 + np.exp(-design @ np.log(result.odds_ratio)))
    assert list(design.T @ (events.serious - probabilities)) == pytest.approx(
        [0] * 7, abs=1e-6
    )
    assert list(result.event_count) == list(design.sum())
    assert list(result.serious_events) == list(design.T @ events.serious)


def test_odds_ratios_are_null_without_finite_fit(spark, empty_snapshot):
    separated_fit = regression.fit_logistic(
        np.array([[1, 0], [1, 1]]), np.array([9, 9]), np.array([4, 9])
    )
    assert separated_fit is None
    assert {
        row[1:]
        for row in collect_tuples(
            queries.risk_factor_odds_ratios(spark, empty_snapshot)
        )
    } == {(None, 0, 0)}


@pytest.mark.parametrize("source", ["small_snapshot", "medium_snapshot"])
def test_outcome_model_outperforms_rule_score_on_holdout(spark, request, source):
    snapshot = request.getfixturevalue(source)
    events_sql = f"""SELECT patient_id, drug_id, event_date, symptoms, received_at,
        outcome_term IN {SERIOUS_OUTCOMES} AS serious, total_score - outcome_score AS rule_score
    FROM assessed_events WHERE {KNOWN_OUTCOME_PREDICATE}"""
    predictions = queries.serious_outcome_model(spark, snapshot)
    assert_matches_sql(
        predictions.drop("probability"),
        snapshot,
        with_definitions(f"{events_sql} AND NOT {BEFORE_CUTOFF_PREDICATE}"),
    )

    result = predictions.toPandas()
    base_rate = select(
        snapshot, f"{events_sql} AND {BEFORE_CUTOFF_PREDICATE}"
    ).serious.mean()
    assert result.probability.between(0, 1).all()
    assert compute_roc_auc(result.probability, result.serious) > compute_roc_auc(
        result.rule_score, result.serious
    )
    assert ((result.probability - result.serious) ** 2).mean() < (
        (base_rate - result.serious) ** 2
    ).mean()


def test_outcome_model_has_no_target_leakage(spark, awkward_snapshot):
    reports, patients, drugs = load_inputs(spark, awkward_snapshot)

    def predict_with_outcome(outcome: str):
        is_holdout = col("received_at") >= lit(parse_utc("2024-07-01"))
        overrides = {
            name: when(is_holdout, outcome).otherwise(reports[name])
            for name in ("outcome", "severity")
        }
        return triage.predict_serious_outcomes(
            enrich(reports.withColumns(overrides), patients, drugs), MID_YEAR
        ).drop("serious")

    assert_rows_equal(
        predict_with_outcome("mild"),
        collect_tuples(predict_with_outcome("life-threatening")),
    )


def test_severity_imputation_outperforms_majority_class_baseline(
    spark, medium_snapshot
):
    severity_sql = f"""SELECT patient_id, drug_id, event_date, symptoms, outcome, received_at,
        if(severity_term IN {SEVERITIES}, severity_term, NULL) AS stated_severity FROM parsed_reports"""
    train_predicate = f"(stated_severity IS NOT NULL AND {BEFORE_CUTOFF_PREDICATE})"
    predictions = queries.severity_imputation(spark, medium_snapshot)
    holdout_sql = with_definitions(f"{severity_sql} WHERE NOT {train_predicate}")
    assert_matches_sql(
        predictions.drop("predicted_severity"), medium_snapshot, holdout_sql
    )

    result = predictions.toPandas()
    assert result.predicted_severity.isin(SEVERITIES).all()
    assert (
        result.groupby(["symptoms", "outcome"], dropna=False)
        .predicted_severity.nunique()
        .max()
        == 1
    )
    majority_class = select(
        medium_snapshot, f"{severity_sql} WHERE {train_predicate}"
    ).stated_severity.mode()[0]
    labelled = result.dropna(subset="stated_severity")
    assert (labelled.predicted_severity == labelled.stated_severity).mean() > (
        labelled.stated_severity == majority_class
    ).mean()


@pytest.mark.parametrize("grades", [[], ["severe"], ["severe", "moderate"]])
def test_severity_imputation_handles_missing_training_classes(spark, grades):
    train_reports = [
        {"symptoms": grade, "severity": grade, "received_at": parse_utc("2024-01-01")}
        for grade in grades * 20
    ]
    test_reports = [
        {"symptoms": symptoms, "received_at": parse_utc("2024-01-01")}
        for symptoms in (" Severe,,", None)
    ]
    result = triage.impute_severity(
        make_df(spark, schemas.RECEIVED_REPORT, train_reports + test_reports), MID_YEAR
    )
    first, second = (row.predicted_severity for row in result.collect())
    assert first in (grades[:1] or SEVERITIES) and second in (grades or SEVERITIES)


def test_classifier_learns_tokens_outside_top_5000(spark):
    token_lists = [
        [f"term {i}" for i in range(start, start + 50)] for start in range(0, 5_000, 50)
    ]
    common_examples = [(tokens, label) for tokens in token_lists for label in (0, 1)]
    train_df = make_df(
        spark,
        "tokens array<string>, label int",
        common_examples * 20 + [(["grave"], 1), (["slight"], 0)] * 30,
    )
    test_df = make_df(
        spark,
        "tokens array<string>",
        [(["grave"],), (["slight"],), (["unseen"],), ([],)],
    )
    predictions = TokenClassifier.fit(train_df, classes=2).predict(test_df).collect()
    grave_prob, slight_prob, *other_probs = (
        row.probabilities[1] for row in predictions
    )
    assert (
        grave_prob > 0.7
        and slight_prob < 0.3
        and other_probs == pytest.approx([0.5, 0.5], abs=0.1)
    )


def test_similar_drugs_have_high_recall_and_exact_cosine_similarity(spark, snapshot):
    unit_vectors = build_normalized_profiles(snapshot)
    similarities = unit_vectors @ unit_vectors.T
    top_k = min(5, len(unit_vectors) - 1)
    result = queries.similar_drug_profiles(spark, snapshot).toPandas()
    hits = 0
    for drug, rows in result.sort_values(
        ["similarity", "similar_drug_id"], ascending=[False, True]
    ).groupby("drug_id"):
        exact_scores = similarities[drug].drop(drug)
        assert (
            list(rows.rank_no) == list(range(1, len(rows) + 1))
            and len(rows) <= 5
            and rows.similar_drug_id.is_unique
        )
        assert list(rows.similarity) == pytest.approx(
            list(exact_scores[rows.similar_drug_id]), abs=1e-12
        )
        hits += (rows.similarity >= exact_scores.nlargest(top_k).min() - 0.02).sum()
    assert hits >= 0.97 * top_k * len(unit_vectors)


def compute_min_k_means_cost(points: np.ndarray, num_clusters: int) -> float:
    costs = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]

        def squared_distances() -> np.ndarray:
            return np.maximum(
                1 - 2 * points @ centroids.T + (centroids**2).sum(axis=1), 0
            )

        while len(centroids) < num_clusters:
            min_sq_distances = squared_distances().min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(40):
            assignments = squared_distances().argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances().min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_k_means_with_restarts(spark, snapshot):
    unit_vectors = build_normalized_profiles(snapshot)
    result = (
        queries.drug_profile_clusters(spark, snapshot).toPandas().set_index("drug_id")
    )
    assert (
        sorted(result.index) == sorted(unit_vectors.index)
        and result.cluster_id.between(0, 7).all()
    )
    result = result.loc[unit_vectors.index]

    centroids = unit_vectors.groupby(result.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        unit_vectors.to_numpy() - centroids.loc[result.cluster_id].to_numpy(), axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(unit_vectors - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    assert list(result.distance) == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.97
    if len(unit_vectors) >= 40:
        assert len(centroids) >= 6
        assert np.sum(assigned_distances**2) <= 1.1 * compute_min_k_means_cost(
            unit_vectors.to_numpy(), 8
        )


def test_clustering_uses_full_profiles_when_embeddings_are_lossy(spark, monkeypatch):
    monkeypatch.setattr(profiles, "embed", partial(profiles.embed, dimensions=2))
    rng = Random(6)
    reports = [
        {
            "drug_id": drug,
            "symptoms": ",".join(
                f"{drug % 2} {term}" for term in rng.sample(range(12), 6)
            ),
        }
        for drug in range(40)
    ]
    result = collect_tuples(
        profiles.families(
            SymptomProfiles.of(make_df(spark, schemas.REPORT, reports), min_reports=1),
            clusters=2,
        )
    )
    assert {(drug % 2, cluster) for drug, _, cluster, _ in result} in (
        {(0, 0), (1, 1)},
        {(0, 1), (1, 0)},
    )


@pytest.mark.parametrize("drugs", [1, 3])
def test_identical_profiles_form_one_cluster(spark, drugs):
    reports = [
        {"drug_id": drug, "symptoms": "rash, Fever"}
        for drug in range(drugs)
        for _ in range(20)
    ]
    identical_profiles = SymptomProfiles.of(
        make_df(
            spark,
            schemas.REPORT,
            [*reports, {"drug_id": 0, "symptoms": " ,"}, {"symptoms": "rash"}],
        )
    )
    assert_rows_equal(
        profiles.families(identical_profiles).select(
            "report_count", F.round("distance", 7)
        ),
        [(20, 0.0)] * drugs,
    )
    assert_rows_equal(
        profiles.look_alikes(identical_profiles).select("similarity"),
        [(1.0,)] * (drugs * (drugs - 1)),
    )


def test_watch_list_outperforms_popularity_baseline(spark, medium_snapshot):
    cutoff = parse_utc("2023-01-01")
    reports = read_records(medium_snapshot, "adverse_events")
    train = build_symptom_profiles(
        report for report in reports if report["received_at"] < cutoff
    )
    holdout = build_symptom_profiles(
        (report for report in reports if report["received_at"] >= cutoff), min_reports=3
    )
    popular_terms = [term for term, _ in sum(train.values(), Counter()).most_common()]

    tables = load_inputs(spark, medium_snapshot)
    train_profiles = SymptomProfiles.of(
        tables.reports.where(col("received_at") < lit(cutoff)), min_reports=1
    )
    suggestions = defaultdict(list)
    for row in (
        watch_list.predict_unreported_reactions(train_profiles, tables.drugs)
        .orderBy("rank_no")
        .collect()
    ):
        assert (
            row.symptom not in train.get(row.drug_id, ()) and 0 < row.expected_rate <= 1
        )
        suggestions[row.drug_id].append(row.symptom)
        assert row.rank_no == len(suggestions[row.drug_id]) <= 5

    hits = sum(term in holdout[drug] for drug in holdout for term in suggestions[drug])
    baseline = {
        drug: [term for term in popular_terms if term not in train.get(drug, ())][:5]
        for drug in holdout
    }
    assert hits > 1.15 * sum(
        term in holdout[drug] for drug in holdout for term in baseline[drug]
    )


def test_drug_without_neighbours_or_class_gets_no_suggestions(spark):
    reports = [{"drug_id": 1, "symptoms": "rash,fever"}] * 20
    reports += [
        {"drug_id": 2, "symptoms": "hiccups"},
        {"drug_id": 3, "symptoms": "rash"},
    ]
    train_profiles = SymptomProfiles.of(
        make_df(spark, schemas.REPORT, reports), min_reports=1
    )
    assert_rows_equal(
        watch_list.predict_unreported_reactions(
            train_profiles, make_df(spark, schemas.DRUG, [])
        ),
        [(3, 1, "fever", 1.0, 1, 1)],
    )


def test_mixture_model_recovers_synthetic_syndromes(spark):
    rng = Random(5)
    syndrome_terms = {
        name: [f"{name} {suffix}" for suffix in "abcde"]
        for name in ("gut", "skin", "heart")
    }
    mixtures = {
        1: {"gut": 0.8, "skin": 0.2},
        2: {"heart": 1.0},
        3: {"skin": 0.5, "heart": 0.5},
    }
    reports = [
        {
            "drug_id": drug,
            "symptoms": ",".join(rng.sample(syndrome_terms[name], rng.randint(1, 3))),
        }
        for drug, mixture in mixtures.items()
        for name, share in mixture.items()
        for _ in range(int(500 * share))
    ]
    edge_cases = [
        {"drug_id": 1},
        {"drug_id": 4, "symptoms": " , "},
        {"symptoms": "GUT A,\tgut b"},
    ]
    result = collect_records(
        syndromes.fit_syndrome_mixture(
            make_df(spark, schemas.REPORT, reports + edge_cases), syndromes=3
        )
    )
    assert len(result) == 9
    for row in result:
        name = row["top_symptoms"].split()[0]
        assert sorted(row["top_symptoms"].split(", ")) == syndrome_terms[name]
        assert row["share"] == pytest.approx(
            mixtures[row["drug_id"]].get(name, 0), abs=0.01
        )
        assert row["report_count"] == 500


def test_mixture_model_recovers_syndrome_with_terms_outside_top_300(spark):
    rng = Random(7)
    rare_terms = [f"rare {suffix}" for suffix in "abcde"]
    vocabularies = {
        1: [f"gut {i}" for i in range(150)],
        2: [f"skin {i}" for i in range(150)],
    }
    drug_terms = [
        (drug, rng.sample(vocabulary, 5))
        for drug, vocabulary in vocabularies.items()
        for _ in range(3_000)
    ]
    drug_terms += [(3, rng.sample(rare_terms, 3)) for _ in range(80)]
    assert set(rare_terms) == {
        term
        for term, _ in Counter(
            term for _, terms in drug_terms for term in terms
        ).most_common()[300:]
    }
    reports = make_df(
        spark,
        schemas.REPORT,
        [{"drug_id": drug, "symptoms": ",".join(terms)} for drug, terms in drug_terms],
    )
    (rare_syndrome,) = collect_records(
        syndromes.fit_syndrome_mixture(reports, syndromes=3).where(
            "drug_id = 3 AND share > 0.99"
        )
    )
    assert sorted(rare_syndrome["top_symptoms"].split(", ")) == rare_terms


def test_syndrome_shares_sum_to_one_for_each_drug_with_symptoms(
    spark, awkward_snapshot
):
    shares = (
        queries.symptom_syndromes(spark, awkward_snapshot)
        .groupBy("drug_id")
        .sum("share")
    )
    assert_rows_equal(
        shares,
        [
            (drug, 1.0)
            for drug in build_symptom_profiles(
                read_records(awkward_snapshot, "adverse_events")
            )
        ],
    )


def test_injected_anomaly_is_flagged_despite_duplicates(spark, small_snapshot):
    tables = load_inputs(spark, small_snapshot)
    most_reported_drug = (
        tables.reports.groupBy("drug_id").count().orderBy(desc("count")).first().drug_id
    )
    # Synthetic anomaly: a death from hiccups, graded mild.
    anomaly = {
        "drug_id": most_reported_drug,
        "symptoms": "hiccups",
        "severity": "mild",
        "outcome": "death",
    }
    reports = tables.reports.union(
        make_df(spark, schemas.RECEIVED_REPORT, [anomaly] * 50 + [{}])
    )
    flagged = (
        anomalies.detect_anomalies(tables._replace(reports=reports))
        .orderBy(desc("surprise_bits"))
        .collect()
    )
    assert 0.005 * reports.count() < len(flagged) <= 0.01 * reports.count()
    assert (flagged[0].report_count, flagged[0].oddest_claim) == (
        50,
        "death given light symptoms",
    )


def test_forecast_outperforms_prior_year_mean(spark, medium_snapshot):
    volumes = select(
        medium_snapshot,
        r"""SELECT lower(regexp_replace(drug_class, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS drug_class,
            strftime(received_day, '%Y-%m') AS month, count(*) AS events FROM assessed_events GROUP BY 1, 2""",
    )
    counts = Counter(
        {(row.drug_class, row.month): row.events for row in volumes.itertuples()}
    )
    last_year = pd.period_range("2023-07", "2024-06", freq="M").astype(str)
    result = collect_records(queries.class_volume_forecast(spark, medium_snapshot))
    assert len(result) == 6 * len(
        {drug_class for drug_class, month in counts if month < "2024-07"}
    )

    error = baseline_error = 0
    for row in result:
        assert row["actual_events"] == counts[row["drug_class"], row["year_month"]]
        error += abs(row["forecast_events"] - row["actual_events"])
        baseline_error += abs(
            np.mean([counts[row["drug_class"], month] for month in last_year])
            - row["actual_events"]
        )
    assert error < baseline_error


def test_forecast_fits_trend_and_seasonality_ignoring_outliers_and_future_data(spark):
    months = pd.period_range("2022-01", "2024-12", freq="M")
    expected = {
        str(month): month.days_in_month
        * 5
        * 1.02**i
        * math.exp(0.2 * math.cos(i * math.pi / 6))
        for i, month in enumerate(months)
    }
    observed = {**expected, "2023-08": 900, "2024-09": 0}
    events = [
        (" A", parse_utc(f"{month}-15"))
        for month, count in observed.items()
        for _ in range(int(count))
    ]
    events += [(None, parse_utc("2015-01-01")), ("only later", parse_utc("2024-08-01"))]
    result = collect_records(
        forecast.forecast_class_volumes(
            make_df(spark, "drug_class string, received_at timestamp", events), MID_YEAR
        )
    )
    assert Counter(row["drug_class"] for row in result) == {"a": 6, None: 6}
    for row in result:
        assert row["forecast_events"] == pytest.approx(
            expected[row["year_month"]] if row["drug_class"] else 0, rel=0.03
        )


def test_trend_shrinkage_decreases_gradually_with_history_length():
    start = 2024 * 12

    def estimate_yearly_growth(history_months: int) -> float:
        totals = {
            start - lag: round(1000 * 0.97**lag) for lag in range(1, history_months + 1)
        }
        current, next_year = forecast.fit_seasonal_curve(
            totals, np.array([start, start + 12]), start
        )
        return next_year / current

    estimates = [estimate_yearly_growth(history_months) for history_months in range(49)]
    assert estimates[:2] == pytest.approx([1, 1]) and estimates[-1] == pytest.approx(
        0.97**-12, rel=0.01
    )
    assert (
        np.abs(np.diff(estimates)).max() < (estimates[-1] - 1) / 3
        and estimates[-1] != estimates[-2]
    )


def test_approx_distinct_patient_counts_are_within_tolerance(spark, snapshot):
    statement = """SELECT drug_id, year(received_day) AS received_year, count(*), count(DISTINCT patient_id)
    FROM parsed_reports WHERE drug_id IS NOT NULL AND patient_id IS NOT NULL GROUP BY drug_id, ROLLUP (received_year)"""
    exact = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(snapshot, with_definitions(statement)))
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(QUERIES["approx_patients_affected"](spark, snapshot))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_review_sample_is_stratified_by_risk_tier(spark, snapshot):
    statement = f"SELECT risk_tier, {', '.join(schemas.REPORT.names)}, total_score FROM enriched_events"
    events = collect_tuples(run_sql(snapshot, with_definitions(statement)))
    sample = collect_tuples(QUERIES["review_sample"](spark, snapshot))
    tier_sizes = Counter(event[0] for event in events)
    expected_ranks = [
        (tier, i + 1, size)
        for tier, size in tier_sizes.items()
        for i in range(min(size, 100))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected_ranks)
    assert Counter((row[0], *row[3:]) for row in sample) <= Counter(events)


def test_anomaly_and_watch_list_models_handle_edge_cases(spark, awkward_snapshot):
    reports = read_records(awkward_snapshot, "adverse_events")
    report_counts = Counter(tuple(report.values())[:7] for report in reports)
    flagged = collect_tuples(queries.unusual_reports(spark, awkward_snapshot))
    assert flagged and all(report_counts[row[:7]] == row[7] for row in flagged)

    reported = {
        (report["drug_id"], term)
        for report in reports
        for term in parse_symptom_terms(report["symptoms"])
    }
    suggestions = collect_tuples(
        queries.likely_unreported_reactions(spark, awkward_snapshot).select(
            "drug_id", "symptom"
        )
    )
    assert suggestions and len(suggestions) == len(set(suggestions) - reported)
