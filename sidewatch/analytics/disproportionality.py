"""Disproportionality analysis: find symptoms reported more often with one drug than with the others.

Each drug-symptom pair has a 2x2 contingency table. Only co-occurrences are counted per pair; the
other three cells are derived from the marginal totals per drug and per symptom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_repeat,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from sidewatch.functions.contingency import MIN_REPORTS, ContingencyTable, p_value
from sidewatch.functions.dates import month_label, month_number, utc_day
from sidewatch.functions.literals import collection_literal, label_position
from sidewatch.functions.measures import (
    AGE_BANDS,
    GENDER_GROUPS,
    age_band,
    gender_group,
)
from sidewatch.functions.text import distinct_terms, has_terms
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.quantiles import cumulative_histogram
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.sources.scratch import materialize

# Sentinel term added to every report, so that totals are counted in the same pass as the pairs.
ANY_SYMPTOM = ""

_STRATA = range(len(AGE_BANDS) * len(GENDER_GROUPS))
_GRID_STEPS = 64
_CHI_SQUARE_CAP = 200.0


def explode_drug_symptoms(
    reports: DataFrame, *extra_cols: Column | str, with_any: bool = False
) -> DataFrame:
    """Explode each report with a `drug_id` into one row per distinct `symptom`, optionally adding `ANY_SYMPTOM`."""
    terms = (
        array_append(distinct_terms(), ANY_SYMPTOM) if with_any else distinct_terms()
    )
    return _drop_null_drug_ids(reports).select(
        "drug_id", *extra_cols, explode(terms).alias("symptom")
    )


def symptom_counts(reports: DataFrame) -> DataFrame:
    """Count `observed` reports per drug and symptom, materialized so that totals do not reparse the symptom text."""
    return materialize(
        explode_drug_symptoms(reports)
        .groupBy("drug_id", "symptom")
        .agg(count("*").alias("observed")),
        "symptoms",
    )


def with_marginal_totals(
    pairs: DataFrame, per_drug: DataFrame, per_symptom: DataFrame
) -> DataFrame:
    """Join the per-drug and per-symptom totals to each drug-symptom pair."""
    return skew_aware_join(
        skew_aware_join(pairs, per_symptom, ["symptom"]),
        per_drug,
        ["drug_id"],
        typical=pairs,
    )


def compute_reporting_ratios(reports: DataFrame) -> DataFrame:
    """Compute the proportional reporting ratio, reporting odds ratio and chi-square of pairs meeting `MIN_REPORTS`."""
    return _with_signal_metrics(_tables(reports))


def find_masked_signals(reports: DataFrame) -> DataFrame:
    """Find pairs that become signals once the symptom's most reported drug is excluded from the comparison.

    A drug that is heavily reported with a symptom inflates the background rate, masking the same
    reaction in other drugs.
    """
    tables = materialize(_tables(reports), "tables")
    top_drugs = top_n_per_group(
        tables, ["symptom"], [desc("both_count"), asc("drug_id")], 1
    )
    masking_drugs = top_drugs.select("symptom", "drug_id", "both_count", "drug_only")
    masking_drugs = masking_drugs.toDF(
        "symptom", "masking_drug_id", "masking_reports", "masking_others"
    )
    non_signals = (
        _with_signal_metrics(tables)
        .where(~col("is_signal"))
        .withColumnRenamed("prr", "masked_prr")
    )
    unmasked = (
        skew_aware_join(non_signals, masking_drugs, ["symptom"])
        .where(col("drug_id") != col("masking_drug_id"))
        .withColumn("symptom_only", col("symptom_only") - col("masking_reports"))
        .withColumn("neither_count", col("neither_count") - col("masking_others"))
    )
    output_cols = [
        "drug_id",
        "symptom",
        "both_count",
        "masking_drug_id",
        "masking_reports",
        "masked_prr",
        "prr",
    ]
    return (
        _with_signal_metrics(unmasked)
        .where("is_signal")
        .select(*output_cols, "chi_square")
    )


def compute_stratified_odds_ratios(silver: DataFrame) -> DataFrame:
    """Compute each pair's crude odds ratio and its Mantel-Haenszel odds ratio, stratified by age band and gender.

    The twelve strata are pivoted into columns, so that a stratum in which a pair never
    occurs still contributes without a cross join of pairs and strata.
    """
    band = label_position(AGE_BANDS, age_band()) - 1
    gender = label_position(GENDER_GROUPS, gender_group()) - 1
    mentions = explode_drug_symptoms(
        silver, (band * len(GENDER_GROUPS) + gender).alias("stratum"), with_any=True
    )
    per_stratum = [
        count_if(col("stratum") == stratum).alias(f"both_{stratum}")
        for stratum in _STRATA
    ]
    counts = materialize(
        mentions.groupBy("drug_id", "symptom").agg(*per_stratum), "strata"
    )

    def sum_per_stratum(prefix: str) -> list[Column]:
        return [
            F.sum(f"both_{stratum}").alias(f"{prefix}_{stratum}") for stratum in _STRATA
        ]

    is_total = col("symptom") == ANY_SYMPTOM
    per_drug = counts.where(is_total).groupBy("drug_id").agg(*sum_per_stratum("drug"))
    per_symptom = counts.groupBy("symptom").agg(*sum_per_stratum("symptom"))
    sizes = [
        size or 0
        for size in counts.where(is_total).agg(*sum_per_stratum("size")).first()
    ]
    candidates = counts.withColumn(
        "both_count", sum(col(f"both_{stratum}") for stratum in _STRATA)
    )
    pairs = with_marginal_totals(
        candidates.where(~is_total & (col("both_count") >= MIN_REPORTS)),
        per_drug,
        per_symptom,
    )

    def build_stratum_table(stratum: int) -> ContingencyTable:
        margins = (
            col(f"{prefix}_{stratum}").cast("double")
            for prefix in ("both", "drug", "symptom")
        )
        return ContingencyTable.from_margins(*margins, lit(sizes[stratum]))

    tables = [build_stratum_table(stratum) for stratum in _STRATA]
    concordant = sum(
        (a * d / size for (a, _, _, d), size in zip(tables, sizes) if size), lit(0.0)
    )
    discordant = sum(
        (b * c / size for (_, b, c, _), size in zip(tables, sizes) if size), lit(0.0)
    )
    pooled = ContingencyTable(*map(sum, zip(*tables)))
    ratios = [
        pooled.odds_ratio().alias("crude_ror"),
        try_divide(concordant, discordant).alias("adjusted_ror"),
    ]
    return pairs.select("drug_id", "symptom", "both_count", *ratios)


def find_gender_differences(
    silver: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Find symptoms whose reporting rate differs significantly between women and men on the same drug.

    `odds_ratio` is above 1 if women report the symptom more often. Every pair meeting `MIN_REPORTS` in either gender
    is tested, and the threshold keeps the expected share of false positives in the result at or below
    `false_discovery_rate` (Benjamini and Hochberg, 1995).
    """
    genders = {"women": "F", "men": "M"}
    mentions = explode_drug_symptoms(
        silver, gender_group().alias("gender_group"), with_any=True
    )
    per_gender = [
        count_if(col("gender_group") == group).alias(f"{name}_with")
        for name, group in genders.items()
    ]
    counts = materialize(
        mentions.groupBy("drug_id", "symptom").agg(*per_gender), "genders"
    )

    is_total = col("symptom") == ANY_SYMPTOM
    women = col("women_with")
    men = col("men_with")
    per_drug = (
        counts.where(is_total)
        .drop("symptom")
        .toDF("drug_id", "women_events", "men_events")
    )
    pairs = skew_aware_join(
        counts.where(~is_total & (greatest(women, men) >= MIN_REPORTS)),
        per_drug,
        ["drug_id"],
    )
    table = ContingencyTable(
        women, col("women_events") - women, men, col("men_events") - men
    )
    smoothed = table.without_empty_cells()
    lower, upper = smoothed.odds_ratio_interval()
    metrics = {
        "odds_ratio": smoothed.odds_ratio(),
        "lower_limit": lower,
        "upper_limit": upper,
    }
    tested = pairs.withColumns(
        {**metrics, "chi_square": table.chi_square(corrected=True)}
    ).dropna(subset="chi_square")
    tested = materialize(tested, "genders")

    # Bucket the test statistic before ranking, so the windows process a bounded number of rows.
    bucket = floor(least("chi_square", lit(_CHI_SQUARE_CAP)) * _GRID_STEPS)
    histogram = cumulative_histogram(tested.select(bucket.alias("step")), [], "step")
    tail_fraction = (col("group_rows") - col("rows_so_far") + col("rows")) / col(
        "group_rows"
    )
    significant_buckets = histogram.where(
        p_value(col("step") / _GRID_STEPS) <= false_discovery_rate * tail_fraction
    )
    return tested.where(bucket >= significant_buckets.agg(F.min("step")).scalar())


def backtest_signal_detection(reports: DataFrame) -> DataFrame:
    """Find when monthly screening would first have detected each signal, using only the reports received by then.

    Every pair is screened at the end of every month, since reports of other pairs alone can raise or clear a signal.
    `still_signal` is the result over all reports; false marks an earlier signal that did not persist.
    """
    month = col("month")
    mentions = explode_drug_symptoms(
        reports, month_number(utc_day("received_at")).alias("month"), with_any=True
    )
    monthly = materialize(
        mentions.groupBy("drug_id", "symptom", "month").count(), "monthly"
    )
    # Months with no reports are skipped because they cannot change any result.
    months = sorted(row.month for row in monthly.select("month").distinct().collect())
    month_array = collection_literal(months, "array<int>")
    month_index = col("step")
    # Use negative month indices (the last is -1), so that series of different lengths align at the end.
    monthly = monthly.withColumn(
        "step", (array_position(month_array, month) - len(months) - 1).cast("int")
    )

    def build_running_totals(counts: DataFrame, *keys: str) -> DataFrame:
        """Return one row per key with a `series` of running totals, starting in the month it reaches `MIN_REPORTS`."""
        month_window = Window.partitionBy(*keys).orderBy("step")
        changes = counts.select(
            *keys,
            "step",
            F.sum("count").over(month_window).alias("observed"),
            F.min(month_index).over(month_window).alias("first_step"),
            (lead(month_index, default=0).over(month_window) - month_index).alias(
                "length"
            ),
        )
        runs = sort_array(collect_list(struct("step", "length", "observed")))
        series = flatten(
            transform(runs, lambda run: array_repeat(run["observed"], run["length"]))
        )
        return (
            changes.where(col("observed") >= MIN_REPORTS)
            .groupBy(*keys, "first_step")
            .agg(series.alias("series"))
        )

    totals = monthly.where(col("symptom") == ANY_SYMPTOM)
    terms = monthly.where(col("symptom") != ANY_SYMPTOM)
    pairs = build_running_totals(terms, "drug_id", "symptom")
    margins = [
        (terms, "with_term", ["symptom"]),
        (totals, "with_drug", ["drug_id"]),
        (totals, "total", []),
    ]
    for counts, name, keys in margins:
        summed = counts.groupBy(*keys, "step").agg(F.sum("count").alias("count"))
        margin = materialize(
            build_running_totals(summed, *keys).select(
                *keys, col("series").alias(name)
            ),
            "margins",
        )
        pairs = (
            skew_aware_join(pairs, margin, keys, typical=terms)
            if keys
            else pairs.crossJoin(broadcast(margin))
        )

    # Explode each pair to one row per month only after the joins; the rows are re-aggregated in the same task.
    screenings = (
        pairs.select(
            "*",
            F.size("series").alias("length"),
            posexplode("series").alias("place", "observed"),
        )
        .withColumn("step", col("place") - col("length"))
        .withColumns(
            {name: try_element_at(name, month_index) for _, name, _ in margins}
        )
        .withColumn("month", try_element_at(month_array, month_index))
        .withColumn("first_month", try_element_at(month_array, col("first_step")))
    )
    table = ContingencyTable.from_margins(
        *map(col, ("observed", "with_drug", "with_term", "total"))
    )
    first_signal_month = F.min(when(col("alarm"), month))
    return (
        screenings.withColumn("alarm", table.is_signal())
        .groupBy("drug_id", "symptom")
        .agg(
            month_label(first_signal_month).alias("first_signal_month"),
            (first_signal_month - F.min("first_month")).alias("months_to_signal"),
            F.min(when(col("alarm"), col("observed"))).alias("reports_at_signal"),
            F.max("observed").alias("report_count"),
            max_by("alarm", month).alias("still_signal"),
        )
        .where(col("first_signal_month").isNotNull())
    )


def find_frequent_pairs(reports: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find heavy hitters: drug-symptom pairs that make up at least 1 / `inverse_support` of all mentions.

    Such a pair's drug must have that share of the reports with a term, so at most `inverse_support`
    drugs qualify. A cheap first pass finds them; the second keeps counters for their pairs only and
    one for everything else. This bounds the state as a sketch would, but the counts are exact.
    """
    per_drug = (
        _drop_null_drug_ids(reports).where(has_terms()).groupBy("drug_id").count()
    )
    heavy_hitters = per_drug.where(
        col("count") * inverse_support >= per_drug.agg(F.sum("count")).scalar()
    )
    flagged = reports.join(
        broadcast(heavy_hitters.select("drug_id", lit(True).alias("heavy"))),
        "drug_id",
        "left",
    )
    group_cols = [
        when(col("heavy"), col(name)).alias(name) for name in ("drug_id", "symptom")
    ]
    counters = (
        explode_drug_symptoms(flagged, "heavy")
        .groupBy(*group_cols)
        .agg(count("*").alias("approx_mentions"))
    )
    counters = materialize(counters, "dominant")
    pairs = _drop_null_drug_ids(counters).withColumn(
        "total_mentions", counters.agg(F.sum("approx_mentions")).scalar()
    )
    return pairs.where(
        col("approx_mentions") * inverse_support >= col("total_mentions")
    )


def _tables(reports: DataFrame) -> DataFrame:
    """Build the 2x2 contingency table for each pair with at least `MIN_REPORTS` reports."""
    counts = symptom_counts(reports)
    per_drug = (
        _drop_null_drug_ids(reports)
        .groupBy("drug_id")
        .agg(count("*").alias("with_drug"))
    )
    per_symptom = counts.groupBy("symptom").agg(F.sum("observed").alias("with_symptom"))
    total = per_drug.agg(F.sum("with_drug")).scalar()

    pairs = with_marginal_totals(
        counts.where(col("observed") >= MIN_REPORTS), per_drug, per_symptom
    )
    table = ContingencyTable.from_margins(
        col("observed"), col("with_drug"), col("with_symptom"), total
    )
    return pairs.withColumns(table._asdict()).select(
        "drug_id", "symptom", *table._fields
    )


def _with_signal_metrics(tables: DataFrame) -> DataFrame:
    table = ContingencyTable.from_columns()
    return tables.withColumns(
        {
            "prr": table.proportional_reporting_ratio(),
            "ror": table.odds_ratio(),
            "chi_square": table.chi_square(),
            "is_signal": table.is_signal(),
        }
    )


def _drop_null_drug_ids(df: DataFrame) -> DataFrame:
    return df.where(col("drug_id").isNotNull())
