"""Quality filtering in pure Spark SQL: reject documents that are outliers for their language and source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    max_by,
    median,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from sidewatch.llm.outliers import (
    chi_square_quantile,
    robust_estimates,
    robust_spreads,
    squared_mahalanobis_distance,
)
from sidewatch.llm.tables import unpack_rows
from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Document features, each with a fallback standard deviation used only if the corpus estimate is 0 (e.g. mostly zeros).
# The arcsine square root transform stabilises the variance of proportions near 0.
STATISTICS = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_non_letters / word_chars))": 0.10,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.20,
}

# Good prose has heavier tails than a normal distribution, so regularise groups by this many corpus standard deviations.
SPREAD_MARGIN = 2

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the length and repetition rules, and for outlier detection on documents that pass them.

    `false_rejection_rate` is the fraction of normally distributed documents that would be rejected. A source with
    fewer than `min_group_rows` documents in a language falls back to that language's estimate, and a language below
    the same minimum falls back to the corpus-wide estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_rejection_rate: float = 1e-4
    min_group_rows: int = 30


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the selected `columns` of `docs` (text, lang, source) with `COUNT_COLUMNS` and a quality verdict per row.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in repeated trigrams. `base_failed` flags documents that are too short or repetitive;
    these are excluded from estimation. The rest get the Mahalanobis `distance` of their `STATISTICS` from the robust
    estimate for their language and source, and are `kept` unless it exceeds the threshold. Documents shorter than the
    median have noisier statistics, so their tolerance is scaled by sqrt(median word count / word count).

    Null or blank texts have zero counts and fail. A null language or source forms its own group. Duplicate rows all
    count and get the same verdict. Output columns replace those of the same name. Empty input gives empty output.
    """
    return unpack_rows(
        _assess(docs, rules, columns), *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    return _assess(docs, rules, ["*"]).where("kept").select("row.*")


def _assess(docs: DataFrame, rules: QualityRules, columns: Sequence[str]) -> DataFrame:
    """Score documents, computing features once. Texts are not shuffled as long as the estimates can be broadcast."""
    group = struct(col("lang").alias("lang"), col("source").alias("source")).alias(
        "group"
    )
    counts = _with_counts(
        docs.select(struct(*columns).alias("row"), group, col("text").alias("text"))
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    vector = when(~base_failed, array(*map(expr, STATISTICS)))
    features = counts.select(
        "row",
        "group",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        vector.alias("vector"),
    )
    features = materialize(features, "quality")

    eligible = features.where("NOT base_failed")
    stddevs = robust_spreads(
        eligible.select(struct("group.lang").alias("scope"), "vector"), len(STATISTICS)
    )
    min_stddevs = [
        SPREAD_MARGIN * stddev or fallback
        for stddev, fallback in zip(stddevs, STATISTICS.values())
    ]
    estimates = _group_estimates(eligible, min_stddevs, rules.min_group_rows)
    median_words = eligible.agg(median("n_words")).first()[0] or 1
    damping = sqrt(least(col("n_words") / median_words, lit(1.0)))
    distance = sqrt(
        F.abs(
            squared_mahalanobis_distance(
                len(STATISTICS), [i for i, stddev in enumerate(stddevs) if stddev]
            )
        )
    )
    max_distance = (
        chi_square_quantile(1 - rules.false_rejection_rate, len(STATISTICS)) ** 0.5
    )
    scored = (
        skew_aware_join(features, estimates, ["group"])
        .withColumn("damping", damping)
        .withColumn("distance", distance)
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("distance") <= max_distance)
    )


def _group_estimates(
    eligible: DataFrame, min_stddevs: Sequence[float], min_group_rows: int
) -> DataFrame:
    """Return each `group`'s estimate from the most specific enclosing scope that has enough documents."""
    scopes = expr("""explode(array(
            named_struct('level', 2, 'lang', group.lang, 'source', group.source),
            named_struct('level', 1, 'lang', group.lang, 'source', NULL),
            named_struct('level', 0, 'lang', NULL, 'source', NULL)
        )) AS scope""")
    estimates = robust_estimates(eligible.select("vector", scopes), min_stddevs)
    groups = estimates.where("scope.level = 2").select(
        struct("scope.lang", "scope.source").alias("group")
    )
    reliable_estimates = estimates.where(
        (col("n_rows") >= min_group_rows) | (col("scope.level") == 0)
    )
    candidates = skew_aware_join(
        groups.select("group", scopes), reliable_estimates, ["scope"], "inner"
    )
    selected = candidates.groupBy("group").agg(
        max_by(struct("center", "precision"), "scope.level").alias("estimate")
    )
    return materialize(selected.select("group", "estimate.*"), "estimates")


def _with_counts(texts: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
            "not_lower": regexp_replace(
                text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x20\x09-\x0D]+", ""
            ),
        }
    )
    n_capitals = length(regexp_replace("not_lower", r"\P{L}+", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length(regexp_replace("not_lower", "[^#*$%&|<>]+", "")),
        "n_capitals": n_capitals,
        "n_non_letters": length("not_lower") - n_capitals,
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("triples")),
    }
    with_trigrams = tokenized.withColumn("triples", _sorted_trigrams(col("words")))
    return with_trigrams.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the hash and position of each word trigram, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, position: Column) -> Column:
        trigram_hash = xxhash64(word, words[position + 1], words[position + 2])
        return struct(trigram_hash.alias("hash"), position.alias("position"))

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return (get(trigrams, index - 1).hash == trigram.hash) | (
            get(trigrams, index + 1).hash == trigram.hash
        )

    repeated_positions = transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: sequence(trigram.position, trigram.position + 2),
    )
    return size(array_distinct(flatten(repeated_positions)))
