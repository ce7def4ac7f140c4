"""Language identification by character n-gram cross-entropy, with rejection of texts that fit no model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from sidewatch.functions.literals import collection_literal
from sidewatch.llm.kneser_ney import CharacterModel, extract_char_ngrams
from sidewatch.llm.tasks import Columns, map_slices, with_computed_columns
from sidewatch.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
ORDER = 5
TRAINING_BYTES = 16 * 2**20
FALSE_REJECTION_RATE = 0.005
MAX_LANGUAGES = 500

_CALIBRATION_ONE_IN = 5
# Per-row overhead counted against the training budget, which bounds the number of very short texts.
_ROW_BYTES = 64
# Minimum ratio of rejection threshold to median cross-entropy, for similar languages and small calibration sets.
_LEAST_MARGIN = 1.25
_SLICE_SIZE = 2**20
_SHARPNESS_CHOICES = np.geomspace(0.05, 5, 41)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Per-language models and cross-entropy rejection thresholds, plus the softmax sharpness (inverse temperature)."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    order: int
    limits: np.ndarray
    sharpness: float

    def identify(self, texts: pa.Array) -> Columns:
        """Compute the columns that `identify_language` adds."""
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            is_blank = extract_char_ngrams(texts, 1)[1].lengths == 0
            return {name: [value] * len(texts) for name, value in defaults.items()} | {
                "rejected": is_blank
            }
        entropies, lengths = _cross_entropies(self.models, self.order, texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_blank = lengths == 0
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(is_blank, len(self.languages), best_idx)
            ),
            "score": np.where(
                is_blank,
                0.0,
                _posteriors(entropies, lengths, self.sharpness).max(axis=1),
            ),
            "cross_entropy": pa.array(min_entropy, mask=is_blank),
            "rejected": is_blank | (min_entropy > self.limits[best_idx]),
        }


@scratch_scope()
def train_identifier(
    docs: DataFrame,
    order: int = ORDER,
    training_bytes: int = TRAINING_BYTES,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train an identifier on the rows of `docs` (text, lang) that have a language label and at least one letter.

    Whole, distinct texts are sampled in hash order until each language reaches its equal share of `training_bytes`.
    This also bounds the size of the models, which every task holds. Raises ValueError if there are more than
    `MAX_LANGUAGES` labels.

    Every fifth text is held out to calibrate the scores and each language's rejection threshold. The threshold is the
    midpoint between the median in-language and out-of-language cross-entropies, but rejects at most
    `false_rejection_rate` of in-language texts. A language with too few calibration texts has no threshold.
    """
    sample_df = materialize(_sample_training_docs(docs, training_bytes), "languages")
    counts = _count_ngrams(sample_df, order)
    languages = sorted(counts["lang"].unique().to_pylist())

    def fit_models(count_col: str) -> list[CharacterModel]:
        per_language = (
            counts.filter((pc.field("lang") == language) & (pc.field(count_col) > 0))
            for language in languages
        )
        return [
            CharacterModel.fit(
                ngrams["gram"].combine_chunks(), ngrams[count_col].to_numpy(), order
            )
            for ngrams in per_language
        ]

    entropies, lengths, labels = _evaluate_holdout(
        fit_models("n_fitting"), order, languages, sample_df.where("calibrates")
    )
    thresholds = [
        _rejection_threshold(entropies, labels, lang_idx, false_rejection_rate)
        for lang_idx in range(len(languages))
    ]
    return LanguageIdentifier(
        languages,
        fit_models("n"),
        order,
        np.array(thresholds),
        _calibrate_sharpness(entropies, lengths, labels),
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add language prediction columns to each row, based only on its full `text`.

    `lang_pred` is the language with the lowest `cross_entropy` (bits per character), with ties broken by name.
    `score` is its calibrated probability among the trained languages, and `rejected` is true if the cross-entropy
    exceeds that language's threshold. Null texts and texts without letters are labelled `und`, score 0 and are
    rejected. If no languages were trained, all other texts are also `und` but are not rejected. Rows are classified
    independently, and output columns overwrite existing columns of the same name.
    """
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_computed_columns(
        docs, make_valid_utf8("text"), identifier.identify, schema, _SLICE_SIZE
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows of `docs` that `identify_language` rejects, preserving the input columns."""
    packed_df = docs.select(struct("*").alias("row"), col("text").alias("text"))
    return (
        identify_language(packed_df, identifier).where("NOT rejected").select("row.*")
    )


def _sample_training_docs(docs: DataFrame, training_bytes: int) -> DataFrame:
    """Sample each language up to its byte budget, prefiltering to about twice that to keep the window input small."""
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), col("text").alias("text")
    )
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    row_bytes = octet_length("text") + _ROW_BYTES
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    lang_stats = (
        labelled_df.groupBy("lang")
        .agg(F.sum(row_bytes), F.min(sample_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    lang_budget = training_bytes / max(len(lang_stats), 1)
    cutoffs = {
        language: min_key + 2 * lang_budget / total_bytes
        for language, total_bytes, min_key in lang_stats
    }
    candidates_df = labelled_df.where(
        sample_key
        <= try_element_at(collection_literal(cutoffs, "map<string,double>"), "lang")
    ).distinct()
    window = Window.partitionBy("lang").orderBy(sample_key, "text")
    ranked_df = candidates_df.withColumns(
        {
            "spent": F.sum(row_bytes).over(window) - row_bytes,
            "place": row_number().over(window),
        }
    )
    is_holdout = col("place") % _CALIBRATION_ONE_IN == 0
    return ranked_df.where(col("spent") < lang_budget).select(
        "lang", "text", is_holdout.alias("calibrates")
    )


def _count_ngrams(sample_df: DataFrame, order: int) -> pa.Table:
    """Count n-grams per language, both over all texts (`n`) and excluding the holdout set (`n_fitting`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ngrams, ngram_ids = extract_char_ngrams(batch["text"], order)
        lang_idx = batch["lang"].dictionary_encode().indices.to_numpy().astype(np.int64)
        group_key = 2 * lang_idx + batch["calibrates"].to_numpy(zero_copy_only=False)
        _, first_idx, counts = np.unique(
            group_key[ngram_ids.owners] * len(ngrams) + ngram_ids.values,
            return_index=True,
            return_counts=True,
        )
        labels = batch.select(["lang", "calibrates"]).take(ngram_ids.owners[first_idx])
        ngram_strings = (
            ngrams[ngram_ids.values[first_idx]].view(f"U{order}").reshape(-1)
        )
        return {
            "lang": labels["lang"],
            "calibrates": labels["calibrates"],
            "gram": ngram_strings.tolist(),
            "n": counts,
        }

    partial_counts_df = map_slices(
        sample_df,
        count_batch,
        "lang string, calibrates boolean, gram string, n bigint",
        _SLICE_SIZE,
    )
    train_count = F.sum(when(col("calibrates"), 0).otherwise(col("n")))
    return (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), train_count.alias("n_fitting"))
        .toArrow()
    )


def _evaluate_holdout(
    models: Sequence[CharacterModel],
    order: int,
    languages: Sequence[str],
    holdout_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each holdout text's cross-entropy under every model, its length and its language index."""

    def evaluate_batch(batch: pa.RecordBatch) -> Columns:
        entropies, lengths = _cross_entropies(models, order, batch["text"])
        labels = pc.index_in(batch["lang"], pa.array(languages))
        return {"entropies": entropies.tolist(), "length": lengths, "label": labels}

    results = map_slices(
        holdout_df,
        evaluate_batch,
        "entropies array<float>, length bigint, label int",
        _SLICE_SIZE,
    ).toArrow()
    entropies = (
        pc.list_flatten(results["entropies"])
        .to_numpy()
        .reshape(len(results), len(languages))
    )
    return entropies, results["length"].to_numpy(), results["label"].to_numpy()


def _cross_entropies(
    models: Sequence[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, ngram_ids = extract_char_ngrams(texts, order)
    bits = [
        ngram_ids.sums(costs[ngram_ids.values])
        for costs in CharacterModel.costs(models, ngrams)
    ]
    return (
        np.column_stack(bits) / np.maximum(ngram_ids.lengths, 1)[:, None],
        ngram_ids.lengths,
    )


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute language posteriors. Logits scale with sqrt(length) because a text's characters are highly correlated."""
    excess_entropy = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * np.sqrt(lengths)[:, None] * excess_entropy)
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate_sharpness(
    entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> float:
    """Select the sharpness that minimizes the Brier score, which is robust to a few mislabelled texts."""
    if not len(labels):
        return 1.0
    one_hot = np.eye(entropies.shape[1])[labels]
    return min(
        _SHARPNESS_CHOICES,
        key=lambda sharpness: (
            (_posteriors(entropies, lengths, sharpness) - one_hot) ** 2
        ).sum(),
    )


def _rejection_threshold(
    entropies: np.ndarray,
    labels: np.ndarray,
    lang_idx: int,
    false_rejection_rate: float,
) -> float:
    in_lang = entropies[
        (labels == lang_idx) & (entropies.argmin(axis=1) == lang_idx), lang_idx
    ]
    if len(in_lang) < 2:
        return np.inf
    out_of_lang = entropies[labels != lang_idx, lang_idx]
    midpoint = (
        (np.median(in_lang) + np.median(out_of_lang)) / 2
        if len(out_of_lang)
        else 2 * np.median(in_lang)
    )
    return max(
        np.quantile(in_lang, 1 - false_rejection_rate, method="higher"),
        midpoint,
        _LEAST_MARGIN * np.median(in_lang),
    )
