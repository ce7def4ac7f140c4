"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the lowest hash is selected as a fingerprint. Selection
depends only on the window, so a window shared by a document and a benchmark item yields the same fingerprint
in both. The two sides are joined on fingerprint, and each match is extended word by word in both directions.
Each fingerprint includes the few context words needed for this, so full documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from sidewatch.llm.arrays import RaggedArray
from sidewatch.llm.bloom import BloomFilter
from sidewatch.llm.selection import anti_join_rows
from sidewatch.llm.tables import document_key, pack_keyed_rows
from sidewatch.llm.tasks import Columns, map_slices
from sidewatch.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedBatch,
    hash_shingles,
    split_words,
)
from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize

WINDOW = 13
GRAM = 8
MIN_PERCENT = 5

_FINGERPRINT_SCHEMA = "n_words bigint, marks array<struct<fingerprint bigint, position bigint, lead bigint, context string>>"


def find_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW,
    gram: int = GRAM,
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """Compute the overlap between each row of `docs_df` (doc_id, text) and the items in `benchmark_df` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it is part
    of `window` consecutive words shared with an item, or of a full match of a shorter item. The result is exact: `gram`,
    the k-gram size in words, only trades off the number of fingerprints against the number of false candidates.

    Returns `key`, `doc_id`, `n_words`, `n_hit`, the `spans` of matched words (zero-based, end-exclusive), the sorted
    `item_ids`, and `contaminated`, which is true if at least one word and at least `min_percent` percent of words match.

    Null and empty texts have no words in either input. Duplicate documents each get a row, and `item_ids` is
    deduplicated. Items with a null item_id still match but are not listed. Other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            "A fingerprint needs at least one word, and no more than the window has"
        )
    item_fingerprints_df = _fingerprint_items(benchmark_df, window, gram)
    doc_fingerprints_df = _fingerprint_documents(
        docs_df, item_fingerprints_df, window, gram
    )

    doc_seeds_df = _with_context_words(
        doc_fingerprints_df.select("key", inline("marks"))
    )
    item_seeds_df = _with_context_words(item_fingerprints_df).select(
        "fingerprint",
        "item_id",
        "span",
        col("before").alias("item_before"),
        col("onward").alias("item_onward"),
    )
    extended_df = skew_aware_join(
        doc_seeds_df, item_seeds_df, ["fingerprint"], "inner"
    ).select(
        "key",
        "item_id",
        "span",
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (col("position") + _common_prefix_length("onward", "item_onward")).alias("end"),
    )
    matches_df = extended_df.where(col("end") - col("start") >= col("span"))
    matched_positions = transform(
        collect_set(struct("start", "end")),
        lambda span: sequence(span.start, span.end - 1),
    )
    overlap_df = matches_df.groupBy("key").agg(
        sort_array(array_distinct(flatten(matched_positions))).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    overlap_df = overlap_df.select(
        "key",
        size("hit").cast("bigint").alias("n_hit"),
        _collapse_to_ranges("hit").alias("spans"),
        "item_ids",
    )

    n_hit = zeroifnull("n_hit")
    return skew_aware_join(
        doc_fingerprints_df.select("key", "n_words"),
        materialize(overlap_df, "overlap"),
        ["key"],
    ).select(
        "key",
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of `docs_df` that `find_overlap` flags as contaminated, preserving all columns."""
    overlap_df = find_overlap(docs_df, benchmark_df, **options)
    contaminated_keys_df = materialize(
        overlap_df.where("contaminated").select("key").distinct(), "contaminated"
    )
    return anti_join_rows(
        pack_keyed_rows(docs_df), contaminated_keys_df, "key", overlap_df
    ).select("row.*")


def winnow(
    word_hashes: RaggedArray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, selecting the rightmost minimum-hash k-gram in each window."""
    gram_hashes = hash_shingles(word_hashes, gram).view(np.int64)
    n_windows = max(len(gram_hashes) - window + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for shift in range(1, window - gram + 1):
        candidates = gram_hashes[shift : shift + n_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(shift), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = np.flatnonzero(word_hashes.remaining >= window)
    is_fingerprint = np.zeros(len(gram_hashes), bool)
    is_fingerprint[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_fingerprint)
    return positions, gram_hashes[positions]


def _fingerprint_items(benchmark_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per benchmark fingerprint, with the minimum match length in `span`.

    An item shorter than `window` gets a single fingerprint covering all of its words.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        lengths = words.hashes.lengths
        short_starts = words.hashes.offsets[:-1][(lengths > 0) & (lengths < window)]
        short_hashes = hash_shingles(words.hashes, window).view(np.int64)[short_starts]
        fingerprints = _build_fingerprint_array(
            words,
            {
                (window, gram): winnow(words.hashes, window, gram),
                (window, 0): (short_starts, short_hashes),
            },
        )
        return {"n_words": lengths, "marks": fingerprints, "item_id": batch["item_id"]}

    id_type = benchmark_df.select("item_id").dtypes[0][1]
    fingerprints_df = map_slices(
        benchmark_df.select("item_id", "text"),
        fingerprint_batch,
        f"item_id {id_type}, {_FINGERPRINT_SCHEMA}",
    )
    span = least("n_words", lit(window)).alias("span")
    return materialize(
        fingerprints_df.select("item_id", span, inline("marks"))
        .drop("position")
        .distinct(),
        "items",
    )


def _fingerprint_documents(
    docs_df: DataFrame, item_fingerprints_df: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return one row per document with its fingerprints, pruned by a Bloom filter of the benchmark fingerprints."""
    short_spans = [
        row.span
        for row in item_fingerprints_df.where(col("span") < window)
        .select("span")
        .distinct()
        .collect()
    ]
    bloom_filter = BloomFilter.of(item_fingerprints_df, col("fingerprint"))

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        candidates = {}
        for sizes in [(window, gram), *zip(short_spans, short_spans)]:
            positions, hashes = winnow(words.hashes, *sizes)
            is_candidate = bloom_filter.might_hold(hashes)
            candidates[sizes] = positions[is_candidate], hashes[is_candidate]
        return {
            "key": batch["key"],
            "n_words": words.hashes.lengths,
            "marks": _build_fingerprint_array(words, candidates),
        }

    texts_df = docs_df.select(document_key(), "text")
    return materialize(
        map_slices(
            texts_df,
            fingerprint_batch,
            f"key {texts_df.dtypes[0][1]}, {_FINGERPRINT_SCHEMA}",
        ),
        "fingerprints",
    )


def _build_fingerprint_array(
    words: TokenizedBatch,
    fingerprints: Mapping[tuple[int, int], tuple[np.ndarray, np.ndarray]],
) -> pa.Array:
    """Build an Arrow array with one list of fingerprint structs per text.

    Each fingerprint's `context` covers the windows containing it and starts `lead` words before it. `fingerprints`
    maps each (window, gram) size pair to the positions and hashes computed with those sizes.
    """
    positions, hashes = map(np.concatenate, zip(*fingerprints.values()))
    order = np.argsort(positions)
    window, gram = np.repeat(
        list(fingerprints),
        [len(group_positions) for group_positions, _ in fingerprints.values()],
        axis=0,
    )[order].T
    positions = positions[order]
    offsets = words.hashes.offsets
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    context_first = np.maximum(positions - (window - gram), offsets[text_indices])
    context_last = np.minimum(positions + window, offsets[text_indices + 1]) - 1
    structs = pa.StructArray.from_arrays(
        [
            hashes[order],
            positions - offsets[text_indices],
            positions - context_first,
            words.passages(context_first, context_last),
        ],
        ["fingerprint", "position", "lead", "context"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(positions, offsets), structs)


def _with_context_words(fingerprints_df: DataFrame) -> DataFrame:
    """Split `context` into the words `before` each fingerprint (nearest first) and those from its start `onward`."""
    words = split("context", " +")
    lead = col("lead").cast("int")
    context_cols = {
        "before": reverse(F.slice(words, 1, lead)),
        "onward": F.slice(words, lead + 1, size(words)),
    }
    return fingerprints_df.withColumns(context_cols).drop("context", "lead")


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _collapse_to_ranges(positions: str) -> Column:
    """Collapse sorted, distinct positions into contiguous [start, end) ranges."""
    starts = F.filter(
        positions, lambda value, index: ~get(positions, index - 1).eqNullSafe(value - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda value, index: ~get(positions, index + 1).eqNullSafe(value + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
