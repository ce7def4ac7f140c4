"""Near-duplicate detection using SuperMinHash LSH for candidates, exact Jaccard verification and union-find grouping.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further cost.
2. Nodes with a matching band share a *bucket*. Buckets with the same minimum node are merged into one *pool*, so a
   text is shuffled once per pool rather than once per band, and candidate pairs are never materialized.
3. Each task clusters a *tile* of bounded size exactly and emits only the edges needed for connectivity. Nearly every
   pool fits in one tile. A larger pool is split into tiles that each include its minimum node, which connects large
   clusters of near-duplicates in linear time.
4. Split buckets that still span several components are resolved exactly. Nodes with too many shingles unique to their
   component are pruned, and nodes in minority components are compared with the rest of their buckets, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sidewatch.llm.arrays import RaggedArray, mix64
from sidewatch.llm.linking import group_similar
from sidewatch.llm.selection import join_selected_rows, anti_join_rows
from sidewatch.llm.superminhash import (
    band_keys,
    rows_per_band,
    shingle_sets,
    compute_signatures,
)
from sidewatch.llm.tables import document_key, pack_keyed_rows
from sidewatch.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    iter_complete_groups,
)
from sidewatch.operators.components import connected_components
from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize, scratch_scope

# Fixed per-node overhead added to the shingle count. Limits the number of very short texts in a tile.
_NODE_WEIGHT = 256
_SKETCH = (
    "n_shingles bigint, digest struct<low bigint, high bigint>, buckets array<bigint>"
)
_SKETCH_SLICE = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    LSH misses a pair exactly at the threshold with probability below `miss_rate`, and more similar pairs far less
    often. `block_shingles` bounds task memory (about two blocks at a time) without affecting recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to a group of directly or transitively matching documents.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    Returns `key`, `doc_id`, `n_shingles`, `component_id` (the group's minimum doc_id), `group_size` (its row count)
    and `kept`, which marks the group's representative document.

    Null or blank texts have no shingles and match nothing. Null ids sort last when choosing the representative. Rows
    with the same id but different texts are separate documents; duplicate rows get the same result. Other columns are
    ignored.
    """
    with scratch_scope() as retain:
        grouped = retain(materialize(_assign_group_ids(docs, similarity), "groups"))
    min_key = F.min(struct(col("key.doc_id").isNull(), "key")).key
    representatives = grouped.groupBy("group").agg(
        min_key.alias("keeper"), count("*").alias("group_size")
    )
    representative_key = coalesce("keeper", "key")
    return skew_aware_join(
        grouped,
        materialize(representatives.where("group_size > 1"), "groups"),
        ["group"],
    ).select(
        "key",
        "key.doc_id",
        "n_shingles",
        representative_key.doc_id.alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative_key == col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to one row per `group_near_duplicates` group, preserving all columns.

    If the representative has duplicate rows, an arbitrary one is kept. Rows without words are always kept.
    """
    groups = group_near_duplicates(docs, similarity).where("group_size > 1")
    duplicate_keys = (
        groups.groupBy("key", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    duplicate_keys = materialize(duplicate_keys, "duplicates")
    deduplicated = anti_join_rows(pack_keyed_rows(docs), duplicate_keys, "key", groups)
    kept_duplicate_keys = duplicate_keys.where("kept")
    if not kept_duplicate_keys.isEmpty():
        duplicate_rows = join_selected_rows(
            pack_keyed_rows(docs), kept_duplicate_keys.select("key"), "key", groups
        )
        deduplicated = deduplicated.unionByName(duplicate_rows.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _assign_group_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `key`, `n_shingles` and `group` id of each row."""
    sketches = _sketch(docs, similarity)
    non_empty = sketches.where("n_shingles > 0")
    exact_duplicates = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), count("*").alias("n_copies")
    )
    exact_duplicates = materialize(
        exact_duplicates.where("n_copies > 1").drop("n_copies"), "copies"
    )
    rows = skew_aware_join(sketches, exact_duplicates, ["digest"]).withColumn(
        "original", coalesce("original", "node")
    )

    components = _find_components(
        docs, rows.where("node = original AND n_shingles > 0"), sketches, similarity
    )
    grouped = skew_aware_join(
        rows, components.withColumnRenamed("node", "original"), ["original"]
    )
    return grouped.select(
        "key", "n_shingles", coalesce("component", "original").alias("group")
    )


def _sketch(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's `node` id, the size and 128-bit `digest` of its shingle set, and its LSH `buckets`."""
    band_rows = rows_per_band(similarity.threshold, similarity.miss_rate)

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        digest_parts = [
            shingles.sums(hashes.view(np.int64), np.int64)
            for hashes in (shingles.values, mix64(shingles.values))
        ]
        buckets = band_keys(compute_signatures(shingles), band_rows)
        return {
            "key": batch["key"],
            "n_shingles": shingles.lengths,
            "digest": pa.StructArray.from_arrays(digest_parts, ["low", "high"]),
            "buckets": RaggedArray.of_lengths(
                buckets.reshape(-1), np.full(len(shingles), buckets.shape[1])
            ).to_lists(),
        }

    texts = docs.select(document_key(), "text")
    schema = f"key {texts.dtypes[0][1]}, {_SKETCH}"
    sketches = map_slices(texts, sketch_batch, schema, _SKETCH_SLICE)
    return materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has a match."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pool"), F.max("node").alias("last")
    )
    shared_buckets = materialize(
        shared_buckets.where("pool < last").drop("last"), "buckets"
    )
    bucket_members = materialize(
        join_selected_rows(node_buckets, shared_buckets, "bucket", node_buckets),
        "buckets",
    )

    candidates = sketches.select("node", "key", "n_shingles").join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    texts = join_selected_rows(
        docs.select(document_key(), "text"),
        materialize(candidates, "nodes"),
        "key",
        sketches,
    )
    texts = materialize(texts.drop("key").distinct(), "texts")

    pool_members = (
        bucket_members.select("pool", "node")
        .distinct()
        .join(texts.drop("text"), "node")
    )
    split_pools = (
        pool_members.groupBy("pool")
        .agg(_blocks(lit(True), similarity).alias("blocks"))
        .where("blocks > 1")
    )
    split_pools = materialize(split_pools, "pools")
    n_blocks = coalesce("blocks", lit(1))
    block_ids = when(
        col("node") == col("pool"), sequence(lit(0), n_blocks - 1)
    ).otherwise(array(_assign_block(n_blocks)))
    block_members = skew_aware_join(
        pool_members, split_pools, ["pool"], typical=bucket_members
    ).withColumn("block", explode(block_ids))
    tiles = block_members.select(
        xxhash64("pool", "block").alias("tile"), "node", col("node").alias("label")
    )
    components = materialize(
        connected_components(_link(tiles, texts, similarity)), "components"
    )
    if split_pools.isEmpty():
        return components
    return _refine_components(
        components,
        skew_aware_join(bucket_members, split_pools, ["pool"], "left_semi"),
        texts,
        similarity,
    )


def _refine_components(
    components: DataFrame,
    bucket_members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Merge components by comparing all potentially similar nodes that share a bucket but not a component.

    Buckets are re-pooled by their most frequent component. Nodes with any other `label` are the pool's minority nodes.
    """
    label = coalesce("component", "node").alias("label")
    labelled = materialize(
        bucket_members.join(components, "node", "left").select("bucket", "node", label),
        "stragglers",
    )
    most_frequent_label = F.max(struct("count", "label")).label.alias("pool")
    pools = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(most_frequent_label, count("*").alias("labels"))
    )
    mixed_buckets = materialize(pools.where("labels > 1"), "stragglers")
    if mixed_buckets.isEmpty():
        return components

    unresolved = skew_aware_join(labelled, mixed_buckets, ["bucket"], "inner")
    node_pools = unresolved.groupBy("node", "label").agg(
        collect_set("pool").alias("pools")
    )
    candidates = _filter_candidate_nodes(
        materialize(node_pools.join(texts, "node"), "stragglers"), similarity
    )
    edges = _link(_straggler_tiles(candidates, similarity), texts, similarity)
    if edges.isEmpty():
        return components
    merges = materialize(connected_components(edges), "components")
    relabelled = skew_aware_join(
        components, merges.toDF("component", "merged"), ["component"]
    )
    return (
        relabelled.select("node", coalesce("merged", "component").alias("component"))
        .unionByName(merges)
        .distinct()
    )


def _filter_candidate_nodes(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per `pool`, the nodes that share enough shingles with all other labels combined to possibly match.

    This prunes, in linear time, the many documents that collide only because they quote the same passage.
    """

    def build_inverted_index(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        order = np.argsort(shingles.values)
        unique_shingles, starts = np.unique(shingles.values[order], return_index=True)
        labels, node_ids = (
            batch[name].to_numpy()[shingles.owners[order]] for name in ("label", "node")
        )
        return {
            "shingle": unique_shingles.view(np.int64),
            "lowest": np.minimum.reduceat(labels, starts),
            "highest": np.maximum.reduceat(labels, starts),
            "holders": RaggedArray(
                node_ids, np.append(starts, len(node_ids))
            ).to_lists(),
        }

    schema = "shingle bigint, lowest bigint, highest bigint, holders array<bigint>"
    inverted_index = materialize(
        map_slices(nodes.select("node", "label", "text"), build_inverted_index, schema),
        "stragglers",
    )
    shared_shingles = (
        inverted_index.groupBy("shingle")
        .agg((F.min("lowest") < F.max("highest")).alias("crosses"))
        .where("crosses")
    )
    exclusive_shingles = skew_aware_join(
        inverted_index,
        materialize(shared_shingles, "stragglers"),
        ["shingle"],
        "left_anti",
    )
    exclusive_counts = (
        exclusive_shingles.select(explode("holders").alias("node"))
        .groupBy("node")
        .count()
    )

    numerator, denominator = similarity.ratio.as_integer_ratio()
    n_shingles = col("n_shingles")
    n_shared = col("n_shingles") - zeroifnull("count")
    candidates = (
        nodes.drop("text")
        .join(exclusive_counts, "node", "left")
        .where(denominator * n_shared >= numerator * n_shingles)
    )
    pool_members = materialize(
        candidates.withColumn("pool", explode("pools")).drop("pools"), "stragglers"
    )
    min_sizes = materialize(
        pool_members.groupBy("pool").agg(F.min(n_shingles).alias("smallest")),
        "stragglers",
    )
    return skew_aware_join(pool_members, min_sizes, ["pool"]).where(
        (numerator + denominator) * n_shared
        >= numerator * (n_shingles + col("smallest"))
    )


def _straggler_tiles(
    pool_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles pairing each minority block with itself and every later block. A pool's minority blocks come first."""
    is_minority = col("label") != col("pool")
    n_minority_blocks = col("outer")
    n_majority_blocks = zeroifnull("inner")
    block_counts = pool_members.groupBy("pool").agg(
        _blocks(is_minority, similarity).alias("outer"),
        _blocks(~is_minority, similarity).alias("inner"),
    )
    block_id = when(is_minority, _assign_block(n_minority_blocks)).otherwise(
        n_minority_blocks + _assign_block(n_majority_blocks)
    )
    paired_block_ids = sequence(
        lit(0),
        when(is_minority, n_minority_blocks + n_majority_blocks).otherwise(
            n_minority_blocks
        )
        - 1,
    )
    joined = skew_aware_join(
        pool_members,
        materialize(block_counts.where(n_minority_blocks > 0), "pools"),
        ["pool"],
        "inner",
    )
    tile_id = xxhash64(
        "pool", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return joined.withColumn("partner", explode(paired_block_ids)).select(
        tile_id.alias("tile"), "node", "label"
    )


def _link(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the minimal edges (`a`, `b`) between labels needed to connect similar nodes within each tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        threshold = similarity.ratio
        for batch, offsets in iter_complete_groups(batches, "tile"):
            shingles, labels = (
                shingle_sets(batch["text"], similarity.shingle_words),
                batch["label"].to_numpy(),
            )
            root_indices = [
                start
                + group_similar(
                    shingles.take(np.arange(start, end)), labels[start:end], threshold
                )
                for start, end in pairwise(offsets)
            ]
            root_labels = labels[np.concatenate(root_indices)]
            yield {
                "a": labels[labels != root_labels],
                "b": root_labels[labels != root_labels],
            }

    # Root each group at its minimum hash, as `connected_components` does, so that step converges quickly.
    tile_texts = tiles.join(texts.select("node", "text"), "node").select(
        "tile", "label", "text"
    )
    sorted_texts = tile_texts.repartition("tile").sortWithinPartitions(
        "tile", xxhash64("label")
    )
    return materialize(
        map_partitions(sorted_texts, generate_edges, "a bigint, b bigint").distinct(),
        "links",
    )


def _blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    weight = F.sum(when(condition, col("n_shingles") + _NODE_WEIGHT))
    return ceil(weight / similarity.block_shingles)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pool", "node"), n_blocks)
