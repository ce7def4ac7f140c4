"""Sparse vectors over an open vocabulary, stored as rows of `id`, `feature` and `weight`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.ranking import top_n
from sidewatch.sources.scratch import materialize

DIMENSIONS = 512
MAX_INLINE_ENTRIES = 1_024


def embed(entries: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return a fixed-length dense `vector` per `id` that approximately preserves dot products.

    Half of the dimensions are reserved for the features with the largest sum of squared weights. All others
    map to the other half by signed feature hashing (Weinberger et al., 2009), so no feature is dropped.
    """
    reserved_dims = dimensions // 2
    squared_weights_df = entries.groupBy("feature").agg(
        F.sum(col("weight") * col("weight")).alias("energy")
    )
    top_features_df = top_n(
        squared_weights_df, [desc("energy"), asc("feature")], reserved_dims
    ).select("feature", "rank_no")

    feature_hash = xxhash64("feature")
    index = coalesce(
        col("rank_no") - 1,
        reserved_dims + pmod(feature_hash, lit(dimensions - reserved_dims)),
    ).cast("int")
    sign = when(col("rank_no").isNull() & (feature_hash < 0), -1).otherwise(1)
    return (
        entries.join(broadcast(top_features_df), "feature", "left")
        .groupBy("id", index.alias("slot"))
        .agg(F.sum(sign * col("weight")).cast("float").alias("value"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("slot", "value"))).alias("filled"))
        .select("id", _to_dense(col("filled"), dimensions).alias("vector"))
    )


def compute_cosine_similarities(pairs_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the exact `cosine` similarity for each (`id`, `other`) pair. Both inputs are read several times.

    Vectors with up to `MAX_INLINE_ENTRIES` entries are joined as one row each. Other pairs are joined on the entries
    of the shorter vector, so a very long vector is never collected into one row or replicated per pair.
    """
    weight = col("weight").cast("double")
    entries = entries.select("id", "feature", weight.alias("weight"))
    stats_df = entries.groupBy("id").agg(
        F.count("*").alias("entries"), F.sum(weight * weight).alias("squares")
    )
    stats_df = materialize(stats_df, "sizes")
    pair_stats_df = pairs_df
    for id_col in ("id", "other"):
        pair_stats_df = skew_aware_join(
            pair_stats_df,
            stats_df.toDF(id_col, f"{id_col}_entries", f"{id_col}_squares"),
            [id_col],
            typical=pairs_df,
        )
    id_is_shorter = col("id_entries") <= col("other_entries")
    oriented_df = pair_stats_df.select(
        "id",
        "other",
        sqrt(col("id_squares") * col("other_squares")).alias("scale"),
        when(id_is_shorter, col("id")).otherwise(col("other")).alias("shorter"),
        when(id_is_shorter, col("other")).otherwise(col("id")).alias("longer"),
        (greatest("id_entries", "other_entries") <= MAX_INLINE_ENTRIES)
        .eqNullSafe(True)
        .alias("inline"),
    )
    oriented_df = materialize(oriented_df, "pairs")
    long_ids_df = stats_df.where(col("entries") > MAX_INLINE_ENTRIES).select("id")
    long_ids_df = materialize(long_ids_df, "sizes")
    dot_products_df = _inline_dot_products(
        oriented_df.where("inline"),
        skew_aware_join(entries, long_ids_df, ["id"], "left_anti"),
    )
    if not (long_pairs_df := oriented_df.where(~col("inline"))).isEmpty():
        dot_products_df = dot_products_df.union(
            _joined_dot_products(
                long_pairs_df,
                entries,
                skew_aware_join(entries, long_ids_df, ["id"], "left_semi"),
            )
        )
    return dot_products_df.select(
        "id", "other", least(col("dot") / col("scale"), lit(1.0)).alias("cosine")
    )


def _inline_dot_products(pairs_df: DataFrame, entries: DataFrame) -> DataFrame:
    weights = map_from_entries(
        sort_array(collect_list(struct("feature", "weight")))
    ).alias("weights")
    vectors_df = materialize(
        entries.dropna(subset="feature").groupBy("id").agg(weights), "vectors"
    )
    joined_df = pairs_df
    for id_col in ("shorter", "longer"):
        joined_df = skew_aware_join(
            joined_df,
            vectors_df.toDF(id_col, f"{id_col}_weights"),
            [id_col],
            typical=pairs_df,
        )
    products = map_zip_with("shorter_weights", "longer_weights", lambda _, x, y: x * y)
    dot_product = aggregate(
        map_values(products), lit(0.0), lambda acc, product: acc + zeroifnull(product)
    )
    return joined_df.select(
        "id", "other", "scale", zeroifnull(dot_product).alias("dot")
    )


def _joined_dot_products(
    pairs_df: DataFrame, entries: DataFrame, long_entries_df: DataFrame
) -> DataFrame:
    shorter_entries_df = skew_aware_join(
        pairs_df, entries.toDF("shorter", "feature", "shorter_weight"), ["shorter"]
    )
    joined_df = skew_aware_join(
        shorter_entries_df,
        long_entries_df.toDF("longer", "feature", "longer_weight"),
        ["longer", "feature"],
    )
    dot_product = F.sum(col("shorter_weight") * zeroifnull("longer_weight"))
    return joined_df.groupBy("id", "other").agg(
        F.max("scale").alias("scale"), dot_product.alias("dot")
    )


def _to_dense(sparse_vector: Column, dimensions: int) -> Column:
    """Convert (`slot`, `value`) structs sorted by `slot` to a dense array, filling missing indices with zeros."""

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0).cast("float"), count)

    def pad_to_next_entry(entry: Column, position: Column) -> Column:
        next_index = coalesce(get(sparse_vector, position + 1)["slot"], lit(dimensions))
        return concat(array(entry["value"]), zeros(next_index - entry["slot"] - 1))

    return concat(
        zeros(sparse_vector[0]["slot"]),
        flatten(transform(sparse_vector, pad_to_next_entry)),
    )
