"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from sidewatch.operators.packing import pack_strings, unpack_strings
from sidewatch.operators.sizing import get_shuffle_partitions


def salted_sort(df: DataFrame, *order_by: Column, partitions: int = 0) -> DataFrame:
    """Sort globally with a salt so that, unlike with a plain `orderBy`, a skewed sort key spans several tasks.

    The partition count is fixed because duplicate rows compress so well that AQE would coalesce their partitions.
    It is the larger of `partitions` and the session's shuffle partition count.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        max(partitions, get_shuffle_partitions(df)), *order_by, "_origin"
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def sort_packed(
    df: DataFrame, string_cols: Sequence[str], *order_by: Column, partitions: int = 0
) -> DataFrame:
    """Run `salted_sort` with `string_cols` packed to reduce shuffle size. `order_by` must not reference them."""
    return unpack_strings(
        salted_sort(pack_strings(df, string_cols), *order_by, partitions=partitions),
        string_cols,
    ).select(*df.columns)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with `rank_no` as the first column. Only those rows reach the final task."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered by `rank_no`.

    Spark also applies the limit before the shuffle (up to `spark.sql.optimizer.windowGroupLimitThreshold`),
    so each task shuffles at most `n` rows per group, regardless of group size.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(col("rank_no") <= n)
