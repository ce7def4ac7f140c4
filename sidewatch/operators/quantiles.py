"""Histogram-based quantiles for integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count (`rows`), cumulative count (`rows_so_far`) and key total (`group_rows`) per key and value.

    Counts are partially aggregated before the shuffle, so a key's size depends only on its number of distinct values.
    """
    key_window = Window.partitionBy(*keys)
    histogram_df = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    return histogram_df.withColumns(
        {
            "rows_so_far": F.sum("rows").over(key_window.orderBy(value_col)),
            "group_rows": F.sum("rows").over(key_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        when(col("rows_so_far") * 100 >= col("group_rows") * percent, col(value_col))
    )
