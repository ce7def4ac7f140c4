"""Gap-based sessionization of dates per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    last,
    lit,
    when,
)


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    max_gap_days: int,
    **start_exprs: Column,
) -> DataFrame:
    """Add `session_no`, which increments whenever a date is more than `max_gap_days` after the previous one.

    Each keyword argument adds a column holding that expression's value on the session's first day.
    Pre-aggregate high-volume keys to one row per day in `df`, so that the date range bounds the window size.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    running_window = date_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_session_start = coalesce(
        datediff(date_col, lag(date_col).over(date_window)) > max_gap_days, lit(True)
    )
    first_values = {
        name: last(when(col("_opens"), value), ignorenulls=True).over(running_window)
        for name, value in start_exprs.items()
    }
    session_no = count_if("_opens").over(running_window).cast("int")
    return (
        df.withColumn("_opens", is_session_start)
        .withColumns({"session_no": session_no, **first_values})
        .drop("_opens")
    )
