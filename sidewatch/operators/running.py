"""Skew-resistant running aggregates that avoid sending all rows of a key to one task.

A plain window sorts each key in a single partition. Here each key's rows are split into
consecutive blocks. One window runs within each block, a second runs over the block totals,
and the two results are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from sidewatch.operators.sizing import get_shuffle_partitions
from sidewatch.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of `value` over the preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Build the window expression. Look-ahead reverses the sort, as only expanding frames run in linear time."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over all preceding rows; 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda carry_over, in_block: zeroifnull(carry_over) + zeroifnull(in_block),
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over all preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over all following rows; null if there are none."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def assign_quantile_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Range-partition `rows` evenly by `keys` and `order_by`, and materialize them with the block ID in `name`."""
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows), *keys, *order_by
    )
    return materialize(partitioned_df.withColumn(name, spark_partition_id()), "blocks")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed per key in ascending order of `order_by`.

    Blocks default to quantile ranges, which stay small regardless of skew. Passing a `block` expression
    that is known to bound the block size saves a shuffle. It must be non-decreasing in the sort order,
    and neither it nor any key may be null.
    """
    block_keys = [*keys, _BLOCK_COLUMN]
    blocks_df = (
        assign_quantile_blocks(rows, keys, order_by, _BLOCK_COLUMN)
        if block is None
        else rows.withColumn(_BLOCK_COLUMN, block)
    )
    block_totals_df = blocks_df.groupBy(*block_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )

    carry_over_exprs = {
        f"_carried_{name}": agg.over(col(name), keys, [_BLOCK_COLUMN])
        for name, agg in aggregates.items()
    }
    carry_over_df = (
        block_totals_df.withColumns(carry_over_exprs)
        .select(*block_keys, *carry_over_exprs)
        .dropna(how="all", subset=list(carry_over_exprs))
    )

    result_cols = [
        agg.combine(
            col(f"_carried_{name}"), agg.over(agg.value, block_keys, order_by)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return blocks_df.join(carry_over_df, block_keys, "left").select(
        *rows.columns, *result_cols
    )
