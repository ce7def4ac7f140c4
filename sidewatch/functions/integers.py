"""Exact comparison of sums of integer products beyond Spark's 38-digit decimal precision."""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    lit,
    pmod,
    struct,
    when,
    zip_with,
)

Terms = Sequence[Sequence[Column]]

# With this base, limb * bigint + carry fits in 38 digits. Six limbs hold the product of five bigints.
_BASE = 10**17
_LIMBS = 6
_ROUNDING_TOLERANCE = 1e-12


def is_at_least(left: Terms, right: Terms) -> Column:
    """Check whether `left` >= `right`, where each is a sum of products. All factors must be non-negative.

    Compares doubles when rounding cannot affect the result, and falls back to multi-precision arithmetic otherwise.
    """
    approx_left, approx_right = (
        sum(prod(f.cast("double") for f in term) for term in side)
        for side in (left, right)
    )
    exceeds_tolerance = F.abs(approx_left - approx_right) > _ROUNDING_TOLERANCE * (
        approx_left + approx_right
    )
    limb_diffs = zip_with(
        _sum_products_as_limbs(left), _sum_products_as_limbs(right), lambda x, y: x - y
    )
    final_carry = aggregate(
        limb_diffs, lit(0).cast("bigint"), lambda carry, limb: _carry(carry + limb)
    )
    return when(exceeds_tolerance, approx_left > approx_right).otherwise(
        final_carry >= 0
    )


def _sum_products_as_limbs(terms: Terms) -> Column:
    """Sum the products limb by limb without propagating carries. The least significant limb comes first."""

    def to_limbs(value: int) -> Column:
        return lit([value] + [0] * (_LIMBS - 1)).cast("array<bigint>")

    def add_product(acc: Column, factors: Column) -> Column:
        return zip_with(
            acc, aggregate(factors, to_limbs(1), _multiply_limbs), lambda x, y: x + y
        )

    return aggregate(array(*[array(*term) for term in terms]), to_limbs(0), add_product)


def _multiply_limbs(limbs: Column, factor: Column) -> Column:
    def multiply_with_carry(acc: Column, limb: Column) -> Column:
        value = limb.cast("decimal(17,0)") * factor.cast("decimal(19,0)") + acc.carry
        result_limbs = array_append(acc.limbs, (value % _BASE).cast("bigint"))
        return struct(result_limbs.alias("limbs"), _carry(value).alias("carry"))

    initial_state = struct(
        array().cast("array<bigint>").alias("limbs"),
        lit(0).cast("bigint").alias("carry"),
    )
    return aggregate(limbs, initial_state, multiply_with_carry).limbs


def _carry(value: Column) -> Column:
    return call_function("div", value - pmod(value, lit(_BASE)), lit(_BASE))
