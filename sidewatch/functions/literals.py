"""Helpers for embedding literals and constant lookups in column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at, when, zeroifnull


def collection_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single array or map literal, avoiding one expression per entry."""
    return from_json(lit(json.dumps(value)), lit(data_type))


def label_position(labels: Sequence[str], label: Column) -> Column:
    """Return the 1-based index of `label` in `labels`, or 0 if it is null or not found."""
    positions = {name: position for position, name in enumerate(labels, start=1)}
    return zeroifnull(
        try_element_at(collection_literal(positions, "map<string,int>"), label)
    )


def label_at(labels: Sequence[str], position: Column) -> Column:
    """Return the element of `labels` at the 1-based `position`."""
    return try_element_at(
        collection_literal(list(labels), "array<string>"), position.cast("int")
    )


def bucketize(value: Column, buckets: Iterable[Sequence], below: object) -> Column:
    """Given (lower bound, result) pairs, return the result for the highest bound <= `value`, defaulting to `below`."""
    bucket_expr = lit(below)
    for lower_bound, result in sorted(buckets):
        bucket_expr = when(value >= lower_bound, result).otherwise(bucket_expr)
    return bucket_expr
