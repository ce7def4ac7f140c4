"""Pack several short string columns into one to reduce shuffle size.

Each string in a shuffled row has its own offset and padding, which compress worse than the string itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    substring_index,
    when,
)

PACKED_COLUMN = "_packed"

_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_NULL_MARKER = f"{_ESCAPE}n"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", _SEPARATOR: f"{_ESCAPE}s"}


def pack_strings(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Replace `string_cols` with `PACKED_COLUMN`. Packed values are equal iff all inputs are null-safe equal."""

    def escape(value: Column) -> Column:
        for raw, escaped in _ESCAPE_SEQUENCES.items():
            value = replace(value, lit(raw), lit(escaped))
        return coalesce(value, lit(_NULL_MARKER))

    return df.withColumn(
        PACKED_COLUMN,
        concat_ws(_SEPARATOR, *[escape(col(name)) for name in string_cols]),
    ).drop(*string_cols)


def unpack_strings(df: DataFrame, string_cols: Sequence[str]) -> DataFrame:
    """Reverse `pack_strings`, given the same `string_cols`. The restored columns are appended at the end."""

    def extract_field(position: int) -> Column:
        field = substring_index(
            substring_index(PACKED_COLUMN, _SEPARATOR, position), _SEPARATOR, -1
        )
        value = when(field != _NULL_MARKER, field)
        for raw, escaped in reversed(_ESCAPE_SEQUENCES.items()):
            value = replace(value, lit(escaped), lit(raw))
        return value

    return df.withColumns(
        {
            name: extract_field(position)
            for position, name in enumerate(string_cols, start=1)
        }
    ).drop(PACKED_COLUMN)
