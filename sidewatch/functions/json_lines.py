"""Parse and inspect raw JSON lines without enforcing a schema on read."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType

from sidewatch.schemas import BIGINT, BOOLEAN, DOUBLE, STRING

_ID_FIELDS = ("patient_id", "drug_id")

# Variant types accepted for each column data type.
_ACCEPTED_VARIANT_TYPES = {
    BIGINT: ("BIGINT",),
    DOUBLE: ("BIGINT", "DECIMAL", "DOUBLE"),
    STRING: ("STRING",),
    BOOLEAN: ("BOOLEAN",),
}


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*\z")


def parse_object(line: Column) -> Column:
    """Parse the line as a variant, returning null if it is not a JSON object."""
    return when(line.rlike(r"^\s*\{"), try_parse_json(line))


def validation_error(record: Column, schema: StructType) -> Column:
    """Validate a `parse_object` result against `schema`. Return MALFORMED, WRONG_TYPE, MISSING_ID, or null if valid."""

    def get_field_type(field: StructField) -> Column:
        return coalesce(
            _variant_type_name(variant_get(record, f"$.{field.name}", "variant")),
            lit("VOID"),
        )

    has_type_mismatch = reduce(
        or_,
        (
            ~get_field_type(field).isin(
                "VOID", *_ACCEPTED_VARIANT_TYPES[field.dataType]
            )
            for field in schema
        ),
    )
    has_missing_id = reduce(
        or_,
        (
            get_field_type(field) == "VOID"
            for field in schema
            if field.name in _ID_FIELDS
        ),
    )
    return (
        when(record.isNull(), "MALFORMED")
        .when(has_type_mismatch, "WRONG_TYPE")
        .when(has_missing_id, "MISSING_ID")
    )


def json_type(line: Column, field_name: Column, value: Column) -> Column:
    """Return the JSON type of a field's variant `value`, using its text to distinguish 'integer' from 'decimal'."""
    variant_type = _variant_type_name(value)
    # Variants store both 60.0 and integers wider than 64 bits as decimals, so only the text distinguishes them.
    is_integer_literal = try_element_at(
        from_json(line, "map<string,string>"), field_name
    ).rlike(r"^-?\d+\z")
    return (
        when(variant_type == "VOID", "null")
        .when(variant_type == "BIGINT", "integer")
        .when(
            variant_type.isin("DECIMAL", "DOUBLE"),
            when(is_integer_literal, "integer").otherwise("decimal"),
        )
        .otherwise(lower(variant_type))
    )


def _variant_type_name(value: Column) -> Column:
    """Return a variant's type name without type parameters, such as ARRAY or DECIMAL, or VOID for a JSON null."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)
