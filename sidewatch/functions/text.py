"""Normalization and parsing of free-text report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_like,
    sort_array,
)

# Spark's trim() only removes ASCII spaces, but source data is also padded with tabs and non-breaking spaces.
_WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# A term is a comma-delimited substring, excluding leading and trailing whitespace.
_TERM_EDGE = r"[^,\s\x1c-\x1f]"
_TERM = rf"(?U){_TERM_EDGE}(?:[^,]*{_TERM_EDGE})?"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(_WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase `text`."""
    return lower(trim_whitespace(text))


def normalize_or_null(text: Column | str) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    return nullif(normalize_text(text), lit(""))


def terms(symptoms: Column | str = "symptoms") -> Column:
    """Split a comma-separated list into normalized, non-empty terms, keeping duplicates. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(symptoms, lit(""))), lit(_TERM), 0)


def has_terms(symptoms: Column | str = "symptoms") -> Column:
    """Return whether the list contains at least one term. This is much cheaper than splitting it."""
    return regexp_like(coalesce(symptoms, lit("")), lit(f"(?U){_TERM_EDGE}"))


def distinct_terms(symptoms: Column | str = "symptoms") -> Column:
    """Return the distinct terms in a comma-separated list."""
    return array_distinct(terms(symptoms))


def term_set(symptoms: Column | str = "symptoms") -> Column:
    """Return the distinct terms sorted by code point, so that lists with the same terms compare equal."""
    return sort_array(distinct_terms(symptoms))
