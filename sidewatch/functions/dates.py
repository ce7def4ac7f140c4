"""Report date parsing and calendar arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    substring,
    try_to_date,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400

# Reject the placeholder years 0000 and 9999. A deadline derived from 9999 could also overflow a four-digit year.
_YEAR_MONTH_DAY = r"^(?!0000|9999)\d{4}-\d\d?-\d\d?\z"


def event_day(event_date: Column | str = "event_date") -> Column:
    """Parse the first ten characters as a date. Return null unless they are exactly a valid year-month-day."""
    date_prefix = substring(event_date, 1, 10)
    return when(date_prefix.rlike(_YEAR_MONTH_DAY), try_to_date(date_prefix))


def event_month(event_date: Column | str = "event_date") -> Column:
    """Parse the full date string and return its month number, or null if it is invalid.

    This can disagree with `event_day`: '2024-03' parses to a month but not a day, and
    '2024-03-05?' to a day but not a month. Only four-digit years are accepted, which caps
    a table with one row per month at 120,000 rows.
    """
    parsed_date = try_to_date(event_date)
    return when(year(parsed_date).between(0, 9999), month_number(parsed_date))


def month_number(day: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by 1."""
    return year(day) * 12 + F.month(day) - 1


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def month_label(month: Column) -> Column:
    """Format a month number as yyyy-MM."""
    first_day = make_date(floor(month / 12).cast("int"), month % 12 + 1, lit(1))
    return substring(first_day.cast("string"), 1, 7)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def received_before(day: date) -> Column:
    """Build a filter for reports received before the start of `day` in UTC. Supports predicate pushdown."""
    return col("received_at") < lit(datetime.combine(day, time.min, timezone.utc))


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()
