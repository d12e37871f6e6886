"""Parse and format numbers, dates and timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept values that are invalid in a price feed ("15d", "0x1p3", "NaN", "2024-1"),
# so text is validated against these patterns first.
NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?)) *\z"
)
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?\z"
)


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def parse_plain_number(text: Column) -> Column:
    """Parse an ASCII decimal or infinity, allowing surrounding spaces. Invalid text becomes null, and -0 becomes 0."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double") + 0.0)


def parse_number(text: Column) -> Column:
    """Parse a number after removing all commas, so "1,5" becomes 15."""
    return parse_plain_number(F.replace(text, F.lit(",")))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp: a date as in :func:`parse_date`, then an optional ISO time without a time zone."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def format_time(ts: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as an ISO string, omitting the time at midnight."""
    date = ts.cast("date")
    return F.when(ts == date, date.cast("string")).otherwise(ts.cast("string"))


def format_count(value: Column) -> Column:
    """Format a double as a string that round-trips, omitting the fractional part for whole numbers."""
    integer_value = F.when(value == F.rint(value), value.try_cast("decimal(38,0)"))
    return F.coalesce(integer_value.cast("string"), value.cast("string"))


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(ts)
    )


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter."""
    return F.explode(F.array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left | right, conditions)
