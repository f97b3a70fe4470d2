"""Date parsing and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar date written as exactly four, two and two digits.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Text ``yyyy-MM-dd`` as a DATE; NULL when NULL, empty, malformed or not a real day.

    The shape is checked first so that a timestamp or trailing text is not accepted;
    the cast then rejects impossible days such as 2024-02-30. (A cast is several times
    cheaper than a pattern-based parse, and equivalent once the shape is fixed.)
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def day_of_week(date: Column) -> Column:
    """Sunday 0 to Saturday 6 (Spark's ``dayofweek`` counts Sunday as 1)."""
    return (F.dayofweek(date) - 1).cast("bigint")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday; false for a NULL date."""
    return F.coalesce(day_of_week(date).isin(0, 6), F.lit(False))


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
