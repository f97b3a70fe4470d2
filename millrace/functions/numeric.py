"""Arithmetic helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    The value is scaled, rounded to an integer and scaled back. Rounding the scaled
    double (rather than ``F.round(col, places)``, which rounds the shortest decimal
    text of the value) makes a computed midpoint such as ``(-15.0 + 8.3) / 2`` land on
    -3.4, the same answer a SQL engine gives for ``round(x, 1)`` on doubles.
    """
    if places == 0:
        return F.round(col, 0)
    scale = float(10 ** places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


# Money is summed in integer micro-units: exact and independent of the order in which
# partitions are combined, for amounts with up to six decimals.
MONEY_SCALE = 1_000_000


def to_micros(col: Column) -> Column:
    return F.round(col * F.lit(float(MONEY_SCALE)), 0).cast("bigint")


def money_sum(col: Column) -> Column:
    """Exact sum of a money column (NULL terms skipped, NULL when all are NULL).

    Accumulates micro-units as a 38-digit decimal, so no group's total is too large.
    """
    return F.sum(to_micros(col).cast("decimal(28,0)")).cast("double") / F.lit(float(MONEY_SCALE))


money_total = money_sum


def money_avg(col: Column) -> Column:
    """Mean of a money column, from the exact sum."""
    return F.try_divide(money_total(col), F.count(col))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def load_time(now: dt.datetime | str | None = None) -> Column:
    """The run's load time: one value for all rows of a query.

    ``now`` pins the value (for reproducible rebuilds); by default it is the query's
    ``current_timestamp()``, which Spark evaluates once per query.
    """
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")
