"""Column helpers: calendar-month arithmetic, account lifetimes, guarded ratios.

All are built from Spark's native expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal from a ``date``, an ISO string or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(day: Column | str) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def utc_date(instant: Column | str) -> Column:
    """The day an instant falls on in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    January 31 to February 1 is one month and January 1 to January 31 is none;
    an ``end`` before ``start`` gives a negative count.  Spark's
    ``months_between`` measures elapsed fractions instead, which differs.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def lifetime_end(as_of: dt.date | str | Column) -> Column:
    """Where an account's life ends: its churn date, else the evaluation date.

    The churn flag is not consulted and late churn dates are not clipped.
    """
    return F.coalesce(F.col("churn_date"), as_date(as_of))


def months_active(as_of: dt.date | str | Column) -> Column:
    """Calendar months from signup to the end of the account's life."""
    return calendar_months("signup_date", lifetime_end(as_of))


def recorded_churn_date() -> Column:
    """The churn date of an account flagged as churned, else null."""
    return F.when(F.col("is_churned") == 1, F.col("churn_date"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def whole_count(weights_sum: Column) -> Column:
    """Truncate a sum of fractional weights to a whole count.

    Rounding to six places first keeps sums such as seven sevenths, which fall
    just short of 1 in floating point, from truncating to 0.
    """
    return F.floor(F.round(weights_sum, 6)).cast("long")
