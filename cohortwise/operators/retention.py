"""Cohort retention and churn trends.

An account's life runs from its signup date to its churn date, or to the
evaluation date ``as_of`` while no churn date is recorded.  Its age is counted
in calendar month boundaries (``functions.calendar_months``), and an account is
retained at age ``m`` when ``months_active >= m``: the month of churn still
counts.  There is no censoring, so a cohort too young for an age shows 0 there.

Plan shape: every retention result is one hash aggregation over ``customers``
with one conditional count per age, so the work is a single pass with a
map-side partial aggregate and a shuffle of at most one row per group and
task.  The per-age rows are then generated from that small aggregate; accounts
are never repeated per age.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import month_start, months_active, ratio, recorded_churn_date
from cohortwise.operators.accounts import journey_ends, touch_cells

MILESTONES = (1, 3, 6, 12)


def customer_lifetimes(customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Signup cohort month and calendar months active of every account."""
    return customers.select(
        "customer_id",
        "plan_tier",
        "signup_date",
        "churn_date",
        month_start("signup_date").alias("cohort_month"),
        months_active(as_of).alias("months_active"),
    )


def _pct(count_col: str, size_col: str) -> F.Column:
    return ratio(F.col(count_col) * 100.0, F.col(size_col))


def _retained_by_age(lifetimes: DataFrame, keys: Sequence[str], ages: Sequence[int]) -> DataFrame:
    """Group size and, per age, how many accounts were still active at that age."""
    return lifetimes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.count_if(F.col("months_active") >= a).alias(f"retained_{a}") for a in ages],
    )


def retention_milestones(
    customers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    months: Sequence[int] = MILESTONES,
) -> DataFrame:
    """Percent of each (cohort_month, plan_tier) active after each milestone month."""
    counts = _retained_by_age(
        customer_lifetimes(customers, as_of), ["cohort_month", "plan_tier"], months
    )
    return counts.select(
        "cohort_month",
        "plan_tier",
        "cohort_size",
        *[_pct(f"retained_{m}", "cohort_size").alias(f"retention_pct_m{m}") for m in months],
    ).orderBy("cohort_month", "plan_tier")


def cohort_retention(
    customers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    horizon: int = 18,
) -> DataFrame:
    """Retention curve, ages 0..horizon, for every (cohort_month, plan_tier), zeros included."""
    ages = list(range(horizon + 1))
    counts = _retained_by_age(
        customer_lifetimes(customers, as_of), ["cohort_month", "plan_tier"], ages
    )
    curve = F.array(
        *[
            F.struct(
                F.lit(a).alias("months_since_signup"),
                F.col(f"retained_{a}").alias("retained_count"),
            )
            for a in ages
        ]
    )
    return counts.select(
        "cohort_month", "plan_tier", "cohort_size", F.inline(curve)
    ).select(
        "cohort_month",
        "months_since_signup",
        "plan_tier",
        "cohort_size",
        "retained_count",
        _pct("retained_count", "cohort_size").alias("retention_pct"),
    )


def retention_matrix(
    customers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    horizon: int = 18,
) -> DataFrame:
    """Heatmap grid: one row per cohort month, column ``mK`` = percent retained at age K.

    Counts are summed over every tier before dividing, so tier percentages are
    never averaged.
    """
    ages = list(range(horizon + 1))
    counts = _retained_by_age(customer_lifetimes(customers, as_of), ["cohort_month"], ages)
    return counts.select(
        "cohort_month",
        *[_pct(f"retained_{a}", "cohort_size").alias(f"m{a}") for a in ages],
    ).orderBy("cohort_month")


def churn_acceleration(customers: DataFrame) -> DataFrame:
    """Churned accounts per (churn_month, plan_tier) and the change from the tier's previous row.

    Only accounts flagged as churned with a churn date count.  The previous row
    is the tier's previous month *with churn*; empty months have no row.  The
    window runs over the monthly aggregate, never over accounts.
    """
    monthly = (
        customers.where(recorded_churn_date().isNotNull())
        .groupBy(month_start("churn_date").alias("churn_month"), "plan_tier")
        .agg(F.count(F.lit(1)).alias("churned_count"))
    )
    by_tier = Window.partitionBy("plan_tier").orderBy("churn_month")
    prev = F.lag("churned_count").over(by_tier)
    return monthly.select(
        "churn_month",
        "plan_tier",
        "churned_count",
        prev.alias("prev_month_churn"),
        (F.col("churned_count") - prev).alias("churn_acceleration"),
    ).orderBy("plan_tier", "churn_month")


def next_month(day: dt.date) -> dt.date:
    """First day of the month after ``day``'s month."""
    return dt.date(day.year + 1, 1, 1) if day.month == 12 else dt.date(day.year, day.month + 1, 1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first``'s month to ``last``'s, inclusive."""
    out, day = [], first.replace(day=1)
    while day <= last:
        out.append(day)
        day = next_month(day)
    return out


def monthly_churn_rate(
    customers: DataFrame,
    first_month: dt.date = dt.date(2023, 1, 1),
    last_month: dt.date = dt.date(2024, 6, 1),
) -> DataFrame:
    """Logo churn rate per month and tier: accounts lost in the month over those active at its start.

    An account ends on its churn date when it is flagged as churned and the date
    is known; otherwise it has not ended.  Every month in the range gets a row
    for every tier present, zeros included.
    """
    months = month_starts(first_month, last_month)
    end = recorded_churn_date()
    aggs = []
    for i, start in enumerate(months):
        s = F.lit(start)
        aggs.append(
            F.count_if((F.col("signup_date") < s) & (end.isNull() | (end >= s))).alias(f"active_{i}")
        )
        aggs.append(F.count_if((end >= s) & (end < F.lit(next_month(start)))).alias(f"churned_{i}"))
    per_tier = customers.groupBy("plan_tier").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(start).alias("month"),
                F.col(f"active_{i}").alias("active_at_start"),
                F.col(f"churned_{i}").alias("churned_in_month"),
            )
            for i, start in enumerate(months)
        ]
    )
    return per_tier.select("plan_tier", F.inline(rows)).select(
        "month",
        "plan_tier",
        "active_at_start",
        "churned_in_month",
        ratio(F.col("churned_in_month"), F.col("active_at_start")).alias("churn_rate"),
    )


def first_touches(touchpoints: DataFrame) -> DataFrame:
    """Each account's earliest touch (ties: lowest touchpoint_id).

    Touches are first reduced to (account, channel, day) cells by plain
    aggregates that combine map-side, so a hot account with millions of
    touches costs a few partial rows per task; copies of a touch do not change
    a minimum, so no de-duplication pass is needed.
    """
    ends = journey_ends(touch_cells(touchpoints, counted=False))
    return ends.select(
        "customer_id",
        F.col("first_touch.touchpoint_date").alias("first_touch_date"),
        F.col("first_touch.touchpoint_id").alias("first_touchpoint_id"),
        F.col("first_touch.channel").alias("first_channel"),
    )


def retention_by_first_channel(
    customers: DataFrame,
    touchpoints: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    months: Sequence[int] = MILESTONES,
) -> DataFrame:
    """Retention milestones of accounts grouped by the channel of their first touch."""
    lifetimes = customer_lifetimes(customers, as_of).select("customer_id", "months_active")
    joined = first_touches(touchpoints).join(lifetimes, "customer_id")
    counts = _retained_by_age(joined, ["first_channel"], months)
    return counts.select(
        "first_channel",
        F.col("cohort_size").alias("accounts"),
        *[_pct(f"retained_{m}", "cohort_size").alias(f"retention_pct_m{m}") for m in months],
    )


def slice_report(
    df: DataFrame,
    tiers: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
    limit: int | None = None,
    tier_col: str = "plan_tier",
) -> DataFrame:
    """Dashboard slicer: keep rows of the given tiers (exact text), sort, and take the top rows.

    It filters finished rows and never recomputes them over the filtered
    accounts.  A filter on a grouping column is pushed below the aggregation by
    Catalyst, which gives the same rows while reading less.
    """
    out = df
    if tiers is not None:
        out = out.where(F.col(tier_col).isin(list(tiers)))
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def tier_slice_retention(
    customers: DataFrame,
    tiers: Sequence[str] = ("Enterprise",),
    limit: int = 10,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """The first ``limit`` cohort-retention rows of the chosen tiers, by cohort and age."""
    return slice_report(
        cohort_retention(customers, as_of),
        tiers=tiers,
        order_by=["cohort_month", "months_since_signup"],
        limit=limit,
    )
