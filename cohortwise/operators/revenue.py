"""Recurring revenue (MRR), collected revenue and per-account profiles.

MRR comes from the subscription event log, where ``mrr_amount`` is the level
after the event.  An account's MRR at the end of a month is the amount of its
latest row dated on or before the month's last day (ties: highest
subscription_id).

Plan shape for MRR: rows are first reduced to one *month-end state* per
(account, month with a change) by a map-side ``max`` of a struct, which also
makes copied rows harmless.  A window over an account's month-end states (one
per month, so bounded by the calendar, not by the event count) links each state
to the next change, and each state is expanded only over the report months it
covers before one small aggregation.

Collected revenue goes through ``accounts.account_months``: payments reduced
to one row per (account, month) before they meet ``customers``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import calendar_months, month_start, months_active, ratio
from cohortwise.operators.accounts import (
    account_current_mrr,
    account_journeys,
    account_months,
    account_revenue,
)
from cohortwise.operators.retention import first_touches
from cohortwise.sources import unique_payments

FIRST_MONTH = dt.date(2023, 1, 1)
LAST_MONTH = dt.date(2024, 6, 1)


def _one_month() -> F.Column:
    return F.expr("INTERVAL 1 MONTH")


def month_end_states(subscriptions: DataFrame) -> DataFrame:
    """Per account and month with a change: the month-end MRR, its tier text, the next change month and the previous level."""
    last = F.max(F.struct("event_date", "subscription_id", "mrr_amount", "plan_tier"))
    states = (
        subscriptions.where(F.col("mrr_amount").isNotNull())
        .groupBy("customer_id", month_start("event_date").alias("month"))
        .agg(last.alias("s"))
    )
    by_account = Window.partitionBy("customer_id").orderBy("month")
    return states.select(
        "customer_id",
        "month",
        F.col("s.mrr_amount").alias("mrr"),
        F.col("s.plan_tier").alias("plan_tier"),
        F.lead("month").over(by_account).alias("next_change_month"),
        F.lag("s.mrr_amount").over(by_account).alias("prev_mrr"),
    )


def _covered_months(states: DataFrame, first_month: dt.date, last_month: dt.date, keep: list[str]) -> DataFrame:
    """Each month-end state expanded over the report months it covers, until the account's next change."""
    start = F.greatest(F.col("month"), F.lit(first_month))
    stop = F.least(
        F.coalesce(F.add_months(F.col("next_change_month"), -1), F.lit(last_month)),
        F.lit(last_month),
    )
    return states.where(start <= stop).select(
        F.explode(F.sequence(start, stop, _one_month())).alias("month"), *keep, "mrr"
    )


def monthly_mrr_by_tier(
    subscriptions: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Month-end MRR and accounts with positive MRR per (month, tier of the account's current row)."""
    covered = _covered_months(month_end_states(subscriptions), first_month, last_month, ["plan_tier"])
    return covered.groupBy("month", "plan_tier").agg(
        F.sum("mrr").cast("decimal(28,2)").alias("mrr"),
        F.count_if(F.col("mrr") > 0).alias("active_accounts"),
    )


def mrr_movements(
    subscriptions: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Monthly MRR bridge: new, expansion, contraction, churned and net change; every month listed.

    An account's MRR only moves in months where it has a change, and there the
    previous month-end level is its previous state, so movements come straight
    from the month-end states.
    """
    states = month_end_states(subscriptions).where(
        F.col("month").between(F.lit(first_month), F.lit(last_month))
    )
    prev = F.coalesce(F.col("prev_mrr"), F.lit(0).cast("decimal(18,2)"))
    cur = F.col("mrr")
    zero = F.lit(0).cast("decimal(18,2)")
    moved = states.select(
        "month",
        F.when((prev == 0) & (cur > 0), cur).otherwise(zero).alias("new_mrr"),
        F.when((prev > 0) & (cur > prev), cur - prev).otherwise(zero).alias("expansion_mrr"),
        F.when((cur > 0) & (cur < prev), prev - cur).otherwise(zero).alias("contraction_mrr"),
        F.when((prev > 0) & (cur == 0), prev).otherwise(zero).alias("churned_mrr"),
    )
    parts = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    per_month = moved.groupBy("month").agg(*[F.sum(c).alias(c) for c in parts])
    months = (
        subscriptions.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(first_month), F.lit(last_month), _one_month())).alias("month"))
    )
    filled = months.join(F.broadcast(per_month), "month", "left").select(
        "month", *[F.coalesce(F.col(c), zero).cast("decimal(28,2)").alias(c) for c in parts]
    )
    net = F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return filled.select("month", *parts, net.cast("decimal(28,2)").alias("net_change")).orderBy("month")


def monthly_revenue_by_tier(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Collected revenue, payments, refunds and paying accounts per (month, tier), known accounts only."""
    return (
        account_months(revenue)
        .join(customers.select("customer_id", "plan_tier"), "customer_id")
        .groupBy("month", "plan_tier")
        .agg(
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.sum("payments").cast("long").alias("payments"),
            F.sum("refunds").cast("long").alias("refunds"),
            F.count(F.lit(1)).alias("paying_accounts"),
        )
    )


def _cohort_events(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    acct = customers.select(
        "customer_id", "plan_tier", "signup_date", month_start("signup_date").alias("cohort_month")
    )
    return (
        account_months(revenue)
        .join(acct, "customer_id")
        .withColumn("age", calendar_months("signup_date", "month"))
    )


def cohort_revenue(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and paying accounts per (cohort_month, tier, months since signup); ages may be negative."""
    return (
        _cohort_events(revenue, customers)
        .groupBy("cohort_month", "plan_tier", F.col("age").alias("months_since_signup"))
        .agg(
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.count(F.lit(1)).alias("paying_accounts"),
        )
    )


def cohort_ltv_curve(revenue: DataFrame, customers: DataFrame, horizon: int = 18) -> DataFrame:
    """Average cumulative revenue per account by age 0..horizon for every (cohort_month, tier).

    Events before signup count from age 0 on.  Cohort sizes include accounts
    that never paid; a cohort without revenue shows 0.00.
    """
    ages = list(range(horizon + 1))
    sizes = (
        customers.groupBy(month_start("signup_date").alias("cohort_month"), "plan_tier")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    cum = (
        _cohort_events(revenue, customers)
        .groupBy(F.col("cohort_month").alias("c_month"), F.col("plan_tier").alias("c_tier"))
        .agg(*[F.sum(F.when(F.col("age") <= a, F.col("revenue"))).alias(f"rev_{a}") for a in ages])
    )
    joined = sizes.join(
        cum,
        (sizes.cohort_month == cum.c_month) & sizes.plan_tier.eqNullSafe(cum.c_tier),
        "left",
    )
    zero = F.lit(0).cast("decimal(28,2)")
    curve = F.array(
        *[
            F.struct(
                F.lit(a).alias("months_since_signup"),
                F.coalesce(F.col(f"rev_{a}"), zero).cast("decimal(28,2)").alias("cumulative_revenue"),
            )
            for a in ages
        ]
    )
    return joined.select("cohort_month", "plan_tier", "cohort_size", F.inline(curve)).select(
        "cohort_month",
        "months_since_signup",
        "plan_tier",
        "cohort_size",
        "cumulative_revenue",
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias("avg_cumulative_ltv"),
    )


def customer_360(
    customers: DataFrame,
    subscriptions: DataFrame,
    touchpoints: DataFrame,
    revenue: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """One profile row per account: lifetime, revenue, journey summary and current MRR.

    Each fact table is reduced to one row per account first, so the profile is
    a chain of joins between per-account tables that share the
    ``customer_id`` partitioning.
    """
    rev = account_revenue(revenue).select("customer_id", "total_revenue", "payment_count")
    journeys = account_journeys(touchpoints)
    mrr = account_current_mrr(subscriptions).select("customer_id", "current_mrr")
    return (
        customers.join(rev, "customer_id", "left")
        .join(journeys, "customer_id", "left")
        .join(mrr, "customer_id", "left")
        .select(
            "customer_id",
            "plan_tier",
            "industry",
            month_start("signup_date").alias("cohort_month"),
            months_active(as_of).alias("months_active"),
            "total_revenue",
            F.coalesce("payment_count", F.lit(0).cast("long")).alias("payment_count"),
            F.coalesce("touch_count", F.lit(0).cast("long")).alias("touch_count"),
            "touch_cost",
            F.col("first_touch.channel").alias("first_channel"),
            F.col("last_touch.channel").alias("last_channel"),
            "current_mrr",
        )
    )


def net_revenue_retention(
    subscriptions: DataFrame, customers: DataFrame, horizon: int = 18
) -> DataFrame:
    """Net and gross MRR retention of each (signup cohort, tier) by months since signup, 0..horizon.

    An account's MRR at age ``a`` is its month-end MRR at the end of the
    ``a``-th month after its signup month (0 when it has no row by then).
    ``starting_mrr`` sums the age-0 levels of the cohort's accounts, ``mrr``
    the age-``a`` levels, and ``retained_mrr`` the age-``a`` levels capped at
    each account's own starting level, so expansion lifts net but not gross
    retention.  ``nrr_pct`` and ``grr_pct`` are those over ``starting_mrr`` in
    percent, null for a cohort that started without MRR.

    Each account's month-end states are turned into one row of ``horizon + 1``
    levels by a single aggregation (the states already follow the
    ``customer_id`` partitioning of their join), then cohorts are summed.
    """
    ages = list(range(horizon + 1))
    acct = customers.select(
        "customer_id", "plan_tier", month_start("signup_date").alias("cohort_month")
    )
    states = month_end_states(subscriptions).join(acct.select("customer_id", "cohort_month"), "customer_id")
    first_age = calendar_months("cohort_month", "month")
    last_age = F.coalesce(calendar_months("cohort_month", "next_change_month") - 1, F.lit(horizon))
    levels = states.groupBy("customer_id").agg(
        *[
            F.sum(F.when((first_age <= a) & (last_age >= a), F.col("mrr"))).alias(f"m{a}")
            for a in ages
        ]
    )
    zero = F.lit(0).cast("decimal(18,2)")
    per_account = acct.join(levels, "customer_id", "left").select(
        "cohort_month", "plan_tier", *[F.coalesce(F.col(f"m{a}"), zero).alias(f"m{a}") for a in ages]
    )
    money = "decimal(28,2)"
    cohorts = per_account.groupBy("cohort_month", "plan_tier").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"m{a}").cast(money).alias(f"mrr_{a}") for a in ages],
        *[F.sum(F.least(F.col(f"m{a}"), F.col("m0"))).cast(money).alias(f"kept_{a}") for a in ages],
    )
    curve = F.array(
        *[
            F.struct(
                F.lit(a).alias("months_since_signup"),
                F.col(f"mrr_{a}").alias("mrr"),
                F.col(f"kept_{a}").alias("retained_mrr"),
            )
            for a in ages
        ]
    )

    def pct(c: str) -> F.Column:
        return F.try_divide(F.col(c).cast("double") * 100.0, F.col("starting_mrr").cast("double"))

    return (
        cohorts.select(
            "cohort_month", "plan_tier", "cohort_size", F.col("mrr_0").alias("starting_mrr"), F.inline(curve)
        )
        .select(
            "cohort_month",
            "months_since_signup",
            "plan_tier",
            "cohort_size",
            "starting_mrr",
            "mrr",
            "retained_mrr",
            F.when(F.col("starting_mrr") > 0, pct("mrr")).alias("nrr_pct"),
            F.when(F.col("starting_mrr") > 0, pct("retained_mrr")).alias("grr_pct"),
        )
    )


def mrr_by_first_channel(
    subscriptions: DataFrame,
    touchpoints: DataFrame,
    customers: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """Month-end MRR and accounts with positive MRR per (month, first-touch channel).

    Accounts count when they are present in customers and have a touch; their
    first touch is the earliest (ties: lowest touchpoint_id).  The channel is
    attached to the month-end states, which are few per account, before they
    are expanded over the months they cover.
    """
    first = first_touches(touchpoints).join(customers.select("customer_id"), "customer_id", "left_semi")
    states = month_end_states(subscriptions).join(first.select("customer_id", "first_channel"), "customer_id")
    covered = _covered_months(states, first_month, last_month, ["first_channel"])
    return covered.groupBy("month", "first_channel").agg(
        F.sum("mrr").cast("decimal(28,2)").alias("mrr"),
        F.count_if(F.col("mrr") > 0).alias("active_accounts"),
    )


def expansion_by_channel(
    subscriptions: DataFrame,
    touchpoints: DataFrame,
    customers: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
) -> DataFrame:
    """MRR gained and lost on accounts that stay, per month and first-touch channel.

    ``opening_mrr`` is the MRR at the end of the month before.  New accounts and
    MRR lost entirely are neither expansion nor contraction.  Every month is
    listed for every channel that known accounts were first touched by.

    Changes come straight from the month-end states; only the opening level
    needs states expanded over the months they last.
    """
    first = first_touches(touchpoints).join(customers.select("customer_id"), "customer_id", "left_semi").select("customer_id", "first_channel")
    states = month_end_states(subscriptions).join(first, "customer_id")
    zero = F.lit(0).cast("decimal(28,2)")
    prev, cur = F.coalesce("prev_mrr", F.lit(0)), F.col("mrr")
    grown, shrunk = (prev > 0) & (cur > prev), (cur > 0) & (cur < prev)
    counts = ["opening_mrr", "expansion_mrr", "contraction_mrr", "expanding_accounts", "contracting_accounts"]

    def parts(opening=zero, expansion=zero, contraction=zero, expanding=F.lit(0), contracting=F.lit(0)) -> list[F.Column]:
        return [c.alias(name) for c, name in zip((opening, expansion, contraction, expanding, contracting), counts)]

    months = F.explode(F.sequence(F.lit(first_month), F.lit(last_month), _one_month())).alias("month")
    listed = first.select("first_channel").distinct().select("first_channel", months).select("month", "first_channel", *parts())
    before = [F.add_months(F.lit(m), -1) for m in (first_month, last_month)]
    opening = _covered_months(states, *before, ["first_channel"]).select(F.add_months("month", 1).alias("month"), "first_channel", *parts(F.col("mrr")))
    moved = states.where(F.col("month").between(F.lit(first_month), F.lit(last_month)) & (grown | shrunk)).select(
        "month",
        "first_channel",
        *parts(zero, F.when(grown, cur - prev).otherwise(zero), F.when(shrunk, prev - cur).otherwise(zero), grown.cast("int"), shrunk.cast("int")),
    )
    sums = [F.sum(c).cast("decimal(28,2)" if c.endswith("mrr") else "long").alias(c) for c in counts]
    return listed.unionByName(opening).unionByName(moved).groupBy("month", "first_channel").agg(*sums)


def refund_rate_by_tier(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Refunds against collected payments per month and tier, with accounts refunded again and again.

    A refund belongs to the month of its own date.  ``repeat_refund_accounts``
    had a refund in the month and at least two by its end.  The running count
    is taken over an account's months, not over its events.
    """
    money = "decimal(28,2)"
    kind = F.col("event_type")
    months = (
        unique_payments(revenue, "customer_id", "event_date", "amount", "event_type")
        .where(kind.isin("payment", "refund"))
        .groupBy("customer_id", month_start("event_date").alias("month"))
        .agg(
            F.sum(F.when(kind == "payment", F.col("amount"))).cast(money).alias("collected"),
            F.sum(F.when(kind == "refund", -F.col("amount"))).cast(money).alias("refunded"),
            F.count_if(kind == "refund").alias("refunds"),
        )
    )
    so_far = F.sum("refunds").over(Window.partitionBy("customer_id").orderBy("month"))
    again = (F.col("refunds") > 0) & (F.col("refunds_so_far") >= 2)
    none = F.lit(0).cast(money)
    return (
        months.withColumn("refunds_so_far", so_far)
        .join(customers.select("customer_id", "plan_tier"), "customer_id")
        .groupBy("month", "plan_tier")
        .agg(
            F.coalesce(F.sum("collected").cast(money), none).alias("collected_revenue"),
            F.coalesce(F.sum("refunded").cast(money), none).alias("refunded_amount"),
            F.sum("refunds").cast("long").alias("refunds"),
            F.count_if(again).alias("repeat_refund_accounts"),
        )
        .select(
            "month",
            "plan_tier",
            "collected_revenue",
            "refunded_amount",
            "refunds",
            F.when(F.col("collected_revenue") > 0, ratio(F.col("refunded_amount"), F.col("collected_revenue"))).alias("refund_rate"),
            "repeat_refund_accounts",
        )
    )
