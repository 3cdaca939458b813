"""Acquisition cost (CAC), lifetime value (LTV) and unit economics per channel.

Rules:

* CAC divides spend by the distinct accounts a channel touched; an account
  counts in every channel that touched it, so counts do not add up across
  channels.  Spend is booked to the account's signup month, not the touch month.
* LTV is realised revenue: the sum of an account's payment amounts, refunds
  included, with no forecast or discounting.
* Channel LTV is touch-weighted: a paying account with k touches in a channel
  weighs k in the channel's mean.

Plan shape: touches are reduced to one row per (account, channel) with spend
and touch count (``accounts.account_channel_touches``) and payments to one row
per account (``accounts.account_revenue``).  Every result here is a join of
those per-account rows with ``customers`` followed by one small aggregation, so
raw touches are shuffled once, by key, and never joined whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import calendar_months, month_start, months_active, ratio
from cohortwise.operators.accounts import account_channel_touches, account_journeys, account_months, account_revenue
from cohortwise.sources import unique_touches


def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(28,2)")


def _cac(spend: str = "total_spend", accounts: str = "customers_acquired") -> F.Column:
    return ratio(F.col(spend), F.col(accounts))


def _cac_or_zero() -> F.Column:
    """CAC, or 0 for a group that reached no account (only possible without a customers join)."""
    return F.when(F.col("customers_acquired") > 0, _cac()).otherwise(F.lit(0.0))


def cac_by_month(touchpoints: DataFrame, customers: DataFrame) -> DataFrame:
    """CAC per channel and signup month of the touched accounts."""
    acct = customers.select("customer_id", month_start("signup_date").alias("acquisition_month"))
    return (
        account_channel_touches(touchpoints)
        .join(acct, "customer_id")
        .groupBy("channel", "acquisition_month")
        .agg(_money_sum("spend").alias("total_spend"), F.count(F.lit(1)).alias("customers_acquired"))
        .select("channel", "acquisition_month", "total_spend", "customers_acquired", _cac().alias("cac"))
        .orderBy("channel", "acquisition_month")
    )


def approx_cac_by_month(
    touchpoints: DataFrame, customers: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """CAC per channel and signup month with a HyperLogLog count of accounts.

    Touches are joined to their account's signup month and grouped once; the
    distinct count is a mergeable sketch, so no per-account stage is needed.
    Spend stays exact.
    """
    acct = customers.select("customer_id", month_start("signup_date").alias("acquisition_month"))
    return (
        unique_touches(touchpoints, "customer_id", "channel", "cost")
        .join(acct, "customer_id")
        .groupBy("channel", "acquisition_month")
        .agg(
            _money_sum("cost").alias("total_spend"),
            F.approx_count_distinct("customer_id", rsd).alias("customers_acquired"),
        )
        .select("channel", "acquisition_month", "total_spend", "customers_acquired", _cac().alias("cac"))
    )


def customer_ltv(
    customers: DataFrame, revenue: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Realised revenue, payment count and months active of every account."""
    rev = account_revenue(revenue).select("customer_id", "total_revenue", "payment_count")
    return customers.join(rev, "customer_id", "left").select(
        "customer_id",
        "plan_tier",
        "signup_date",
        month_start("signup_date").alias("cohort_month"),
        "total_revenue",
        F.coalesce(F.col("payment_count"), F.lit(0).cast("long")).alias("payment_count"),
        months_active(as_of).alias("months_active"),
    )


def ltv_by_tier(
    customers: DataFrame, revenue: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Tier averages of lifetime value, lifetime months and monthly value.

    ``customer_count`` counts every account while ``avg_ltv`` skips accounts
    without revenue; ``avg_lifetime_months`` is an integer mean truncated
    toward zero; ``avg_monthly_value`` averages per-account revenue per month,
    taking 0 for accounts with no positive months.
    """
    ltv = customer_ltv(customers, revenue, as_of)
    monthly = F.when(F.col("months_active") <= 0, F.lit(0.0)).otherwise(
        F.col("total_revenue").cast("double") / F.col("months_active")
    )
    return (
        ltv.groupBy("plan_tier")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            ratio(F.sum("total_revenue"), F.count("total_revenue")).alias("avg_ltv"),
            F.sum("months_active").cast("long").alias("months_sum"),
            F.avg(monthly).alias("avg_monthly_value"),
        )
        .select(
            "plan_tier",
            "customer_count",
            "avg_ltv",
            # Integral division of the exact sum truncates toward zero.
            F.expr("months_sum div customer_count").alias("avg_lifetime_months"),
            "avg_monthly_value",
        )
        .orderBy(F.desc("avg_ltv"))
    )


def channel_cac(touchpoints: DataFrame, customers: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """All-time CAC per channel (and ``by`` columns of the touched account).

    With ``by=()`` customers is not read: every touch counts, unknown accounts
    included, and a channel without any account gets CAC 0.  With ``by`` the
    touches join customers, so unknown and null accounts drop out.
    """
    rows = account_channel_touches(touchpoints)
    keys = ["channel", *by]
    if by:
        rows = rows.join(customers.select("customer_id", *by), "customer_id")
    out = rows.groupBy(*keys).agg(
        _money_sum("spend").alias("total_spend"),
        F.count("customer_id").alias("customers_acquired"),
    )
    return out.select(*keys, "total_spend", "customers_acquired", _cac_or_zero().alias("cac"))


def _touch_weighted_ltv() -> F.Column:
    """Mean account revenue over touches of paying accounts: an account with k touches weighs k."""
    return ratio(
        F.sum(F.col("total_revenue") * F.col("touches")),
        F.sum(F.when(F.col("total_revenue").isNotNull(), F.col("touches"))),
    )


def channel_ltv(
    touchpoints: DataFrame, customers: DataFrame, revenue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Touch-weighted mean lifetime revenue of paying, known accounts per channel (and ``by``)."""
    paying = account_revenue(revenue).select("customer_id", "total_revenue").join(
        customers.select("customer_id", *by), "customer_id"
    )
    return (
        account_channel_touches(touchpoints)
        .join(paying, "customer_id")
        .groupBy("channel", *by)
        .agg(_touch_weighted_ltv().alias("avg_ltv"))
    )


def health_status(ratio_col: F.Column, healthy: float = 3.0, warning: float = 1.0) -> F.Column:
    """'Healthy' at ratio >= healthy, 'Warning' at >= warning, else 'Unhealthy' (null included)."""
    return (
        F.when(ratio_col >= healthy, "Healthy")
        .when(ratio_col >= warning, "Warning")
        .otherwise("Unhealthy")
    )


def unit_economics(
    touchpoints: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    by: Sequence[str] = ("plan_tier",),
    healthy: float = 3.0,
    warning: float = 1.0,
) -> DataFrame:
    """Spend, accounts, CAC, touch-weighted LTV, LTV:CAC ratio and health per channel (and ``by``).

    With ``by`` the spend side covers touches of known accounts only; with
    ``by=()`` it covers every touch, unknown and null accounts included, while
    the LTV side always needs a known paying account.  A ratio is 0 when CAC is
    0 or missing.  Everything comes from one aggregation over the
    (account, channel) rows joined to the account's tier and revenue.
    """
    by = list(by)
    keys = ["channel", *by]
    acct = customers.select("customer_id", *by, F.lit(True).alias("known"))
    rev = account_revenue(revenue).select("customer_id", "total_revenue")
    rows = account_channel_touches(touchpoints).join(acct, "customer_id", "inner" if by else "left")
    rows = rows.join(rev, "customer_id", "left").withColumn(
        "total_revenue", F.when(F.col("known"), F.col("total_revenue"))
    )
    agg = rows.groupBy(*keys).agg(
        _money_sum("spend").alias("total_spend"),
        F.count("customer_id").alias("customers_acquired"),
        _touch_weighted_ltv().alias("avg_ltv"),
    )
    with_cac = agg.select(
        *keys, "total_spend", "customers_acquired", _cac_or_zero().alias("cac"), "avg_ltv"
    )
    ltv_cac = F.when(F.col("cac") > 0, F.col("avg_ltv") / F.col("cac")).otherwise(F.lit(0.0))
    return with_cac.select(
        *keys,
        "total_spend",
        "customers_acquired",
        "cac",
        "avg_ltv",
        ltv_cac.alias("ltv_cac_ratio"),
        health_status(ltv_cac, healthy, warning).alias("health_status"),
    )


def channel_profitability(
    touchpoints: DataFrame, customers: DataFrame, revenue: DataFrame
) -> DataFrame:
    """CAC beside touch-weighted LTV per channel, best ratio first."""
    return (
        unit_economics(touchpoints, customers, revenue, by=())
        .select("channel", "cac", "avg_ltv", "ltv_cac_ratio")
        .orderBy(F.desc_nulls_last("ltv_cac_ratio"))
    )


def payback_by_channel(
    touchpoints: DataFrame,
    customers: DataFrame,
    revenue: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Months of average monthly revenue needed to repay each channel's CAC (known accounts only)."""
    acct = customers.select("customer_id", months_active(as_of).alias("months_active"))
    rev = account_revenue(revenue).select("customer_id", "total_revenue")
    monthly = F.when(
        (F.col("months_active") > 0) & F.col("total_revenue").isNotNull(),
        F.col("total_revenue").cast("double") / F.col("months_active"),
    )
    agg = (
        account_channel_touches(touchpoints)
        .join(acct, "customer_id")
        .join(rev, "customer_id", "left")
        .groupBy("channel")
        .agg(
            _money_sum("spend").alias("total_spend"),
            F.count(F.lit(1)).alias("accounts"),
            F.avg(monthly).alias("avg_monthly_value"),
        )
    )
    cac = ratio(F.col("total_spend"), F.col("accounts"))
    payback = F.when(F.col("avg_monthly_value") > 0, cac / F.col("avg_monthly_value"))
    return agg.select(
        "channel",
        "total_spend",
        "accounts",
        cac.alias("cac"),
        "avg_monthly_value",
        payback.alias("payback_months"),
    )


def cohort_payback_months(touchpoints: DataFrame, customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Months until the revenue of each signup month and first-touch channel covers what its accounts cost.

    ``payback_months`` counts calendar months after the signup month; revenue
    booked earlier counts from month 0.  It is the first month that covers the
    spend, even if later refunds undo that, and null when none does or no cost
    is known.

    Payments become one row per account and month, and those one row per
    group and age, before the running total is taken.
    """
    accounts = (
        account_journeys(touchpoints)
        .join(customers.select("customer_id", month_start("signup_date").alias("cohort_month")), "customer_id")
        .select("customer_id", "cohort_month", F.col("first_touch.channel").alias("first_channel"), "touch_cost")
    )
    age = F.greatest(calendar_months("cohort_month", "month"), F.lit(0))
    group = ["cohort_month", "first_channel"]
    joined = accounts.select(*group, F.lit(0).alias("age"), F.lit(1).alias("accounts"), "touch_cost", F.lit(None).cast("decimal(28,2)").alias("revenue"))
    paid = (
        account_months(revenue)
        .join(accounts.drop("touch_cost"), "customer_id")
        .select(*group, age.alias("age"), F.lit(0).alias("accounts"), F.lit(None).cast("decimal(28,2)").alias("touch_cost"), "revenue")
    )
    by_age = joined.unionByName(paid).groupBy(*group, "age").agg(F.sum("accounts").alias("accounts"), _money_sum("touch_cost").alias("spend"), _money_sum("revenue").alias("revenue"))
    whole = Window.partitionBy(*group)
    so_far = whole.orderBy(F.asc_nulls_last("age")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.sum("revenue").over(so_far), F.lit(0)) >= F.sum("spend").over(whole)
    return (
        by_age.withColumn("covered", covered)
        .groupBy(*group)
        .agg(
            F.sum("accounts").cast("long").alias("accounts"),
            _money_sum("spend").alias("total_spend"),
            F.coalesce(_money_sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("total_revenue"),
            F.min(F.when(F.col("covered"), F.col("age"))).alias("payback_months"),
        )
    )


def ltv_quantiles_by_tier(
    customers: DataFrame,
    revenue: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime revenue among paying accounts per tier.

    ``percentile_approx`` keeps a mergeable quantile summary per tier, so a
    tier with billions of accounts is never sorted in one task; each returned
    value is an actual account total whose rank is within ``1 / accuracy`` of
    the requested one.
    """
    paying = (
        account_revenue(revenue)
        .where(F.col("total_revenue").isNotNull())
        .select("customer_id", "total_revenue")
        .join(customers.select("customer_id", "plan_tier"), "customer_id")
    )
    q = F.percentile_approx(F.col("total_revenue").cast("double"), list(quantiles), accuracy)
    names = [f"p{round(x * 100)}_revenue" for x in quantiles]
    return (
        paying.groupBy("plan_tier")
        .agg(F.count(F.lit(1)).alias("accounts"), q.alias("q"))
        .select("plan_tier", "accounts", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )
