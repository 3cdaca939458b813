"""The books: revenue as earned, as known at each closing, against agreed MRR, and month by month per account.

Where a result needs the latest state before a day or month, states and events are put into one window per
account instead of being joined on a range.  Both are first reduced to one row per account and day (or
month), so the window is bounded by the calendar even for an account with millions of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import calendar_months, month_start, months_active, ratio, utc_date
from cohortwise.operators import accounts
from cohortwise.operators.revenue import LAST_MONTH
from cohortwise.sources import unique_payments

ONE_MONTH = "INTERVAL 1 MONTH"


def recognized_revenue(revenue: DataFrame, customers: DataFrame, days: int = 30) -> DataFrame:
    """Billed, earned and deferred revenue per month and tier of known accounts.

    A payment is earned in equal parts over the ``days`` days from its date on, any other event at once.
    Earned amounts are kept as whole multiples of one part, so that nothing is rounded before it is summed.
    """
    per_day = (
        unique_payments(revenue, "customer_id", "event_date", "amount", "event_type")
        .where(F.col("amount").isNotNull())
        .groupBy("customer_id", "event_date", (F.col("event_type") == "payment").alias("spread"))
        .agg(F.sum("amount").alias("amount"))
        .join(customers.select("customer_id", "plan_tier"), "customer_id")
        .groupBy("plan_tier", "event_date", "spread")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
    )
    # One row per tier and day is left, and a payment touches three months at most.
    last_day = F.when(F.col("spread"), F.date_add("event_date", days - 1)).otherwise(F.col("event_date"))
    months = F.sequence(month_start("event_date"), month_start(last_day), F.expr(ONE_MONTH))
    cells = per_day.withColumn("last_day", last_day).withColumn("month", F.explode(months))
    overlap = F.datediff(F.least("last_day", F.last_day("month")), F.greatest("event_date", "month")) + 1
    parts = F.when(F.col("spread"), overlap).otherwise(F.lit(days))
    billed = F.when(F.col("month") == month_start("event_date"), F.col("amount"))
    monthly = cells.groupBy("month", "plan_tier").agg(
        F.coalesce(F.sum(billed), F.lit(0)).cast("decimal(28,2)").alias("billed"),
        F.sum(F.col("amount") * parts).cast("decimal(32,2)").alias("earned_parts"),
    )
    so_far = Window.partitionBy("plan_tier").orderBy("month")
    owed_parts = F.sum(F.col("billed") * days - F.col("earned_parts")).over(so_far).cast("decimal(32,2)")

    def in_money(parts: Column) -> Column:
        return F.round(parts / F.lit(days).cast("decimal(4,0)"), 2).cast("decimal(28,2)")

    return monthly.select(
        "month",
        "plan_tier",
        F.col("billed").alias("billed_amount"),
        in_money(F.col("earned_parts")).alias("earned_amount"),
        in_money(owed_parts).alias("deferred_amount"),
    )


def revenue_restatements(revenue: DataFrame) -> DataFrame:
    """Each month's revenue as known at the end of every month in which more of it arrived (UTC)."""
    arrived = (
        unique_payments(revenue, "event_date", "ingested_at", "amount")
        .groupBy(month_start("event_date").alias("revenue_month"), month_start(utc_date("ingested_at")).alias("known_month"))
        .agg(
            F.count(F.lit(1)).alias("arrived_events"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("arrived_amount"),
        )
    )
    month = Window.partitionBy("revenue_month")
    known = F.sum("arrived_amount").over(month.orderBy("known_month")).cast("decimal(28,2)")
    return arrived.withColumns({"known_revenue": known, "full_revenue": F.sum("arrived_amount").over(month)}).select(
        "revenue_month",
        "known_month",
        "arrived_events",
        "arrived_amount",
        "known_revenue",
        ratio(F.col("known_revenue"), F.col("full_revenue")).alias("known_share"),
    )


def mrr_billing_gap(subscriptions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Each account's charges against the MRR agreed on their day.

    The payments of one day make one charge.  Charges before the first known MRR are left out.
    """
    charges = (
        unique_payments(revenue, "customer_id", "event_date", "amount", "event_type")
        .where((F.col("event_type") == "payment") & F.col("amount").isNotNull())
        .groupBy("customer_id", "event_date")
        .agg(F.sum("amount").alias("charge"))
    )
    levels = (
        subscriptions.where(F.col("mrr_amount").isNotNull())
        .groupBy("customer_id", "event_date")
        .agg(F.max(F.struct("event_date", "subscription_id", "mrr_amount")).alias("level"))
    )
    # Ordered by date alone, the window takes in a level that is dated on the day of the charge.
    until = Window.partitionBy("customer_id").orderBy("event_date")
    agreed = F.max("level").over(until)["mrr_amount"]
    gaps = (
        charges.unionByName(levels, allowMissingColumns=True)
        .withColumn("agreed", agreed)
        .where(F.col("charge").isNotNull() & F.col("agreed").isNotNull())
        .withColumn("gap", F.col("agreed") - F.col("charge"))
    )
    zero = F.lit(0)
    sums = {
        "billed_amount": F.sum("charge"),
        "agreed_amount": F.sum("agreed"),
        "underbilled_amount": F.sum(F.greatest("gap", zero)),
        "overbilled_amount": F.sum(F.greatest(-F.col("gap"), zero)),
        "latest_gap": F.max_by("gap", "event_date"),
    }
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("charges"), *[value.cast("decimal(28,2)").alias(name) for name, value in sums.items()]
    )


def account_month_table(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    last_month: dt.date = LAST_MONTH,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """MRR, revenue, payments and retention of every account in every month since its signup.

    Months before signup or after ``last_month`` are listed where the account has revenue events in them.
    """
    signup = month_start("signup_date")
    # An account that signs up later still gets one row here, which carries its dates and isn't listed.
    months = F.sequence(signup, F.greatest(signup, F.lit(last_month)), F.expr(ONE_MONTH))
    calendar = customers.select("customer_id", signup.alias("signup_month"), months_active(as_of).alias("months_active"), F.explode(months).alias("month"))
    calendar = calendar.withColumn("listed", F.col("month") <= F.lit(last_month))
    paid = accounts.account_months(revenue).select("customer_id", "month", "revenue", "payments", F.lit(True).alias("listed"))
    levels = (
        subscriptions.where(F.col("mrr_amount").isNotNull())
        .groupBy("customer_id", month_start("event_date").alias("month"))
        .agg(F.max(F.struct("event_date", "subscription_id", "mrr_amount")).alias("level"))
    )
    rows = calendar.unionByName(paid, allowMissingColumns=True).unionByName(levels, allowMissingColumns=True)
    # Spread by account once; grouping by month and both windows then need no further shuffle.
    rows = rows.repartition("customer_id").groupBy("customer_id", "month").agg(*[F.max(c).alias(c) for c in rows.columns if c not in ("customer_id", "month")])
    account = Window.partitionBy("customer_id")
    rows = rows.withColumns(
        {
            "level": F.max("level").over(account.orderBy("month")),
            "signup_month": F.max("signup_month").over(account),
            "months_active": F.max("months_active").over(account),
        }
    ).where(F.col("listed") & F.col("signup_month").isNotNull())
    age = calendar_months("signup_month", "month")
    return rows.select(
        "customer_id",
        "month",
        age.alias("months_since_signup"),
        F.coalesce("level.mrr_amount", F.lit(0)).cast("decimal(18,2)").alias("mrr"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        ((age >= 0) & (age <= F.col("months_active"))).alias("retained"),
    )
