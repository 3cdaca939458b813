"""Per-account reductions shared by the economics, attribution and churn operators.

Each reduction collapses a fact table to at most one row per account (or per
account and channel) with plain aggregates.  Spark combines them map-side, so
an account with millions of touches or payments still costs one partial row
per task and never lands whole in one task; later joins then work on the
small per-account rows instead of on raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.sources import unique_changes, unique_payments, unique_touches


def account_revenue(revenue: DataFrame) -> DataFrame:
    """Per paying account: total of non-null amounts (refunds reduce it), event count, last event date.

    Every account with at least one revenue event gets a row; ``total_revenue``
    is null when all its amounts are null.
    """
    return (
        unique_payments(revenue, "customer_id", "amount", "event_date")
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast("decimal(28,2)").alias("total_revenue"),
            F.count(F.lit(1)).alias("payment_count"),
            F.max("event_date").alias("last_event_date"),
        )
    )


def account_channel_touches(touchpoints: DataFrame) -> DataFrame:
    """Per (customer_id, channel): distinct touches and their spend.

    Touches without an account form one ``customer_id = null`` row per channel,
    so channel-wide spend stays complete.  One row per account and channel
    replaces a distinct count of accounts with a row count.
    """
    return (
        unique_touches(touchpoints, "customer_id", "channel", "cost")
        .groupBy("customer_id", "channel")
        .agg(
            F.count(F.lit(1)).alias("touches"),
            F.sum("cost").cast("decimal(28,2)").alias("spend"),
        )
    )


def touch_cells(touchpoints: DataFrame, counted: bool = True) -> DataFrame:
    """Touches of known-id accounts reduced to one row per (customer_id, channel, touchpoint_date).

    Each cell holds the lowest and highest touchpoint_id (enough to break ties
    for first and last touch) and, when ``counted``, the number of distinct
    touches ``n`` and their ``spend``.  All are fixed-width hash aggregates
    with a map-side partial step; the cell count per account is bounded by
    channels x days, not by the journey length.  Without counts no
    de-duplication is needed, since copies do not change a minimum or maximum.
    """
    aggs = [F.min("touchpoint_id").alias("lo_id"), F.max("touchpoint_id").alias("hi_id")]
    source = touchpoints
    if counted:
        source = unique_touches(touchpoints, "customer_id", "channel", "touchpoint_date", "cost")
        aggs += [F.count(F.lit(1)).alias("n"), F.sum("cost").alias("spend")]
    return (
        source.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "channel", "touchpoint_date")
        .agg(*aggs)
    )


def journey_ends(cells: DataFrame) -> DataFrame:
    """Per account: first touch (earliest date, lowest id) and last touch (latest date, highest id).

    Both are ``struct(touchpoint_date, touchpoint_id, channel)``.  The struct
    ``min``/``max`` runs over the account's cells, never over raw touches.
    """
    first = F.min(F.struct("touchpoint_date", F.col("lo_id").alias("touchpoint_id"), "channel"))
    last = F.max(F.struct("touchpoint_date", F.col("hi_id").alias("touchpoint_id"), "channel"))
    aggs = [first.alias("first_touch"), last.alias("last_touch"), F.max("touchpoint_date").alias("last_touch_date")]
    if "n" in cells.columns:
        aggs = [
            F.sum("n").cast("long").alias("touch_count"),
            F.sum("spend").cast("decimal(28,2)").alias("touch_cost"),
            *aggs,
        ]
    return cells.groupBy("customer_id").agg(*aggs)


def account_journeys(touchpoints: DataFrame) -> DataFrame:
    """Per account: touch count, touch cost, and its first and last touch.

    First is the earliest date (ties: lowest id), last the latest date (ties:
    highest id), both as ``struct(touchpoint_date, touchpoint_id, channel)``.
    """
    return journey_ends(touch_cells(touchpoints))


def account_current_mrr(subscriptions: DataFrame) -> DataFrame:
    """Per account: the latest subscription row with a known MRR (ties: highest subscription_id).

    ``max`` of a struct is insensitive to copied rows, so no de-duplication
    pass is needed.
    """
    latest = F.max(
        F.struct("event_date", "subscription_id", "mrr_amount", "event_type")
    )
    return (
        subscriptions.where(F.col("mrr_amount").isNotNull())
        .groupBy("customer_id")
        .agg(latest.alias("latest"))
        .select(
            "customer_id",
            F.col("latest.mrr_amount").alias("current_mrr"),
            F.col("latest.event_date").alias("mrr_event_date"),
            F.col("latest.event_type").alias("mrr_event_type"),
        )
    )


def account_subscription_summary(subscriptions: DataFrame) -> DataFrame:
    """Per account: plan changes (exact 'upgrade' / 'downgrade') and mean of known MRR levels."""
    return (
        unique_changes(subscriptions, "customer_id", "event_type", "mrr_amount")
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("event_type").isin("upgrade", "downgrade")).alias("plan_change_count"),
            (F.sum("mrr_amount").cast("double") / F.count("mrr_amount")).alias("avg_mrr"),
        )
    )


def account_months(revenue: DataFrame) -> DataFrame:
    """Per (customer_id, month of event_date): revenue, events, payments and refunds.

    ``revenue`` sums non-null amounts (null when all are null).  Payments and
    refunds count events whose type is exactly 'payment' or 'refund'.
    """
    return (
        unique_payments(revenue, "customer_id", "event_date", "amount", "event_type")
        .groupBy("customer_id", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "payment").alias("payments"),
            F.count_if(F.col("event_type") == "refund").alias("refunds"),
        )
    )
