"""Marketing journeys: conversion flags, time to convert, daily spend and touch concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions import month_start, ratio
from cohortwise.operators.accounts import journey_ends, touch_cells
from cohortwise.operators.retention import first_touches
from cohortwise.sources import unique_touches


def flag_conversion_touch(touchpoints: DataFrame) -> DataFrame:
    """Recompute ``is_conversion``: 1 on each account's latest touch (ties: highest id), else 0.

    The latest touch per account comes from map-side combined aggregates over
    (account, channel, day) cells.  Touches meet it by their own id, so the
    shuffle is even however many touches one account has.
    """
    touches = unique_touches(touchpoints, "customer_id", "touchpoint_date")
    latest = journey_ends(touch_cells(touchpoints, counted=False)).select(
        F.col("last_touch.touchpoint_id").alias("touchpoint_id"), F.col("customer_id").alias("converted_id")
    )
    return touches.join(latest, "touchpoint_id", "left").select(
        "touchpoint_id",
        "customer_id",
        "touchpoint_date",
        F.coalesce((F.col("customer_id") == F.col("converted_id")).cast("int"), F.lit(0)).alias("is_conversion"),
    )


def conversion_lag_by_first_channel(touchpoints: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from the first touch to signup, summarised by first-touch channel (known accounts)."""
    lag = F.datediff(F.col("signup_date"), F.col("first_touch_date"))
    return (
        first_touches(touchpoints)
        .join(customers.select("customer_id", "signup_date"), "customer_id")
        .groupBy("first_channel")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg(lag).alias("avg_lag_days"),
            F.min(lag).alias("min_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def daily_channel_spend(touchpoints: DataFrame) -> DataFrame:
    """Spend, distinct touches and distinct accounts per (touchpoint_date, channel), every touch counted.

    The distinct account count is written as a two-level aggregation (first per
    account and day, then per day), which is what a distinct count becomes
    anyway, with the touch count and spend carried along.
    """
    per_account = (
        unique_touches(touchpoints, "touchpoint_date", "channel", "customer_id", "cost")
        .groupBy("touchpoint_date", "channel", "customer_id")
        .agg(F.count(F.lit(1)).alias("touches"), F.sum("cost").alias("spend"))
    )
    return per_account.groupBy("touchpoint_date", "channel").agg(
        F.sum("touches").cast("long").alias("touches"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.count("customer_id").alias("accounts"),
    )


def approx_channel_reach(touchpoints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Touches (exact) and approximate distinct accounts reached per channel and touch month."""
    return (
        unique_touches(touchpoints, "channel", "touchpoint_date", "customer_id")
        .groupBy("channel", month_start("touchpoint_date").alias("touch_month"))
        .agg(
            F.count(F.lit(1)).alias("touches"),
            F.approx_count_distinct("customer_id", rsd).alias("reach"),
        )
    )


def top_touch_accounts(touchpoints: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts with the most distinct touches and their share of all account touches.

    Ranking is a top-k sort (each task keeps its best ``top`` rows); the grand
    total is a scalar subquery, so no unpartitioned window runs over accounts.
    """
    per_account = (
        unique_touches(touchpoints, "customer_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("touches"))
    )
    total = per_account.agg(F.sum("touches")).scalar()
    ranked = per_account.orderBy(F.desc("touches"), F.asc("customer_id")).limit(top)
    # The window ranks only the ``top`` rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("touches"), F.asc("customer_id")))
    return ranked.select(
        rank.cast("int").alias("touch_rank"),
        "customer_id",
        "touches",
        (F.col("touches") / total).alias("share"),
    )


def channel_transitions(touchpoints: DataFrame, customers: DataFrame) -> DataFrame:
    """Moves between channels on the way to signup, from '(start)' to '(signup)', of known accounts.

    Moves within a day are found per account and day, and moves between days from each day's first and last
    touch.  An account with very many touches is thus split by day, and its days are few.
    """
    signups = customers.select("customer_id", "signup_date")
    touches = (
        unique_touches(touchpoints, "customer_id", "channel", "touchpoint_date")
        .join(signups, "customer_id")
        .where(F.col("touchpoint_date") <= F.col("signup_date"))
    )
    in_day = Window.partitionBy("customer_id", "touchpoint_date").orderBy("touchpoint_id")
    touch = F.struct("touchpoint_id", "channel")
    touches = touches.withColumns({"touch": touch, "next": F.lead(touch).over(in_day)})
    # Counted per pair of channels, so that what is left of a day doesn't grow with its touches.
    ends = touches.groupBy("customer_id", "signup_date", "touchpoint_date").agg(F.min("touch").alias("first"), F.max("touch").alias("last"))
    within = (
        touches.where(F.col("next").isNotNull())
        .groupBy("customer_id", F.col("channel").alias("from_channel"), F.col("next.channel").alias("to_channel"))
        .agg(F.count(F.lit(1)).alias("moves"), F.lit(0).cast("long").alias("days"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("touchpoint_date")
    before = F.lag(F.struct("last", "touchpoint_date")).over(by_day)
    ends = ends.withColumns({"before": before, "closes": F.lead("touchpoint_date").over(by_day).isNull()})
    arrival = F.struct(
        F.when(F.col("before").isNull(), F.lit("(start)")).otherwise(F.col("before.last.channel")).alias("from_channel"),
        F.col("first.channel").alias("to_channel"),
        F.datediff("touchpoint_date", "before.touchpoint_date").alias("days"),
    )
    signup = F.struct(
        F.col("last.channel").alias("from_channel"),
        F.lit("(signup)").alias("to_channel"),
        F.datediff("signup_date", "touchpoint_date").alias("days"),
    )
    between = ends.select("customer_id", F.inline(F.when(F.col("closes"), F.array(arrival, signup)).otherwise(F.array(arrival))))
    between = between.select("customer_id", "from_channel", "to_channel", F.lit(1).cast("long").alias("moves"), F.col("days").cast("long").alias("days"))
    per_account = within.unionByName(between).groupBy("from_channel", "to_channel", "customer_id").agg(F.sum("moves").alias("moves"), F.sum("days").alias("days"))
    pairs = per_account.groupBy("from_channel", "to_channel").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("accounts"), F.sum("days").alias("days"))
    return pairs.select(
        "from_channel",
        "to_channel",
        "moves",
        "accounts",
        (F.col("moves") / F.sum("moves").over(Window.partitionBy("from_channel"))).alias("move_share"),
        ratio(F.col("days"), F.col("moves")).alias("avg_days"),
    )
