"""Deterministic billing rules: expected charges, the rebuilt MRR ledger, and reconciliation.

Only accounts whose ``plan_tier`` equals a price-list tier exactly are billed.
The join with the price list is a plain one; Spark broadcasts the list when it is small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import as_date, recorded_churn_date
from cohortwise.sources import unique_changes, unique_payments


def _priced_accounts(customers: DataFrame, prices: DataFrame, as_of, cap_at_as_of: bool) -> DataFrame:
    """Billed accounts with their list price and the end of their billing."""
    end = F.coalesce(recorded_churn_date(), as_date(as_of))
    if cap_at_as_of:
        end = F.least(end, as_date(as_of))
    return customers.join(prices, "plan_tier").select(
        "customer_id",
        "plan_tier",
        "signup_date",
        "is_churned",
        "churn_date",
        "monthly_price",
        end.alias("end_date"),
    )


def _charge_count(every_days: int) -> F.Column:
    """Charges on signup + every_days * k (k >= 0) strictly before the end date."""
    days = F.datediff(F.col("end_date"), F.col("signup_date"))
    return F.when(days > 0, F.ceil(days / F.lit(every_days))).otherwise(F.lit(0)).cast("long")


def billing_schedule(
    customers: DataFrame,
    prices: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    every_days: int = 30,
) -> DataFrame:
    """One list-price charge per account at signup and every ``every_days`` before churn or ``as_of``."""
    accounts = _priced_accounts(customers, prices, as_of, cap_at_as_of=True).withColumn(
        "charges", _charge_count(every_days)
    )
    k = F.col("charge_number")
    return (
        accounts.where(F.col("charges") > 0)
        .select(
            "customer_id",
            "signup_date",
            "monthly_price",
            F.explode(F.sequence(F.lit(1), F.col("charges").cast("int"))).alias("charge_number"),
        )
        .select(
            "customer_id",
            k.cast("int").alias("charge_number"),
            F.date_add(F.col("signup_date"), (k - 1) * every_days).alias("event_date"),
            F.col("monthly_price").alias("amount"),
        )
    )


def billing_reconciliation(
    customers: DataFrame,
    prices: DataFrame,
    revenue: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    every_days: int = 30,
) -> DataFrame:
    """Expected list-price charges against recorded revenue events before each account's end date.

    Payments are first reduced to one row per (account, day), so an account
    with a huge history meets its end date as a handful of rows per day.
    """
    accounts = _priced_accounts(customers, prices, as_of, cap_at_as_of=True).withColumn(
        "expected_charges", _charge_count(every_days)
    )
    daily = (
        unique_payments(revenue, "customer_id", "event_date", "event_type", "amount")
        .groupBy("customer_id", "event_date")
        .agg(
            F.count_if(F.col("event_type") == "payment").alias("payments"),
            F.sum("amount").alias("amount"),
        )
    )
    recorded = (
        daily.join(accounts.select("customer_id", "end_date"), "customer_id")
        .where(F.col("event_date") < F.col("end_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("payments").cast("long").alias("recorded_payments"),
            F.sum("amount").cast("decimal(28,2)").alias("recorded_amount"),
        )
    )
    zero = F.lit(0).cast("decimal(28,2)")
    expected_amount = (F.col("expected_charges") * F.col("monthly_price")).cast("decimal(28,2)")
    out = accounts.join(recorded, "customer_id", "left").select(
        "customer_id",
        "expected_charges",
        expected_amount.alias("expected_amount"),
        F.coalesce("recorded_payments", F.lit(0).cast("long")).alias("recorded_payments"),
        F.coalesce("recorded_amount", zero).alias("recorded_amount"),
    )
    return out.select(
        "*",
        (F.col("recorded_amount") - F.col("expected_amount")).cast("decimal(28,2)").alias("amount_gap"),
        (F.col("recorded_payments") - F.col("expected_charges")).alias("charge_gap"),
    )


def _fold_levels(up: float, down: float):
    """Running MRR levels over changes sorted by (customer_id, event_date, subscription_id).

    The k-th changes of all accounts in a batch are worked out at once.  An
    account that goes on in the next batch takes its level and step along; no
    account's history is held in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account, level, done = None, 0.0, 0
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["customer_id"].to_numpy()
            factors = np.where(pc.equal(batch["event_type"], "upgrade").to_numpy(zero_copy_only=False), up, down)
            levels = batch["monthly_price"].cast(pa.float64()).to_numpy(zero_copy_only=False).copy()
            firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
            place = np.arange(len(ids)) - np.repeat(firsts, np.diff(firsts, append=len(ids)))
            steps = place + 1
            if ids[0] == account:
                levels[0] = level
                steps[ids == account] += done
            by_place = np.argsort(place, kind="stable")
            for rows in np.split(by_place, np.cumsum(np.bincount(place))[:-1]):
                before = levels[rows] if place[rows[0]] == 0 else levels[rows - 1]
                levels[rows] = np.floor(before * factors[rows])
            account, level, done = ids[-1], levels[-1], steps[-1]
            columns = [batch["customer_id"], pa.array(steps, pa.int32()), batch["event_type"], batch["event_date"], pa.array(levels), batch["plan_tier"]]
            yield pa.RecordBatch.from_arrays(columns, names=["customer_id", "step", "event_type", "event_date", "level", "plan_tier"])

    return run


def subscription_ledger(
    customers: DataFrame,
    subscriptions: DataFrame,
    prices: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    up: float = 1.3,
    down: float = 0.7,
) -> DataFrame:
    """Rebuild each billed account's MRR ledger from list price, recorded plan changes and churn.

    Step 0 is 'new' at the list price.  Each recorded 'upgrade' / 'downgrade'
    dated from signup to before the end date is the next step, its MRR the
    previous level times ``up`` or ``down`` in double precision, truncated.  A
    recorded churn adds a final 'cancellation' at 0.

    Truncating at every step makes this an ordered fold.  Changes are
    partitioned by account and sorted within partitions, and the fold runs as
    a running level over that sorted stream, so memory stays constant however
    long an account's history is.  Step 0 and the cancellation come straight
    from the accounts and a per-account change count.
    """
    accounts = _priced_accounts(customers, prices, as_of, cap_at_as_of=False)
    changes = (
        unique_changes(subscriptions, "customer_id", "event_type", "event_date")
        .where(F.col("event_type").isin("upgrade", "downgrade"))
        .join(
            accounts.select("customer_id", "signup_date", "end_date", "monthly_price", "plan_tier"),
            "customer_id",
        )
        .where((F.col("event_date") >= F.col("signup_date")) & (F.col("event_date") < F.col("end_date")))
    )
    ordered = changes.repartition("customer_id").sortWithinPartitions(
        "customer_id", "event_date", "subscription_id"
    )
    folded = ordered.select(
        "customer_id", "monthly_price", "event_type", "event_date", "plan_tier"
    ).mapInArrow(
        _fold_levels(up, down),
        "customer_id long, step int, event_type string, event_date date, level double, plan_tier string",
    )
    counts = changes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("changes"))
    money = "decimal(18,2)"
    start = accounts.select(
        "customer_id",
        F.lit(0).alias("step"),
        F.lit("new").alias("event_type"),
        F.col("signup_date").alias("event_date"),
        F.col("monthly_price").cast(money).alias("mrr_amount"),
        "plan_tier",
    )
    cancel = (
        accounts.where(recorded_churn_date().isNotNull())
        .join(counts, "customer_id", "left")
        .select(
            "customer_id",
            (F.coalesce("changes", F.lit(0)) + 1).cast("int").alias("step"),
            F.lit("cancellation").alias("event_type"),
            F.col("churn_date").alias("event_date"),
            F.lit(0).cast(money).alias("mrr_amount"),
            "plan_tier",
        )
    )
    folded = folded.withColumn("mrr_amount", F.col("level").cast(money)).drop("level")
    return start.unionByName(folded).unionByName(cancel)


def dunning_candidates(
    customers: DataFrame,
    prices: DataFrame,
    revenue: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int = 60,
    grace_days: int = 3,
    every_days: int = 30,
) -> DataFrame:
    """Billed accounts with expected charges in the last ``lookback_days`` that no payment settled.

    Expected charges are those of ``billing_schedule`` dated on or after
    ``as_of - lookback_days`` whose grace days have passed by ``as_of``; later
    payments are not known yet.  A charge is settled by a 'payment' event of the
    account dated from the charge day to ``grace_days`` later.  One row per
    account with at least one unsettled charge: how many, their list-price
    total, and the account's latest payment date up to ``as_of``.

    The match is an equi-join on the account with a date-range condition, run
    as a left anti join; both sides are first cut to the look-back window, so
    each account meets only a handful of charges and payments.
    """
    start = F.date_sub(as_date(as_of), lookback_days)
    due = F.col("event_date").between(start, F.date_sub(as_date(as_of), grace_days))
    charges = billing_schedule(customers, prices, as_of, every_days).where(due)
    payments = unique_payments(revenue, "customer_id", "event_date", "event_type").where(
        (F.col("event_type") == "payment") & (F.col("event_date") <= as_date(as_of))
    )
    recent = payments.where(F.col("event_date") >= start).select(
        "customer_id", F.col("event_date").alias("paid_on")
    )
    c, p = charges.alias("c"), recent.alias("p")
    settled = (
        (F.col("c.customer_id") == F.col("p.customer_id"))
        & (F.col("p.paid_on") >= F.col("c.event_date"))
        & (F.col("p.paid_on") <= F.date_add(F.col("c.event_date"), grace_days))
    )
    missed = (
        c.join(p, settled, "left_anti")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("missed_charges"),
            F.sum("amount").cast("decimal(28,2)").alias("missed_amount"),
        )
    )
    last_paid = payments.groupBy("customer_id").agg(F.max("event_date").alias("last_payment_date"))
    return (
        missed.join(customers.select("customer_id", "plan_tier"), "customer_id")
        .join(last_paid, "customer_id", "left")
        .select("customer_id", "plan_tier", "missed_charges", "missed_amount", "last_payment_date")
    )
