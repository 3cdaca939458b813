"""What being reached by a marketing channel goes with in revenue, all other channels being equal."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import as_date
from cohortwise.operators.accounts import touch_cells
from cohortwise.operators.labels import CHANNELS, known_label
from cohortwise.sources import unique_payments

#: Days of an account's revenue that count, its signup day included.
EARLY_DAYS = 180


def account_reach(customers: DataFrame, touchpoints: DataFrame, revenue: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Accounts by the set of channels that reached them up to signup: count, early revenue, its squares, spend.

    ``reached`` has one bit per channel, so there are at most 256 rows whatever the number of accounts.
    Accounts too young to have had all their early days by ``as_of`` are left out.
    """
    last_day = F.date_add("signup_date", EARLY_DAYS - 1)
    accounts = customers.where(last_day <= as_date(as_of)).select("customer_id", "signup_date").distinct()
    daily = unique_payments(revenue.where(F.col("event_date") <= as_date(as_of)), "customer_id", "event_date", "amount")
    daily = daily.groupBy("customer_id", "event_date").agg(F.sum("amount").alias("amount"))
    early = accounts.join(daily, "customer_id").where(F.col("event_date").between(F.col("signup_date"), last_day))
    early = early.groupBy("customer_id").agg((100 * F.sum("amount")).cast("decimal(38,0)").alias("cents"))

    touches = touch_cells(touchpoints).withColumn("channel", known_label(F.col("channel"), CHANNELS))
    touches = accounts.join(touches, "customer_id").where(F.col("touchpoint_date") <= F.col("signup_date"))
    in_channel = [F.col("channel") == name for name in CHANNELS]
    reach = touches.groupBy("customer_id").agg(
        F.bit_or(sum(F.when(here, 1 << i).otherwise(0) for i, here in enumerate(in_channel))).alias("reached"),
        *[F.sum(F.when(here, F.col("spend"))).alias(f"spend_{i}") for i, here in enumerate(in_channel)],
    )
    rows = accounts.join(early, "customer_id", "left").join(reach, "customer_id", "left").fillna(0, ["reached", "cents"])
    return rows.groupBy("reached").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("cents").alias("cents"),
        F.sum(F.col("cents") * F.col("cents")).alias("squares"),
        *[F.sum(f"spend_{i}").alias(f"spend_{i}") for i in range(len(CHANNELS))],
    )


def least_squares(cells: list[Row]) -> list[tuple[float, float]] | None:
    """Effect and standard error of each channel, in currency units; None if the accounts don't determine them.

    Accounts reached by the same channels have the same fitted value, so their count, sum and sum of
    squares say all that the fit needs.  The spread within them is exact, as it may be far below the squares.
    """
    parameters = len(CHANNELS) + 1
    design = np.array([[1] + [cell.reached >> i & 1 for i in range(len(CHANNELS))] for cell in cells]).reshape(-1, parameters)
    counts = np.array([cell.accounts for cell in cells], float)
    if counts.sum() <= parameters or np.linalg.matrix_rank(design) < parameters:
        return None
    means = np.array([float(cell.cents) / cell.accounts for cell in cells])
    within = float(sum(Fraction(cell.squares) - Fraction(cell.cents) ** 2 / cell.accounts for cell in cells))
    q, r = np.linalg.qr(design * np.sqrt(counts)[:, None])
    inverse = np.linalg.inv(r)
    effects = inverse @ (q.T @ (means * np.sqrt(counts)))
    variance = (within + counts @ (means - design @ effects) ** 2) / (counts.sum() - parameters)
    errors = np.sqrt(variance * (inverse**2).sum(1))
    return [(float(w) / 100, float(e) / 100) for w, e in zip(effects[1:], errors[1:])]


def channel_revenue_effect(customers: DataFrame, touchpoints: DataFrame, revenue: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Early revenue that goes with each channel by ordinary least squares, with its standard error.

    Revenue of an account's first 180 days is explained by which channels had reached it by its signup,
    so an account that several reached isn't credited to all of them in full.  It is what goes with a
    channel, not proof of what the channel causes.  The fit runs when this is called, on at most 256 rows.
    """
    cells = account_reach(customers, touchpoints, revenue, as_of).collect()
    fit = least_squares(cells) or [(None, None)] * len(CHANNELS)
    rows = [
        (
            name,
            sum(cell.accounts for cell in cells if cell.reached >> i & 1),
            sum((cell[f"spend_{i}"] or 0 for cell in cells), Decimal("0.00")),
            *fit[i],
        )
        for i, name in enumerate(CHANNELS)
    ]
    schema = "channel string, accounts bigint, spend decimal(28,2), revenue_effect double, std_error double"
    return customers.sparkSession.createDataFrame(rows, schema)
