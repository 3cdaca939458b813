"""Collections follow-up waits until a charge's grace days are over."""

import datetime as dt
import math
import random
from decimal import Decimal

import pyarrow as pa

from cohortwise.operators.billing import _fold_levels, dunning_candidates


def test_a_charge_within_its_grace_days_is_not_missed(spark):
    customers = spark.createDataFrame(
        [(1, dt.date(2024, 6, 28)), (2, dt.date(2024, 6, 27)), (3, dt.date(2024, 6, 20))], "customer_id long, signup_date date"
    ).selectExpr("*", "'Growth' AS plan_tier", "0 AS is_churned", "CAST(NULL AS DATE) AS churn_date")
    prices = spark.sql("SELECT 'Growth' AS plan_tier, CAST(50 AS DECIMAL(18,2)) AS monthly_price")
    revenue = spark.createDataFrame(
        [(1, 3, dt.date(2024, 6, 21)), (2, 2, dt.date(2024, 7, 5))], "event_id long, customer_id long, event_date date"
    ).selectExpr("*", "CAST(50 AS DECIMAL(18,2)) AS amount", "'payment' AS event_type")
    found = dunning_candidates(customers, prices, revenue, as_of="2024-06-30").collect()
    assert [(r.customer_id, r.missed_charges, r.last_payment_date) for r in found] == [(2, 1, None)]


def test_ledger_levels_go_on_in_the_next_batch():
    """One account's changes over three batches, beside shorter ones, against a plain loop."""
    rng = random.Random(3)
    rows = [(account, 997, rng.choice(["upgrade", "downgrade"])) for account, n in ((1, 1), (2, 9), (3, 2), (5, 4)) for _ in range(n)]
    expected, level, step = [], {}, {}
    for account, price, kind in rows:
        level[account] = math.floor(level.get(account, price) * (1.3 if kind == "upgrade" else 0.7))
        step[account] = step.get(account, 0) + 1
        expected.append((account, step[account], level[account]))
    table = pa.table({
        "customer_id": pa.array([r[0] for r in rows], pa.int64()),
        "monthly_price": pa.array([Decimal(r[1]) for r in rows], pa.decimal128(18, 2)),
        "event_type": [r[2] for r in rows],
        "event_date": [dt.date(2024, 1, 1)] * len(rows),
        "plan_tier": ["Growth"] * len(rows),
    })
    for size in (1, 4, 5, 100):
        out = pa.Table.from_batches(_fold_levels(1.3, 0.7)(table.to_batches(max_chunksize=size)))
        assert list(zip(*[out[c].to_pylist() for c in ("customer_id", "step", "level")])) == expected
