"""Labels in one spelling, and the fit of revenue on channels, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from cohortwise import jobs
from cohortwise.operators.channel_effect import channel_revenue_effect
from cohortwise.operators.labels import CHANNELS, conformed, stored_labels
from cohortwise.plans.releases import read_release
from cohortwise.sources.schemas import CUSTOMERS, MARKETING_TOUCHPOINTS, PLAN_PRICES, REVENUE_EVENTS
from tests.compare import duck_for
from tests.conftest import data_dir

D = dt.date


def test_spellings_of_a_label(spark):
    stored = ["\u3000GROWTH\u00a0", "\u0085growth\v", "Gro wth", "growth\u200b", "", "\u2003", None, "Größe", "GRÖSSE", "grÖße", "Key", "KEY"]
    prices = spark.createDataFrame([("Growth", None), ("Größe", None), ("Key ", None)], PLAN_PRICES)
    customers = spark.createDataFrame([(i, None, None, D(2023, 1, 1), label, 0, None) for i, label in enumerate(stored)], CUSTOMERS)
    customers = customers.union(customers.limit(3))
    cleaned = {r["customer_id"]: r["plan_tier"] for r in conformed(customers, "customers", prices).collect()}
    # A zero-width space isn't white space, and only A-Z lose their case.
    expected = ["Growth", "Growth", "Gro wth", "growth\u200b", "", "\u2003", None, "Größe", "GRÖSSE", "grÖße", "Key ", "Key "]
    assert [cleaned[i] for i in range(len(stored))] == expected
    listed = {r["stored_label"]: r["known_label"] for r in stored_labels(customers, "customers", prices).where("column_name = 'plan_tier'").collect()}
    assert len(listed) == len(stored) and listed["KEY"] == "Key " and listed["\u2003"] is None and listed[None] is None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cleaned_tables_hold_each_key_once(spark, scratch, dataset):
    base = data_dir(dataset)
    labels = jobs.conform_input_tables(spark, base, work_dir=scratch).toPandas()
    release, con = read_release(spark, scratch), duck_for(base)
    for name, columns in labels.groupby("table_name"):
        cleaned = release[name]
        key, total = cleaned.columns[0], cleaned.count()
        assert cleaned.select(key).distinct().count() == total == con.execute(f"SELECT count(DISTINCT {key}) FROM {name}").fetchone()[0]
        assert set(columns.groupby("column_name")["row_count"].sum()) == {total}
        others = [c for c in cleaned.columns if c not in set(columns["column_name"])]
        before = spark.read.parquet(f"{base}/{name}.parquet").select(*others).distinct()
        assert cleaned.select(*others).exceptAll(before).isEmpty()
        for column, rows in columns.groupby("column_name"):
            final = rows["known_label"].fillna(rows["stored_label"])
            assert {r[0] for r in cleaned.select(column).distinct().collect()} == {None if x != x else x for x in final}


def direct_fit(base):
    """Least squares over one row per account, with numpy."""
    con = duck_for(base)
    accounts = con.execute("SELECT DISTINCT customer_id, signup_date FROM customers WHERE signup_date + 179 <= DATE '2024-06-30' ORDER BY 1").fetchall()
    place, signup = {c: i for i, (c, _) in enumerate(accounts)}, dict(accounts)
    x, y, spend = np.zeros((len(accounts), 9)), np.zeros(len(accounts)), dict.fromkeys(CHANNELS, Decimal("0.00"))
    x[:, 0] = 1
    for _, customer, day, amount in con.execute("SELECT DISTINCT event_id, customer_id, event_date, amount FROM revenue_events").fetchall():
        if customer in place and amount is not None and 0 <= (day - signup[customer]).days <= 179:
            y[place[customer]] += float(amount)
    names = {name.lower(): name for name in CHANNELS}
    for _, customer, channel, day, cost in con.execute("SELECT DISTINCT touchpoint_id, customer_id, channel, touchpoint_date, cost FROM marketing_touchpoints").fetchall():
        name = names.get((channel or "").strip().lower())
        if customer in place and name and day <= signup[customer]:
            x[place[customer], 1 + CHANNELS.index(name)] = 1
            spend[name] += cost or 0
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ w) ** 2).sum() / (len(y) - 9)
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    return {c: (int(x[:, i].sum()), spend[c], w[i], errors[i]) for i, c in enumerate(CHANNELS, start=1)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_channel_effects_equal_a_fit_over_accounts(spark, dataset):
    found = {r["channel"]: r for r in jobs.channel_revenue_effect(spark, data_dir(dataset)).collect()}
    expected = direct_fit(data_dir(dataset))
    assert list(found) == list(CHANNELS)
    for channel, (accounts, spend, effect, error) in expected.items():
        row = found[channel]
        assert (row["accounts"], row["spend"]) == (accounts, spend)
        assert (row["revenue_effect"], row["std_error"]) == pytest.approx((effect, error), rel=1e-8)


def fit_of(spark, reached, payments=()):
    """Channel effects of accounts that signed up on the same day, each reached by the given channels."""
    customers = [(i, None, None, D(2023, 1, 1), None, 0, None) for i in range(len(reached))]
    touches = [(100 * i + j, i, c, D(2023, 1, 1), None, 0, None) for i, channels in enumerate(reached) for j, c in enumerate(channels)]
    return channel_revenue_effect(
        spark.createDataFrame(customers, CUSTOMERS),
        spark.createDataFrame(touches, MARKETING_TOUCHPOINTS),
        spark.createDataFrame(payments, REVENUE_EVENTS),
    ).collect()


def test_effects_are_null_unless_the_accounts_determine_them(spark):
    single = [[c] for c in CHANNELS]
    assert {tuple(r)[2:] for r in fit_of(spark, [])} == {(Decimal("0.00"), None, None)}
    assert {r["revenue_effect"] for r in fit_of(spark, [[], *single])} == {None}  # nine accounts
    assert {r["revenue_effect"] for r in fit_of(spark, [*single, *single])} == {None}  # the channels always add up to one
    money = Decimal("30.00")
    days = [D(2022, 12, 31), D(2023, 1, 1), D(2023, 6, 29), D(2023, 6, 30)]  # the second and third count
    payments = [(i, 2, day, money, "payment", None) for i, day in enumerate(days)] + [(9, 2, days[1], None, "payment", None)]
    rows = fit_of(spark, [[], [], *single], payments)
    assert [r["revenue_effect"] for r in rows] == pytest.approx([60.0] + [0.0] * 7, abs=1e-9)
    assert [r["std_error"] for r in rows] == pytest.approx([0.0] * 8, abs=1e-6)
