"""Hand-checked results on six small accounts, and edge cases of the rules.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cohortwise.operators import attribution, billing, churn_model, economics, retention
from cohortwise.sources.schemas import CUSTOMERS, MARKETING_TOUCHPOINTS, PLAN_PRICES, REVENUE_EVENTS, SUBSCRIPTIONS

D = dt.date
TS = dt.datetime(2024, 7, 1, 12, 0)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def money(x):
    return Decimal(str(x))


@pytest.fixture(scope="module")
def six(spark):
    customers = frame(spark, CUSTOMERS, [
        (1, "Acme", "Retail", D(2024, 1, 31), "Starter", 1, D(2024, 3, 1)),
        (2, "Bolt", "Retail", D(2024, 1, 10), "Starter", 0, None),
        (3, "Core", "Retail", D(2024, 1, 15), "Growth", 0, None),
        (4, "Dawn", "Retail", D(2024, 2, 5), "Starter", 1, D(2024, 5, 20)),
        (5, "Echo", "Retail", D(2024, 6, 30), "Enterprise", 0, None),
        (6, "Flux", "Retail", D(2024, 6, 10), "Growth", 0, None),
    ])
    touches = frame(spark, MARKETING_TOUCHPOINTS, [
        (1, 1, "Search", D(2024, 1, 17), money(30), 0, TS),
        (2, 1, "Social", D(2024, 1, 24), money(100), 0, TS),
        (3, 2, "Search", D(2023, 12, 20), money(20), 0, TS),
        (4, 2, "Search", D(2023, 12, 27), money(10), 0, TS),
        (5, 2, "Referral", D(2024, 1, 3), money(0), 0, TS),
        (6, 3, "Search", D(2023, 12, 4), money(100), 0, TS),
        (7, 3, "Social", D(2023, 12, 11), money(300), 0, TS),
        (8, 4, "Search", D(2024, 1, 29), money(20), 0, TS),
        (9, 4, "Social", D(2024, 1, 29), money(50), 0, TS),
        (10, 5, "Social", D(2024, 6, 23), money(80), 0, TS),
    ])
    revenue = frame(spark, REVENUE_EVENTS, [
        (1, 1, D(2024, 1, 31), money(50), "payment", TS),
        (2, 2, D(2024, 1, 10), money(60), "payment", TS),
        (3, 2, D(2024, 6, 8), money(60), "payment", TS),
        (4, 3, D(2024, 1, 15), money(150), "payment", TS),
        (5, 3, D(2024, 6, 13), money(150), "payment", TS),
        (6, 4, D(2024, 2, 5), money(40), "payment", TS),
        (7, 4, D(2024, 5, 5), money(50), "payment", TS),
        (8, 6, D(2024, 6, 10), money(160), "payment", TS),
    ])
    subs = frame(spark, SUBSCRIPTIONS, [
        (1, 1, "new", D(2024, 1, 31), money(50), "Starter"),
        (2, 1, "cancellation", D(2024, 3, 1), money(0), "Starter"),
        (3, 2, "new", D(2024, 1, 10), money(60), "Starter"),
        (4, 3, "new", D(2024, 1, 15), money(150), "Growth"),
        (5, 3, "upgrade", D(2024, 3, 15), money(195), "Growth"),
        (6, 3, "downgrade", D(2024, 5, 14), money(136), "Growth"),
        (7, 4, "new", D(2024, 2, 5), money(40), "Starter"),
        (8, 4, "cancellation", D(2024, 5, 20), money(0), "Starter"),
        (9, 5, "new", D(2024, 6, 30), money(500), "Enterprise"),
        (10, 6, "new", D(2024, 6, 10), money(160), "Growth"),
    ])
    prices = frame(spark, PLAN_PRICES, [("Starter", money(49)), ("Growth", money(149)), ("Enterprise", money(499))])
    return customers, touches, revenue, subs, prices


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_lifetimes(six):
    customers = six[0]
    got = {r["customer_id"]: r["months_active"] for r in retention.customer_lifetimes(customers).collect()}
    assert got == {1: 2, 2: 5, 3: 5, 4: 3, 5: 0, 6: 0}


def test_cohort_retention_curve(six):
    rows = retention.cohort_retention(six[0]).collect()
    assert len(rows) == 5 * 19
    jan = {r["months_since_signup"]: r["retention_pct"] for r in rows
           if r["cohort_month"] == D(2024, 1, 1) and r["plan_tier"] == "Starter"}
    assert [jan[a] for a in range(19)] == [100.0] * 3 + [50.0] * 3 + [0.0] * 13


def test_churn_acceleration(six):
    rows = [tuple(r) for r in retention.churn_acceleration(six[0]).collect()]
    assert rows == [(D(2024, 3, 1), "Starter", 1, None, None), (D(2024, 5, 1), "Starter", 1, 1, 0)]


def test_ltv_by_tier(six):
    customers, _, revenue, _, _ = six
    got = by(economics.ltv_by_tier(customers, revenue).collect(), "plan_tier")
    assert got[("Growth",)]["customer_count"] == 2 and got[("Growth",)]["avg_ltv"] == 230
    assert got[("Growth",)]["avg_lifetime_months"] == 2 and got[("Growth",)]["avg_monthly_value"] == 30
    assert got[("Starter",)]["avg_ltv"] == pytest.approx(86.6667, abs=1e-4)
    assert got[("Starter",)]["avg_lifetime_months"] == 3
    assert got[("Starter",)]["avg_monthly_value"] == pytest.approx(26.3333, abs=1e-4)
    assert got[("Enterprise",)]["avg_ltv"] is None and got[("Enterprise",)]["avg_monthly_value"] == 0


def test_unit_economics_by_tier(six):
    customers, touches, revenue, _, _ = six
    got = by(economics.unit_economics(touches, customers, revenue).collect(), "channel", "plan_tier")
    expected = {
        ("Referral", "Starter"): (0, 1, 0, 120, 0, "Unhealthy"),
        ("Search", "Growth"): (100, 1, 100, 300, 3, "Healthy"),
        ("Search", "Starter"): (80, 3, 26.6667, 95, 3.5625, "Healthy"),
        ("Social", "Enterprise"): (80, 1, 80, None, None, "Unhealthy"),
        ("Social", "Growth"): (300, 1, 300, 300, 1, "Warning"),
        ("Social", "Starter"): (150, 2, 75, 70, 0.9333, "Unhealthy"),
    }
    assert set(got) == set(expected)
    for key, (spend, n, cac, ltv, ratio, health) in expected.items():
        r = got[key]
        assert float(r["total_spend"]) == spend and r["customers_acquired"] == n
        assert r["cac"] == pytest.approx(cac, abs=1e-4)
        assert (r["avg_ltv"] is None) if ltv is None else r["avg_ltv"] == pytest.approx(ltv)
        assert (r["ltv_cac_ratio"] is None) if ratio is None else r["ltv_cac_ratio"] == pytest.approx(ratio, abs=1e-4)
        assert r["health_status"] == health


@pytest.mark.parametrize("scale,expected", [
    (None, {
        ("First Touch", "Search"): (560, 4), ("Last Touch", "Social"): (440, 3), ("Last Touch", "Referral"): (120, 1),
        ("Linear", "Search"): (300, 2), ("Linear", "Social"): (220, 1), ("Linear", "Referral"): (40, 0),
        ("Time Decay", "Search"): (213.0952, 1), ("Time Decay", "Social"): (278.3333, 1),
        ("Time Decay", "Referral"): (68.5714, 0),
    }),
    (1, {
        ("Time Decay", "Search"): (117.0833, 1), ("Time Decay", "Social"): (76.25, 1),
        ("Time Decay", "Referral"): (66.6667, 0),
    }),
])
def test_attribution_comparison_by_channel(six, scale, expected):
    customers, touches, revenue, _, _ = six
    rows = attribution.attribution_comparison(touches, customers, revenue, by=(), weight_scale=scale).collect()
    got = by(rows, "attribution_model", "channel")
    if scale is not None:
        got = {k: v for k, v in got.items() if k[0] == "Time Decay" and v["attributed_revenue"] is not None}
    assert set(got) == set(expected)
    for key, (rev, n) in expected.items():
        assert got[key]["attributed_revenue"] == pytest.approx(rev, abs=1e-4)
        assert got[key]["attributed_customers"] == n


def test_churn_features(six):
    customers, _, revenue, subs, _ = six
    got = by(churn_model.churn_features(customers, subs, revenue).collect(), "customer_id")
    expected = {
        1: (5, 1, 0, 25, 50, 151), 2: (5, 1, 0, 60, 120, 22), 3: (5, 2, 2, 160.3333, 300, 17),
        4: (4, 1, 0, 20, 90, 56), 5: (0, 3, 0, 500, 0, 0), 6: (0, 2, 0, 160, 160, 20),
    }
    for cid, values in expected.items():
        r = got[(cid,)]
        assert [r[f] for f in churn_model.FEATURES[:3]] == list(values[:3])
        assert r["avg_mrr"] == pytest.approx(values[3], abs=1e-4)
        assert r["total_revenue"] == values[4] and r["days_since_last_payment"] == values[5]


def test_billing_schedule_counts(six):
    customers, *_, prices = six
    rows = billing.billing_schedule(customers, prices).collect()
    counts = {cid: sum(1 for r in rows if r["customer_id"] == cid) for cid in range(1, 7)}
    assert counts == {1: 1, 2: 6, 3: 6, 4: 4, 5: 0, 6: 1}


def test_touch_after_signup_weighs_two(spark):
    customers = frame(spark, CUSTOMERS, [(1, None, None, D(2024, 1, 10), "Starter", 0, None)])
    touches = frame(spark, MARKETING_TOUCHPOINTS, [
        (1, 1, "A", D(2024, 1, 10), None, 0, TS), (2, 1, "B", D(2024, 1, 17), None, 0, TS),
    ])
    revenue = frame(spark, REVENUE_EVENTS, [(1, 1, D(2024, 1, 10), Decimal("30"), "payment", TS)])
    got = {r["channel"]: r["attributed_revenue"] for r in attribution.time_decay_attribution(touches, customers, revenue).collect()}
    assert got["A"] == pytest.approx(10.0) and got["B"] == pytest.approx(20.0)


def test_rounded_weights_cut_at_thirty_one_days(spark):
    customers = frame(spark, CUSTOMERS, [(1, None, None, D(2024, 3, 1), "Starter", 0, None)])
    touches = frame(spark, MARKETING_TOUCHPOINTS, [
        (1, 1, "A", D(2024, 3, 1) - dt.timedelta(days=30), None, 0, TS),
        (2, 1, "B", D(2024, 3, 1) - dt.timedelta(days=31), None, 0, TS),
    ])
    revenue = frame(spark, REVENUE_EVENTS, [(1, 1, D(2024, 3, 1), Decimal("10"), "payment", TS)])
    got = {r["channel"]: r for r in attribution.time_decay_attribution(touches, customers, revenue, weight_scale=1).collect()}
    assert got["A"]["attributed_revenue"] == pytest.approx(10.0) and got["A"]["attributed_customers"] == 1
    assert got["B"]["attributed_revenue"] == 0.0 and got["B"]["attributed_customers"] == 0


def test_far_touches_keep_their_credit(spark):
    customers = frame(spark, CUSTOMERS, [(1, None, None, D(2024, 3, 1), "Starter", 0, None)])
    touches = frame(spark, MARKETING_TOUCHPOINTS, [
        (1, 1, "A", D(2010, 1, 1), None, 0, TS), (2, 1, "B", D(2011, 1, 1), None, 0, TS),
    ])
    revenue = frame(spark, REVENUE_EVENTS, [(1, 1, D(2024, 3, 1), Decimal("10"), "payment", TS)])
    got = {r["channel"]: r for r in attribution.time_decay_attribution(touches, customers, revenue).collect()}
    assert got["B"]["attributed_revenue"] == pytest.approx(10.0)
    assert got["B"]["attributed_customers"] == 1
    assert got["A"]["attributed_revenue"] == pytest.approx(0.0)


def test_seven_sevenths_count_as_one(spark):
    touches = frame(spark, MARKETING_TOUCHPOINTS, [(i, 1, "A", D(2024, 1, i), None, 0, TS) for i in range(1, 8)])
    revenue = frame(spark, REVENUE_EVENTS, [(1, 1, D(2024, 3, 1), Decimal("7"), "payment", TS)])
    customers = frame(spark, CUSTOMERS, [(1, None, None, D(2024, 3, 1), "Starter", 0, None)])
    rows = attribution.attribution_comparison(touches, customers, revenue, by=()).where("attribution_model = 'Linear'").collect()
    assert rows[0]["attributed_customers"] == 1


def test_flag_without_date_stays_active_and_unknown_tier_ranks_zero(spark):
    customers = frame(spark, CUSTOMERS, [(1, None, None, D(2024, 1, 1), "Trial", 1, None)])
    empty_s = frame(spark, SUBSCRIPTIONS, [])
    empty_r = frame(spark, REVENUE_EVENTS, [])
    life = retention.customer_lifetimes(customers).first()
    assert life["months_active"] == 5
    assert retention.churn_acceleration(customers).count() == 0
    f = churn_model.churn_features(customers, empty_s, empty_r).first()
    assert f["is_churned"] == 1 and f["plan_numeric"] == 0


def test_ledger_downgrade_truncates_in_double(spark):
    customers = frame(spark, CUSTOMERS, [(1, None, None, D(2024, 1, 1), "Starter", 0, None)])
    prices = frame(spark, PLAN_PRICES, [("Starter", Decimal("90"))])
    subs = frame(spark, SUBSCRIPTIONS, [(7, 1, "downgrade", D(2024, 2, 1), None, "Starter")])
    rows = billing.subscription_ledger(customers, subs, prices).orderBy("step").collect()
    assert [(r["step"], r["event_type"], float(r["mrr_amount"])) for r in rows] == [(0, "new", 90.0), (1, "downgrade", 62.0)]


def test_channel_ltv_by_tier_is_touch_weighted(six):
    customers, touches, revenue, _, _ = six
    got = {(r["channel"], r["plan_tier"]): r["avg_ltv"] for r in economics.channel_ltv(touches, customers, revenue, by=["plan_tier"]).collect()}
    assert got[("Search", "Starter")] == pytest.approx(95)
    assert got[("Social", "Starter")] == pytest.approx(70)
    assert ("Social", "Enterprise") not in got


def test_slicer_filters_finished_rows(six):
    customers, touches, revenue, _, _ = six
    full = economics.unit_economics(touches, customers, revenue)
    sliced = retention.slice_report(full, tiers=["Starter"], order_by=["channel"], limit=2).collect()
    assert [r["channel"] for r in sliced] == ["Referral", "Search"]
    # Slicing never recomputes: the Starter rows are the same as in the unsliced result.
    starter = {r["channel"]: r for r in full.where("plan_tier = 'Starter'").collect()}
    assert all(r == starter[r["channel"]] for r in sliced)
