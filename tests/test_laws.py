"""Invariants that hold whatever the data: conservation, monotonicity, agreement, partition independence."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortwise import jobs
from cohortwise.operators import attribution, retention
from cohortwise.sources import read_tables
from tests.compare import duck_for
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


def _k(v):
    return "\0null" if v is None else v


@pytest.mark.parametrize("dataset", DATASETS)
def test_retention_never_rises_and_matches_milestones(spark, dataset):
    base = data_dir(dataset)
    curve = defaultdict(dict)
    for r in jobs.cohort_retention(spark, base).collect():
        curve[(r["cohort_month"], _k(r["plan_tier"]))][r["months_since_signup"]] = r["retention_pct"]
    for ages in curve.values():
        assert all(ages[a] >= ages[a + 1] for a in range(18))
    for r in jobs.retention_milestones(spark, base).collect():
        ages = curve[(r["cohort_month"], _k(r["plan_tier"]))]
        for m in (1, 3, 6, 12):
            assert r[f"retention_pct_m{m}"] == ages[m]


@pytest.mark.parametrize("dataset", DATASETS)
def test_full_credit_models_conserve_revenue(spark, dataset):
    base = data_dir(dataset)
    totals = defaultdict(float)
    for r in jobs.attribution_comparison_by_channel(spark, base).collect():
        totals[r["attribution_model"]] += r["attributed_revenue"] or 0.0
    touched = duck_for(base).execute(
        """
        WITH r AS (SELECT DISTINCT * FROM revenue_events),
        a AS (SELECT customer_id, sum(amount) AS rev FROM r GROUP BY 1)
        SELECT CAST(sum(rev) AS DOUBLE) FROM a
        WHERE customer_id IN (SELECT customer_id FROM marketing_touchpoints WHERE customer_id IS NOT NULL)
        """
    ).fetchone()[0]
    for model in ("First Touch", "Last Touch", "Linear"):
        assert totals[model] == pytest.approx(touched, rel=1e-9)


@pytest.mark.parametrize("dataset", DATASETS)
def test_tier_spend_adds_up_to_channel_spend_on_known_accounts(spark, dataset):
    base = data_dir(dataset)
    by_tier = defaultdict(float)
    for r in jobs.channel_cac_by_tier(spark, base).collect():
        by_tier[_k(r["channel"])] += float(r["total_spend"] or 0)
    known = duck_for(base).execute(
        """
        WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints)
        SELECT channel, CAST(coalesce(sum(cost), 0) AS DOUBLE) FROM t
        WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY channel
        """
    ).fetchall()
    assert {_k(c): pytest.approx(v) for c, v in known} == dict(by_tier)


@pytest.mark.parametrize("dataset", DATASETS)
def test_mrr_bridge_explains_the_change_in_mrr(spark, dataset):
    base = data_dir(dataset)
    total = defaultdict(float)
    for r in jobs.monthly_mrr_by_tier(spark, base).collect():
        total[r["month"]] += float(r["mrr"])
    for r in jobs.mrr_movements(spark, base).collect():
        month = r["month"]
        if month == dt.date(2023, 1, 1):
            continue
        prev = dt.date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)
        assert float(r["net_change"]) == pytest.approx(total[month] - total[prev], abs=1e-6)


@pytest.mark.parametrize("dataset", DATASETS)
def test_gross_retention_bounds(spark, dataset):
    for r in jobs.net_revenue_retention(spark, data_dir(dataset)).collect():
        if r["starting_mrr"] > 0:
            assert r["grr_pct"] <= r["nrr_pct"] + 1e-9 and r["grr_pct"] <= 100 + 1e-9
            if r["months_since_signup"] == 0:
                assert r["nrr_pct"] == pytest.approx(100) and r["grr_pct"] == pytest.approx(100)


@pytest.mark.parametrize("dataset", DATASETS)
def test_band_counts_cover_every_account(spark, dataset):
    base = data_dir(dataset)
    counts = jobs.risk_band_counts(spark, base).collect()
    assert [r["risk_band"] for r in counts] and len(counts) == 3
    assert sum(r["customers"] for r in counts) == spark.read.parquet(f"{base}/customers.parquet").count()


def test_results_do_not_depend_on_partitioning(spark):
    t = read_tables(spark, data_dir("odd"))
    shuffled = [df.repartition(13).orderBy(F.rand(5)) for df in (t.touchpoints, t.customers, t.revenue)]
    a = attribution.attribution_comparison(t.touchpoints, t.customers, t.revenue).collect()
    b = attribution.attribution_comparison(*shuffled).collect()

    def keyed(rows):
        return {(r[0], _k(r[1]), _k(r[2])): (round(r[3], 6), r[4]) for r in rows}

    assert keyed(a) == keyed(b)
    c1 = retention.cohort_retention(t.customers).collect()
    c2 = retention.cohort_retention(shuffled[1]).collect()
    assert sorted(map(str, c1)) == sorted(map(str, c2))
