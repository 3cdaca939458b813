"""Approximate results stay within their stated error of the exact answers."""

import math

import pytest

from cohortwise import jobs
from tests.compare import duck_for
from tests.conftest import data_dir


def _within(approx: int, exact: int) -> bool:
    return approx == exact or (exact < 40 and abs(approx - exact) <= 2) or abs(approx - exact) <= 0.05 * exact


def _key(*values):
    return tuple("\0null" if v is None else str(v) for v in values)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_channel_reach_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    got = {_key(r["channel"], r["touch_month"]): (r["touches"], r["reach"]) for r in jobs.approx_channel_reach(spark, base).collect()}
    exact = duck_for(base).execute(
        """
        WITH t AS (SELECT DISTINCT * FROM marketing_touchpoints)
        SELECT channel, CAST(date_trunc('month', touchpoint_date) AS DATE), count(*), count(DISTINCT customer_id)
        FROM t GROUP BY 1, 2
        """
    ).fetchall()
    assert len(got) == len(exact)
    for channel, month, touches, reach in exact:
        g_touches, g_reach = got[_key(channel, month)]
        assert g_touches == touches
        assert _within(g_reach, reach)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cac_by_month_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    got = {
        _key(r["channel"], r["acquisition_month"]): r
        for r in jobs.approx_cac_by_month(spark, base).collect()
    }
    exact = {
        _key(r["channel"], r["acquisition_month"]): r for r in jobs.cac_by_month(spark, base).collect()
    }
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        g = got[k]
        assert g["total_spend"] == e["total_spend"]
        assert _within(g["customers_acquired"], e["customers_acquired"])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ltv_quantiles_rank_within_one_percent(spark, dataset):
    base = data_dir(dataset)
    con = duck_for(base)
    totals = con.execute(
        """
        WITH r AS (SELECT DISTINCT * FROM revenue_events),
        a AS (SELECT customer_id, sum(amount) AS total FROM r GROUP BY 1)
        SELECT c.plan_tier, CAST(a.total AS DOUBLE) FROM a JOIN customers c ON c.customer_id = a.customer_id
        WHERE a.total IS NOT NULL
        """
    ).fetchall()
    by_tier = {}
    for tier, total in totals:
        by_tier.setdefault(_key(tier), []).append(total)
    rows = jobs.ltv_quantiles_by_tier(spark, base).collect()
    assert len(rows) == len(by_tier)
    for row in rows:
        values = sorted(by_tier[_key(row["plan_tier"])])
        n = len(values)
        assert row["accounts"] == n
        assert row["p50_revenue"] <= row["p90_revenue"] <= row["p99_revenue"]
        for q, got in ((0.5, row["p50_revenue"]), (0.9, row["p90_revenue"]), (0.99, row["p99_revenue"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (q, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
