"""Brute-force and round-trip checks of the results that have no SQL statement."""

import datetime as dt
import math
import re

import numpy as np
import pytest

from cohortwise import jobs
from cohortwise.operators import attribution, economics, retention
from cohortwise.operators import churn_model as cm
from cohortwise.plans import churn_scoring, dashboard
from cohortwise.plans.releases import read_release
from cohortwise.sources import read_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def fitted(spark):
    standardized, model = jobs._fitted(spark, data_dir("sf0.01"))
    pdf = standardized.toPandas()
    z = pdf[[f"z_{f}" for f in cm.FEATURES]].to_numpy()
    w = np.array([model.coefficients[f] for f in cm.FEATURES])
    pdf["p"] = 1.0 / (1.0 + np.exp(-(model.intercept + z @ w)))
    return standardized, model, pdf


def test_accuracy_by_hand(fitted):
    standardized, model, pdf = fitted
    test = pdf[pdf["is_test"] == 1]
    expected = float(((test["p"] > 0.5).astype(int) == test["is_churned"]).mean())
    row = cm.churn_accuracy(model, standardized).first()
    assert row["test_accounts"] == len(test)
    assert row["accuracy"] == pytest.approx(expected, abs=1e-12)


def test_scores_by_hand(fitted):
    standardized, model, pdf = fitted
    got = {r["customer_id"]: r["churn_risk_score"] for r in cm.churn_scores(model, standardized).collect()}
    expected = {int(c): int(math.floor(p * 100)) for c, p in zip(pdf["customer_id"], pdf["p"])}
    assert got == expected


def test_segment_risk_by_hand(spark, fitted):
    standardized, model, _ = fitted
    customers = read_tables(spark, data_dir("sf0.01")).customers
    bands = cm.risk_bands(cm.churn_scores(model, standardized))
    got = {(r["plan_tier"], r["industry"]): r for r in cm.churn_risk_by_segment(customers, bands).collect()}
    pdf = customers.select("customer_id", "plan_tier", "industry").toPandas().merge(bands.toPandas(), on="customer_id")
    pdf = pdf.astype(object).where(pdf.notna(), None)
    groups = pdf.groupby(["plan_tier", "industry"], dropna=False)
    assert len(groups) == len(got)
    for (tier, industry), g in groups:
        tier = None if isinstance(tier, float) else tier
        industry = None if isinstance(industry, float) else industry
        r = got[(tier, industry)]
        assert r["accounts"] == len(g)
        assert r["avg_risk_score"] == pytest.approx(g["churn_risk_score"].astype(float).mean())
        assert r["high_risk_accounts"] == int((g["risk_band"] == "High").sum())


def test_scoring_job_writes_checked_table_and_keeps_it_on_failure(spark, scratch):
    t = read_tables(spark, data_dir("sf0.001"))
    target = f"{scratch}/churn_risk_scores"
    scores, report = churn_scoring.churn_risk_scoring(spark, t.customers, t.subscriptions, t.revenue, target)
    rows = scores.collect()
    assert len(rows) == t.customers.count()
    assert {r["scored_date"] for r in rows} == {dt.date(2024, 6, 30)}
    assert sum(report.band_counts.values()) == len(rows)
    assert all(r["risk_band"] == cm_band(r["churn_risk_score"]) for r in rows)
    before = sorted(map(tuple, read_release(spark, target)["scores"].collect()))
    # A customers table repeating an account makes the new scores break the unique-id rule.
    doubled = t.customers.unionByName(t.customers.limit(1))
    with pytest.raises(churn_scoring.ScoreCheckFailed):
        churn_scoring.churn_risk_scoring(spark, doubled, t.subscriptions, t.revenue, target)
    assert sorted(map(tuple, read_release(spark, target)["scores"].collect())) == before


def cm_band(score: int) -> str:
    return "Low" if score <= 30 else "Medium" if score <= 60 else "High"


def test_dashboard_refresh_publishes_the_three_results(spark, scratch):
    t = read_tables(spark, data_dir("sf0.001"))
    summary = {r["view_name"]: r["rows"] for r in dashboard.refresh_dashboard_views(spark, t, scratch).collect()}
    expected = {
        "vw_cohort_retention": retention.cohort_retention(t.customers),
        "vw_unit_economics": economics.unit_economics(t.touchpoints, t.customers, t.revenue),
        "vw_attribution_comparison": attribution.attribution_comparison(t.touchpoints, t.customers, t.revenue),
    }
    for view, df in expected.items():
        published = spark.table(view)
        assert all(re.search(f"{scratch}/release-\\w+/{view}/", file) for file in published.inputFiles())
        assert summary[view] == df.count() == published.count()
        assert published.exceptAll(df.select(published.columns)).count() == 0


def test_calibration_by_hand(fitted):
    standardized, model, pdf = fitted
    test = pdf[pdf["is_test"] == 1].copy()
    test["bin"] = np.minimum(np.floor(test["p"] * 10), 9).astype(int)
    got = {r["probability_bin"]: r for r in cm.churn_risk_calibration(model, standardized).collect()}
    assert set(got) == set(test["bin"])
    for b, g in test.groupby("bin"):
        r = got[b]
        assert r["accounts"] == len(g)
        assert r["mean_probability"] == pytest.approx(g["p"].mean())
        assert r["observed_churn_rate"] == pytest.approx(g["is_churned"].mean())
        assert r["lower"] == pytest.approx(b / 10) and r["upper"] == pytest.approx((b + 1) / 10)
