"""Churn model: split properties, scaling laws, exact fit, scoring and banding."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise import jobs
from cohortwise.operators import churn_model as cm
from cohortwise.plans import churn_scoring
from cohortwise.sources import read_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_split_is_stable_and_about_a_fifth(spark, base):
    customers = spark.read.parquet(f"{data_dir('sf0.1')}/customers.parquet")
    a = cm.split_customers(customers)
    b = cm.split_customers(customers.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.agg(F.avg("is_test")).first()[0]
    assert abs(share - 0.2) <= 0.015
    tiers = (
        a.join(customers, "customer_id")
        .groupBy("plan_tier")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("is_test").alias("share"))
        .where("n >= 5000")
        .collect()
    )
    assert all(abs(r["share"] - 0.2) <= 0.03 for r in tiers)


def test_split_does_not_move_existing_accounts(spark):
    small = spark.range(0, 1000).select(F.col("id").alias("customer_id"))
    large = spark.range(0, 5000).select(F.col("id").alias("customer_id"))
    a = cm.split_customers(small)
    b = cm.split_customers(large).join(small, "customer_id", "left_semi")
    assert a.exceptAll(b).count() == 0


def test_standardized_training_columns_have_unit_scale(spark, base):
    z = jobs.standardize_features(spark, base).where("is_test = 0").toPandas()
    for f in cm.FEATURES:
        col = z[f"z_{f}"].to_numpy()
        assert abs(col.mean()) < 1e-9
        assert abs(col.std() - 1.0) < 1e-9 or np.allclose(col, 0.0)


def test_constant_feature_scores_zero(spark):
    rows = [(i, i % 2, 5, 1, 0, 10.0, 100.0 + i, 3) for i in range(20)]
    features = spark.createDataFrame(
        rows,
        "customer_id long, is_churned int, tenure_months int, plan_numeric int, "
        "plan_change_count long, avg_mrr double, total_revenue double, days_since_last_payment int",
    )
    scaler = cm.fit_scaler(features, F.lit(0))
    z = cm.standardize(features, scaler, F.lit(0)).toPandas()
    assert np.allclose(z["z_tenure_months"], 0.0)
    assert scaler.scales["tenure_months"] == 1.0


def _newton(z: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    x = np.hstack([np.ones((len(z), 1)), z])
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ beta)))
        g = c * (x.T @ (p - y))
        g[1:] += beta[1:]
        h = c * (x.T @ (x * (p * (1 - p))[:, None]))
        h[1:, 1:] += np.eye(x.shape[1] - 1)
        step = np.linalg.solve(h, g)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_fit_matches_newton_solution(spark, base):
    t = read_tables(spark, base)
    standardized, model = churn_scoring.fit(t.customers, t.subscriptions, t.revenue)
    train = standardized.where("is_test = 0").toPandas()
    expected = _newton(train[[f"z_{f}" for f in cm.FEATURES]].to_numpy(), train["is_churned"].to_numpy(float))
    got = np.array([model.intercept] + [model.coefficients[f] for f in cm.FEATURES])
    assert np.allclose(got, expected, atol=1e-8, rtol=0)


def test_scores_bands_and_counts(spark):
    scores = spark.createDataFrame(
        [(i, s) for i, s in enumerate([0, 1, 30, 31, 60, 61, 100])], "customer_id long, churn_risk_score int"
    )
    bands = {r["churn_risk_score"]: r["risk_band"] for r in cm.risk_bands(scores).collect()}
    assert bands == {0: "Low", 1: "Low", 30: "Low", 31: "Medium", 60: "Medium", 61: "High", 100: "High"}
    only_low = cm.risk_bands(scores.where("churn_risk_score <= 30"))
    counts = [(r["risk_band"], r["customers"]) for r in cm.risk_band_counts(only_low).collect()]
    assert counts == [("Low", 3), ("High", 0), ("Medium", 0)]


def test_scores_cover_every_account_and_rise_with_margin(spark, base):
    standardized, model = jobs._fitted(spark, base)
    scored = standardized.select("customer_id", model.margin().alias("m")).join(
        cm.churn_scores(model, standardized), "customer_id"
    )
    pdf = scored.toPandas().sort_values("m")
    assert len(pdf) == spark.read.parquet(f"{base}/customers.parquet").count()
    assert pdf["churn_risk_score"].between(0, 100).all()
    assert (np.diff(pdf["churn_risk_score"].to_numpy()) >= 0).all()


def test_value_at_risk_flags(spark):
    customers = spark.createDataFrame(
        [(1, "Starter"), (2, "Growth"), (3, "Growth")], "customer_id long, plan_tier string"
    )
    revenue = spark.createDataFrame(
        [(10, 1, dt.date(2024, 1, 1), 6000.0, "payment"), (11, 2, dt.date(2024, 1, 1), 100.0, "payment")],
        "event_id long, customer_id long, event_date date, amount double, event_type string",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    bands = spark.createDataFrame(
        [(1, 90, "High"), (2, 95, "High"), (3, 99, "High")],
        "customer_id long, churn_risk_score int, risk_band string",
    )
    out = {r["customer_id"]: r["needs_outreach"] for r in cm.value_at_risk(customers, revenue, bands).collect()}
    assert out == {1: True, 2: False, 3: False}


def test_open_lowest_bin_leaves_zero_without_band(spark):
    scores = spark.createDataFrame([(1, 0), (2, 1), (3, 61)], "customer_id long, churn_risk_score int")
    got = {r["customer_id"]: r["risk_band"] for r in cm.risk_bands(scores, include_lowest=False).collect()}
    assert got == {1: None, 2: "Low", 3: "High"}


@pytest.mark.parametrize("churned", [0, 1])
def test_training_needs_both_outcomes(spark, churned):
    z = [f"0.5D AS z_{f}" for f in cm.FEATURES]
    rows = spark.range(20).selectExpr("id AS customer_id", "0 AS is_test", f"{churned} AS is_churned", *z)
    with pytest.raises(ValueError, match="churned and accounts that stayed"):
        cm.fit_churn_model(rows, None)


def test_an_unfinished_fit_is_an_error(spark):
    z = [f"rand({i}) AS z_{f}" for i, f in enumerate(cm.FEATURES)]
    rows = spark.range(50).selectExpr("CAST(id % 2 AS INT) AS is_churned", *z)
    with pytest.raises(RuntimeError, match="not converged after 1"):
        cm._newton_refine(rows, np.ones(len(cm.FEATURES) + 1), 1.0, max_steps=1)
