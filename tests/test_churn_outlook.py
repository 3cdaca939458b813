"""Forecasts of churn and revenue, on prepared tables and on small hand-worked ones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise import jobs
from cohortwise.operators import churn_outlook
from cohortwise.operators.churn_model import FEATURES
from cohortwise.plans.churn_forecast import TEST_ON, TRAIN_UNTIL, forecast_churn
from cohortwise.plans.releases import read_release
from cohortwise.sources.schemas import CUSTOMERS
from tests.conftest import data_dir

D = dt.date


@pytest.fixture(scope="module")
def snapshots(spark):
    return jobs.churn_snapshots(spark, data_dir("sf0.01")).checkpoint()


def test_forecast_is_the_minimum_of_its_objective(spark, snapshots, scratch):
    release = forecast_churn(spark, snapshots, scratch)
    rows = snapshots.toPandas()
    train = rows[rows.snapshot_date <= TRAIN_UNTIL]
    x, y = train[list(FEATURES)].to_numpy(float), train.churned_next_90.to_numpy(float)
    mean, scale = x.mean(0), np.where(x.std(0) == 0, 1, x.std(0))
    x, beta = np.hstack([np.ones((len(x), 1)), (x - mean) / scale]), np.zeros(len(FEATURES) + 1)
    penalty = np.diag([0.0] + [1.0] * len(FEATURES))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ beta)
    for name, day in (("test", TEST_ON), ("forecast", D(2024, 6, 30))):
        wanted = rows[rows.snapshot_date == day].sort_values("customer_id")
        z = (wanted[list(FEATURES)].to_numpy(float) - mean) / scale
        found = release[name].orderBy("customer_id").toPandas()
        assert found.customer_id.tolist() == wanted.customer_id.tolist()
        np.testing.assert_allclose(found.churn_probability, 1 / (1 + np.exp(-(beta[0] + z @ beta[1:]))), atol=1e-9)
    assert release["forecast"].where("churned_next_90 is not null").count() == 0


def test_outcomes_of_the_test_month_change_no_forecast(spark, snapshots, scratch):
    before = forecast_churn(spark, snapshots, scratch)["test"].toPandas().set_index("customer_id").churn_probability
    flipped = F.when(F.col("snapshot_date") == F.lit(TEST_ON), 1 - F.col("churned_next_90")).otherwise(F.col("churned_next_90"))
    forecast_churn(spark, snapshots.withColumn("churned_next_90", flipped), scratch)
    after = read_release(spark, scratch)["test"].toPandas().set_index("customer_id").churn_probability
    np.testing.assert_allclose(after.loc[before.index], before, atol=1e-9)


def test_training_months_must_be_over_before_the_test(spark, snapshots, scratch):
    with pytest.raises(ValueError, match="aren't complete"):
        forecast_churn(spark, snapshots, scratch, train_until=D(2024, 1, 31))


def test_quality_of_known_forecasts(spark):
    day = D(2024, 3, 31)
    rows = [(day, 1, 0.9, 1), (day, 2, 0.2, 0), (day, 3, 0.6, 0), (day, 4, 0.5, 1), (day, 5, 0.5, None)]
    report = churn_outlook.forecast_quality(spark.createDataFrame(rows, "snapshot_date date, customer_id long, churn_probability double, churned_next_90 int")).first()
    assert (report.accounts, report.churned) == (4, 2)
    # Of the four pairs of a churned and a staying account, three are in the right order.
    assert report.auc == pytest.approx(0.75)
    assert report.log_loss == pytest.approx(-np.log([0.9, 0.8, 0.4, 0.5]).mean())
    one_sided = spark.createDataFrame(rows[1:3], "snapshot_date date, customer_id long, churn_probability double, churned_next_90 int")
    assert churn_outlook.forecast_quality(one_sided).first().auc is None


def test_survival_counts_young_accounts_while_observed(spark):
    customers = spark.createDataFrame(
        [
            (1, "A", "Retail", D(2024, 4, 10), "Growth", 1, D(2024, 5, 2)),  # lost at age 1
            (2, "B", "Retail", D(2024, 3, 31), "Growth", 0, None),  # observed to age 3
            (3, "C", "Retail", D(2024, 6, 1), "Growth", 0, None),  # observed at age 0 only
            (4, "D", "Retail", D(2024, 3, 1), "Growth", 1, D(2024, 6, 30)),  # lost at age 3
            (5, "E", "Retail", D(2024, 3, 1), "Growth", 1, None),  # unknown day of loss: left out
            (6, "F", "Retail", D(2024, 5, 1), None, 1, D(2024, 7, 1)),  # still active on the day
        ],
        CUSTOMERS,
    )
    rows = churn_outlook.churn_survival_curve(customers, "2024-06-30").orderBy("plan_tier", "months_since_signup").collect()
    assert [tuple(r)[:4] for r in rows] == [(None, 0, 1, 0), (None, 1, 1, 0), ("Growth", 0, 4, 0), ("Growth", 1, 3, 1), ("Growth", 2, 2, 0), ("Growth", 3, 2, 1)]
    assert [r.survival for r in rows[2:]] == pytest.approx([1, 2 / 3, 2 / 3, 1 / 3])
