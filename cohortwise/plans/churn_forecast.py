"""Churn forecast run: train on past month ends, test on a later one, publish who may leave next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.operators import churn_outlook
from cohortwise.plans.releases import read_release, write_release

TRAIN_UNTIL, TEST_ON = dt.date(2023, 12, 31), dt.date(2024, 3, 31)


def forecast_churn(
    spark: SparkSession,
    snapshots: DataFrame,
    target: str,
    train_until: dt.date = TRAIN_UNTIL,
    test_on: dt.date = TEST_ON,
    now: dt.date = DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """Publish ``forecast`` (accounts active now), ``test`` and ``quality`` as one release at ``target``.

    ``test`` holds the forecasts of the month end ``test_on`` beside what happened, and ``quality`` sums
    them up.  The outcomes of all training month ends must be over by then, or the test would tell of days
    that the model has seen.
    """
    if train_until + dt.timedelta(days=churn_outlook.HORIZON) > test_on:
        raise ValueError(f"outcomes of {train_until} aren't complete by {test_on}")
    used = (F.col("snapshot_date") <= F.lit(train_until)) | F.col("snapshot_date").isin(test_on, now)
    snapshots = snapshots.where(used).checkpoint()
    model = churn_outlook.fit_churn_forecast(snapshots, train_until)
    scored = churn_outlook.churn_probabilities(model, snapshots)
    test, forecast = (scored.where(F.col("snapshot_date") == F.lit(day)) for day in (test_on, now))
    write_release(spark, target, {"forecast": forecast, "test": test, "quality": churn_outlook.forecast_quality(test)}).publish()
    return read_release(spark, target)
