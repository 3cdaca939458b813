"""Column helpers: calendar months, guarded ratios, whole counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortwise.functions import calendar_months, months_active, ratio, whole_count

D = dt.date


@pytest.mark.parametrize(
    "start,end,months",
    [
        (D(2024, 1, 31), D(2024, 2, 1), 1),
        (D(2024, 1, 1), D(2024, 1, 31), 0),
        (D(2023, 12, 31), D(2024, 1, 1), 1),
        (D(2024, 3, 15), D(2024, 1, 20), -2),
        (D(2023, 1, 1), D(2024, 6, 30), 17),
    ],
)
def test_calendar_months_count_boundaries(spark, start, end, months):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    assert df.select(calendar_months("s", "e")).first()[0] == months


def test_months_active_uses_churn_date_else_as_of(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 31), D(2024, 3, 1)), (D(2024, 1, 10), None), (D(2024, 5, 1), D(2024, 9, 1))],
        "signup_date date, churn_date date",
    )
    got = [r[0] for r in df.select(months_active(D(2024, 6, 30))).collect()]
    assert got == [2, 5, 4]


def test_ratio_is_null_on_zero_or_null_denominators(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [0.5, None, None]


def test_whole_count_survives_sums_just_below_one(spark):
    df = spark.createDataFrame([(1.0 / 7,)] * 7, "w double")
    total = df.agg(F.sum("w").alias("s"))
    assert total.select(whole_count(F.col("s"))).first()[0] == 1
    assert spark.range(1).select(whole_count(F.lit(0.9999))).first()[0] == 0
