"""Laws and hand-worked cases of earned revenue, restatements, billing gaps and the account-month table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cohortwise import jobs
from cohortwise.operators import books, journeys
from cohortwise.sources.schemas import CUSTOMERS, MARKETING_TOUCHPOINTS, REVENUE_EVENTS
from tests.conftest import data_dir

D = dt.date
NOON = dt.datetime(2024, 1, 1, 12)


def money(x):
    return Decimal(str(x))


def test_a_payment_is_earned_over_thirty_days(spark):
    customers = spark.createDataFrame([(1, "A", "Retail", D(2024, 1, 1), "Growth", 0, None)], CUSTOMERS)
    revenue = spark.createDataFrame(
        [
            (1, 1, D(2023, 1, 31), money(100), "payment", NOON),  # one day in January, 28 in February, one in March
            (1, 1, D(2023, 1, 31), money(100), "payment", NOON),
            (2, 1, D(2023, 2, 1), money(-10), "refund", NOON),
            (3, 9, D(2023, 2, 1), money(50), "payment", NOON),  # unknown account
            (4, 1, D(2023, 9, 1), None, "payment", NOON),
        ],
        REVENUE_EVENTS,
    )
    rows = books.recognized_revenue(revenue, customers).orderBy("month").collect()
    assert [tuple(map(float, r[2:])) for r in rows] == [(100, 3.33, 96.67), (-10, 83.33, 3.33), (0, 3.33, 0)]


def test_nothing_stays_deferred(spark):
    table = jobs.recognized_revenue(spark, data_dir("odd"))
    last = table.groupBy("plan_tier").agg(F.max_by("deferred_amount", "month").alias("left"))
    assert last.where("`left` <> 0").count() == 0


def test_restatements_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, jobs.revenue_restatements(spark, data_dir("sf0.001")).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_account_months_add_up_to_lifetime_revenue_and_retention(spark):
    base = data_dir("odd")
    months = jobs.account_months(spark, base)
    per_account = months.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    total = jobs.customer_ltv(spark, base).select("customer_id", F.coalesce("total_revenue", F.lit(0)).alias("total"))
    assert per_account.join(total, "customer_id").where("revenue <> total").count() == 0
    retained = months.where("retained and months_since_signup <= 18 and month <= '2024-06-01'").count()
    curve = jobs.cohort_retention(spark, base).where("add_months(cohort_month, months_since_signup) <= '2024-06-01'")
    assert retained == curve.agg(F.sum("retained_count")).first()[0]


def test_moves_within_and_between_days(spark):
    customers = spark.createDataFrame([(1, "A", "Retail", D(2024, 1, 10), "Growth", 0, None)], CUSTOMERS)
    touches = spark.createDataFrame(
        [
            (3, 1, "Email", D(2024, 1, 1), None, 0, NOON),
            (1, 1, "Search", D(2024, 1, 1), None, 0, NOON),
            (2, 1, None, D(2024, 1, 4), None, 0, NOON),
            (4, 1, "Email", D(2024, 1, 11), None, 0, NOON),  # after signup
            (5, None, "Email", D(2024, 1, 1), None, 0, NOON),
        ],
        MARKETING_TOUCHPOINTS,
    )
    moves = {(r.from_channel, r.to_channel): (r.moves, r.avg_days) for r in journeys.channel_transitions(touches, customers).collect()}
    assert moves == {("(start)", "Search"): (1, None), ("Search", "Email"): (1, 0.0), ("Email", None): (1, 3.0), (None, "(signup)"): (1, 6.0)}
