"""Churn ahead: month-end snapshots, early signals, survival by age, and forecasts built on them.

The churn-risk model in ``churn_model`` describes accounts as they stand today, so its features already
show a churn that has happened.  Here every feature is taken as it was known on a past month end, and the
label is what happened in the days after it.  A model trained this way can be tested on a later month end
and then used on accounts that are active now.

Features of all month ends come from one window per account.  Changes and payments are first summed per
account and month, so the window holds a row per month, however many payments the account has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.functions import as_date, calendar_months, month_start, ratio, recorded_churn_date, utc_date
from cohortwise.operators.accounts import account_current_mrr, account_revenue
from cohortwise.operators.churn_model import (
    FEATURES,
    ChurnModel,
    fit_churn_model,
    fit_scaler,
    plan_rank,
    standardize,
)
from cohortwise.operators.revenue import FIRST_MONTH, LAST_MONTH
from cohortwise.sources import unique_changes, unique_payments

#: Days after a month end in which a churn counts as its outcome.
HORIZON = 90

SIGNALS = ("downgrade", "upgrade", "refund", "missed_payment")


def active_at_month_ends(
    customers: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
    as_of: dt.date | str = DEFAULT_AS_OF,
    horizon: int = HORIZON,
) -> DataFrame:
    """(account, month end) for every month end an account was active on, and whether it churned soon after.

    ``churned_next_90`` looks ``horizon`` days ahead and is null where those days aren't over by ``as_of``.
    Accounts flagged as churned without a date are left out, since nobody knows when they were active.
    """
    months = F.sequence(F.greatest(month_start("signup_date"), F.lit(first_month)), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    snapshots = (
        customers.withColumn("end_date", recorded_churn_date())
        .where((F.col("is_churned") != 1) | F.col("end_date").isNotNull())
        .where(month_start("signup_date") <= F.lit(last_month))
        .select("customer_id", "plan_tier", "signup_date", "end_date", F.explode(months).alias("month"))
        .withColumn("snapshot_date", F.last_day("month"))
        .where(F.col("end_date").isNull() | (F.col("end_date") > F.col("snapshot_date")))
    )
    until = F.date_add("snapshot_date", horizon)
    churned = F.coalesce((F.col("end_date") <= until).cast("int"), F.lit(0))
    return snapshots.withColumn("churned_next_90", F.when(until <= as_date(as_of), churned)).drop("end_date")


def churn_snapshots(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    first_month: dt.date = FIRST_MONTH,
    last_month: dt.date = LAST_MONTH,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Every account active at a month end, with its features as known that day and its outcome.

    A payment counts from the first month end by which it was both dated and ingested (in UTC).
    """

    def known_from(*days: Column) -> Column:
        return F.greatest(F.lit(first_month), *[month_start(day) for day in days]).alias("month")

    changes = (
        unique_changes(subscriptions, "customer_id", "event_type", "event_date", "mrr_amount")
        .groupBy("customer_id", known_from(F.col("event_date")))
        .agg(
            F.count_if(F.col("event_type").isin("upgrade", "downgrade")).alias("changes"),
            F.sum("mrr_amount").alias("mrr_sum"),
            F.count("mrr_amount").alias("mrr_levels"),
        )
    )
    paid = (
        unique_payments(revenue, "customer_id", "event_date", "amount", "ingested_at")
        .groupBy("customer_id", known_from(F.col("event_date"), utc_date("ingested_at")))
        .agg(F.sum("amount").alias("paid"), F.max("event_date").alias("last_paid"))
    )
    rows = active_at_month_ends(customers, first_month, last_month, as_of)
    for part in (changes, paid):
        rows = rows.unionByName(part.where(F.col("month") <= F.lit(last_month)), allowMissingColumns=True)
    # Ordered by month alone, the window takes in all rows up to the end of the month.
    known = Window.partitionBy("customer_id").orderBy("month")
    totals = {c: F.sum(c).over(known) for c in ("changes", "mrr_sum", "mrr_levels", "paid")}
    rows = rows.withColumns(totals | {"last_paid": F.max("last_paid").over(known)})
    return rows.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date",
        "customer_id",
        F.floor(F.datediff("snapshot_date", "signup_date") / 30).cast("int").alias("tenure_months"),
        plan_rank().alias("plan_numeric"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("plan_change_count"),
        F.coalesce(ratio(F.col("mrr_sum"), F.col("mrr_levels")), F.lit(0.0)).alias("avg_mrr"),
        F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.datediff("snapshot_date", "last_paid"), F.lit(0)).alias("days_since_last_payment"),
        "churned_next_90",
    )


def churn_signals(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    window: int = 90,
    payment_window: int = 30,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Churn after a downgrade, upgrade, refund or missed payment against churn without it, per tier.

    Each event marks the month ends it falls shortly before, three at most.  The marks are reduced to one
    row per account and month end before they meet the accounts.
    """

    def marks(events: DataFrame, kinds: dict[str, int]) -> DataFrame:
        reach = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.col("event_type")]
        first = month_start("event_date")
        months = F.sequence(first, month_start(F.date_add("event_date", reach - 1)), F.expr("INTERVAL 1 MONTH"))
        return (
            events.where(F.col("event_type").isin(*kinds))
            .select("customer_id", "event_type", "event_date", reach.alias("reach"), F.explode(months).alias("month"))
            .where(F.datediff(F.last_day("month"), "event_date") < F.col("reach"))
            .select("customer_id", F.last_day("month").alias("snapshot_date"), "event_type")
        )

    seen = marks(subscriptions, {"downgrade": window, "upgrade": window}).union(
        marks(revenue, {"refund": window, "payment": payment_window})
    )
    kinds = ("downgrade", "upgrade", "refund", "payment")
    seen = seen.groupBy("customer_id", "snapshot_date").agg(*[F.bool_or(F.col("event_type") == k).alias(k) for k in kinds])
    cases = active_at_month_ends(customers, as_of=as_of).where(F.col("churned_next_90").isNotNull())
    cases = cases.join(seen, ["customer_id", "snapshot_date"], "left").select(
        "plan_tier",
        (F.col("churned_next_90") == 1).alias("churned"),
        *[F.coalesce(k, F.lit(False)).alias(k) for k in kinds[:3]],
        (~F.coalesce("payment", F.lit(False))).alias("missed_payment"),
    )
    counts = cases.groupBy("plan_tier").agg(
        *[
            F.struct(
                F.lit(s).alias("signal"),
                F.count_if(F.col(s)).alias("cases_with"),
                F.count_if(F.col(s) & F.col("churned")).alias("lost_with"),
                F.count_if(~F.col(s)).alias("cases_without"),
                F.count_if(~F.col(s) & F.col("churned")).alias("lost_without"),
            ).alias(s)
            for s in SIGNALS
        ]
    )
    churn_with, churn_without = (ratio(F.col(f"lost_{s}"), F.col(f"cases_{s}")) for s in ("with", "without"))
    return counts.select("plan_tier", F.inline(F.array(*SIGNALS))).select(
        "signal",
        "plan_tier",
        "cases_with",
        churn_with.alias("churn_with"),
        "cases_without",
        churn_without.alias("churn_without"),
        ratio(churn_with, churn_without).alias("lift"),
    )


def observed_ages(customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """(customer_id, plan_tier, age, lost): months each account was observed for, and whether it was lost then.

    Left out are accounts that signed up after ``as_of``, were lost before they signed up, or are flagged
    as churned without a date.
    """
    day = as_date(as_of)
    lost = F.coalesce(recorded_churn_date() <= day, F.lit(False))
    return (
        customers.where((F.col("is_churned") != 1) | F.col("churn_date").isNotNull())
        .where((F.col("signup_date") <= day) & (~lost | (F.col("churn_date") >= F.col("signup_date"))))
        .select(
            "customer_id",
            "plan_tier",
            calendar_months("signup_date", F.when(lost, F.col("churn_date")).otherwise(day)).alias("age"),
            lost.alias("lost"),
        )
    )


def churn_survival_curve(customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier estimate per tier: the share of accounts that survive each month since signup.

    Accounts still active count among those at risk only up to their present age.
    """
    ages = observed_ages(customers, as_of).groupBy("plan_tier", "age").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("lost"))
    # From here on there is one row per tier and age.  Ages nobody has follow from the next higher one.
    up = Window.partitionBy("plan_tier").orderBy("age")
    older = Window.partitionBy("plan_tier").orderBy(F.desc("age"))
    from_age = F.coalesce(F.lag("age").over(up) + 1, F.lit(0))
    curve = ages.select("plan_tier", "age", "lost", F.sum("n").over(older).alias("at_risk"), from_age.alias("from_age")).select(
        "plan_tier",
        F.explode(F.sequence("from_age", "age")).alias("months_since_signup"),
        "at_risk",
        F.col("lost").alias("lost_at_age"),
        "age",
    )
    curve = curve.withColumn("lost", F.when(F.col("age") == F.col("months_since_signup"), F.col("lost_at_age")).otherwise(F.lit(0)))
    by_month = Window.partitionBy("plan_tier").orderBy("months_since_signup")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_month)
    return curve.select("plan_tier", "months_since_signup", "at_risk", F.col("lost").cast("long").alias("lost"), survival.alias("survival"))


def ltv_forecast(
    customers: DataFrame,
    subscriptions: DataFrame,
    revenue: DataFrame,
    months: int = 12,
    as_of: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """What each active account has paid, and what it may pay in the next ``months`` months.

    The current MRR is weighted by the chance of staying, which comes from the loss rates of the account's
    tier at the ages it will reach.  Beyond the highest age on record the tier's mean rate holds.
    """
    day = as_date(as_of)
    rate = F.col("lost") / F.col("at_risk")
    tiers = churn_survival_curve(customers, as_of).groupBy("plan_tier").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("months_since_signup", rate.alias("rate")))), lambda r: r["rate"]).alias("rates"),
        (F.sum("lost") / F.sum("at_risk")).alias("mean_rate"),
    )

    def next_month(so_far: Column, k: Column) -> Column:
        stay = so_far["stay"] * (1 - F.coalesce(F.get("rates", F.col("age") + k), F.col("mean_rate")))
        return F.struct(stay.alias("stay"), (so_far["total"] + stay).alias("total"))

    start = F.struct(F.lit(1.0).alias("stay"), F.lit(0.0).alias("total"))
    ahead = tiers.select("plan_tier", "rates", "mean_rate", F.explode(F.sequence(F.lit(0), F.size("rates") - 1)).alias("age"))
    ahead = ahead.select(F.col("plan_tier").alias("tier"), F.col("age").alias("at_age"), F.aggregate(F.sequence(F.lit(1), F.lit(months)), start, next_month).alias("ahead"))
    paid = account_revenue(revenue.where(F.col("event_date") <= day)).select("customer_id", "total_revenue")
    mrr = account_current_mrr(subscriptions.where(F.col("event_date") <= day)).select("customer_id", "current_mrr")
    active = observed_ages(customers, as_of).where(~F.col("lost"))
    expected = F.col("current_mrr").cast("double") * F.col("ahead.total")
    return (
        active.join(ahead, F.col("plan_tier").eqNullSafe(F.col("tier")) & (F.col("age") == F.col("at_age")))
        .join(mrr, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .withColumn("current_mrr", F.coalesce("current_mrr", F.lit(0)).cast("decimal(18,2)"))
        .withColumn("paid_revenue", F.coalesce("total_revenue", F.lit(0)).cast("decimal(28,2)"))
        .select(
            "customer_id",
            "plan_tier",
            "current_mrr",
            F.col("ahead.stay").alias("retention_12m"),
            expected.alias("expected_revenue"),
            "paid_revenue",
            (F.col("paid_revenue").cast("double") + expected).alias("forecast_ltv"),
        )
    )


def _labelled(snapshots: DataFrame, train_until: dt.date) -> DataFrame:
    later = (F.col("snapshot_date") > F.lit(train_until)).cast("int")
    return snapshots.select("customer_id", F.col("churned_next_90").alias("is_churned"), later.alias("is_test"), *FEATURES)


def fit_churn_forecast(snapshots: DataFrame, train_until: dt.date, c: float = 1.0) -> ChurnModel:
    """The churn model's logistic regression, fitted on the outcomes of month ends up to ``train_until``."""
    rows = _labelled(snapshots, train_until)
    scaler = fit_scaler(rows, F.col("is_test"))
    return fit_churn_model(standardize(rows, scaler, F.col("is_test")), scaler, c)


def churn_probabilities(model: ChurnModel, snapshots: DataFrame) -> DataFrame:
    """Probability of churn within the horizon for every snapshot row, beside its outcome where known."""
    scored = snapshots.withColumns({f"z_{f}": model.scaler.z(f) for f in FEATURES})
    return scored.select("snapshot_date", "customer_id", model.probability().alias("churn_probability"), "churned_next_90")


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row on forecasts with known outcomes: accounts, churned ones, mean forecast, log-loss and AUC.

    AUC is the chance that a churned account has a higher forecast than one that stayed; it is null
    unless there are both.
    """
    known = forecast.where(F.col("churned_next_90").isNotNull())
    y, p = F.col("churned_next_90"), F.col("churn_probability")
    # A forecast of exactly 0 or 1 that fails would cost infinitely much.
    bounded = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    report = known.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(y == 1).alias("churned"),
        F.avg(p).alias("mean_probability"),
        F.avg(-F.log(F.when(y == 1, bounded).otherwise(1 - bounded))).alias("log_loss"),
    )
    counts = report.first()
    auc = None
    if 0 < counts["churned"] < counts["accounts"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(known.withColumn("label", y.cast("double")))
    return forecast.sparkSession.createDataFrame([(*counts, auc)], "accounts long, churned long, mean_probability double, log_loss double, auc double")
