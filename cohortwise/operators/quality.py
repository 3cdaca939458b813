"""Load checks and data-quality reports over the input tables and the score table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_TIERS = ("Starter", "Growth", "Enterprise")


def _long_form(one_row: DataFrame, table: str, checks: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("check_name"),
                F.col(c).cast("long").alias("violations"),
            )
            for c in checks
        ]
    )
    return one_row.select(F.inline(rows))


def table_counts(
    customers: DataFrame, subscriptions: DataFrame, touchpoints: DataFrame, revenue: DataFrame
) -> DataFrame:
    """One row: stored rows per input table, copies and nulls included.

    The four scans carry no columns, only a table tag, and meet in one
    aggregation, so the row counts come from a single job.
    """
    names = ["customer_count", "subscription_count", "touchpoint_count", "revenue_count"]
    tagged = None
    for name, df in zip(names, [customers, subscriptions, touchpoints, revenue]):
        part = df.select(F.lit(name).alias("t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[F.count_if(F.col("t") == n).alias(n) for n in names])


def _event_checks(df: DataFrame, table: str, key: str, measure: str, customers: DataFrame) -> DataFrame:
    """repeated_key, null_customer, unknown_customer and null_measure of one event table."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("customer_id").alias("customer_id"),
        F.first(measure, ignorenulls=False).alias("measure"),
    )
    known = customers.select("customer_id", F.lit(True).alias("known"))
    checked = per_key.join(known, "customer_id", "left")
    agg = checked.agg(
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_key"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("known").isNull()).alias("unknown_customer"),
        F.count_if(F.col("measure").isNull()).alias("null_measure"),
    ).fillna(0)
    return _long_form(agg, table, ["repeated_key", "null_customer", "unknown_customer", "null_measure"])


def input_quality_report(
    customers: DataFrame, subscriptions: DataFrame, touchpoints: DataFrame, revenue: DataFrame
) -> DataFrame:
    """One row per (table, check) with its violation count, zeros included.

    Checks other than ``repeated_key`` count distinct keys: event rows are
    first reduced to one row per key (copies counted), then joined to the
    known accounts.
    """
    c = customers.agg(
        F.count_if((F.col("is_churned") == 1) & F.col("churn_date").isNull()).alias("flag_without_date"),
        F.count_if((F.col("is_churned") == 0) & F.col("churn_date").isNotNull()).alias("date_without_flag"),
        F.count_if(F.col("churn_date") < F.col("signup_date")).alias("churn_before_signup"),
        F.count_if(~F.coalesce(F.col("plan_tier").isin(*KNOWN_TIERS), F.lit(False))).alias("unknown_plan_tier"),
    )
    parts = [
        _long_form(
            c, "customers", ["flag_without_date", "date_without_flag", "churn_before_signup", "unknown_plan_tier"]
        ),
        _event_checks(subscriptions, "subscriptions", "subscription_id", "mrr_amount", customers),
        _event_checks(touchpoints, "marketing_touchpoints", "touchpoint_id", "cost", customers),
        _event_checks(revenue, "revenue_events", "event_id", "amount", customers),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_scores(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """The score table's constraints as violation counts: unique, complete, known ``customer_id``."""
    cols = scores.columns
    dup = scores.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_customer_id")
    )
    nulls = scores.agg(
        F.count_if(F.greatest(*[F.col(c).isNull() for c in cols])).alias("null_values")
    )
    unknown = scores.join(customers.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_customer_id")
    )
    return (
        _long_form(dup, "churn_risk_scores", ["duplicate_customer_id"])
        .unionByName(_long_form(nulls, "churn_risk_scores", ["null_values"]))
        .unionByName(_long_form(unknown, "churn_risk_scores", ["unknown_customer_id"]))
        .select(F.col("check_name").alias("check"), "violations")
    )
