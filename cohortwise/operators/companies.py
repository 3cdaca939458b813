"""Companies behind accounts: accounts that belong together although their names are written differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions import recorded_churn_date
from cohortwise.operators.accounts import account_revenue

#: Legal forms that may end a company's name.
LEGAL_FORMS = ("Inc.", "LLC", "Ltd", "GmbH", "S.A.", "AB", "Pty Ltd", "K.K.", "B.V.")


def company_key(name: Column) -> Column:
    """The name without its legal form, in lower case and with single spaces; null for blank names."""
    spaced = F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))
    # The search finds the leftmost start, so the longest form that fits goes.
    forms = "|".join(form.lower().replace(".", r"\.") for form in LEGAL_FORMS)
    return F.nullif(F.regexp_replace(spaced, rf" (?:{forms})\z", ""), F.lit(""))


def company_accounts(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Companies with several accounts: how many, how many lost, how many replaced a lost one, joint revenue.

    An account is a replacement if it signed up after another account of its company had churned.  Signups
    and losses are counted per company and day first, so a window over a company is bounded by the
    calendar, however many accounts it has.
    """
    churn, signup = recorded_churn_date(), F.col("signup_date")
    lost_before = F.coalesce(churn < signup, F.lit(False))
    zero = F.lit(0)
    joined = F.struct(
        signup.alias("day"),
        F.lit(1).alias("accounts"),
        lost_before.cast("int").alias("lost_before"),
        (F.col("is_churned") == 1).cast("int").alias("lost"),
        zero.alias("losses"),
        F.coalesce("total_revenue", zero).cast("decimal(28,2)").alias("revenue"),
        F.struct("customer_id", "company_name").alias("first"),
    )
    left = F.struct(churn.alias("day"), *[zero.alias(c) for c in ("accounts", "lost_before", "lost")], F.lit(1).alias("losses"), zero.cast("decimal(28,2)").alias("revenue"), F.struct("customer_id", "company_name").alias("first"))
    events = (
        customers.withColumn("company", company_key(F.col("company_name")))
        .where(F.col("company").isNotNull())
        .join(account_revenue(revenue).select("customer_id", "total_revenue"), "customer_id", "left")
        .select("company", F.inline(F.when(churn.isNotNull(), F.array(joined, left)).otherwise(F.array(joined))))
    )
    sums = ("accounts", "lost_before", "lost", "losses", "revenue")
    days = events.groupBy("company", "day").agg(*[F.sum(c).alias(c) for c in sums], F.min("first").alias("first"))
    earlier = Window.partitionBy("company").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    losses = F.coalesce(F.sum("losses").over(earlier), zero)
    # An account with a churn date before its own signup must not count as its own predecessor.
    replacing = F.when(losses >= 2, F.col("accounts")).when(losses == 1, F.col("accounts") - F.col("lost_before")).otherwise(zero)
    return (
        days.withColumn("replacing", replacing)
        .groupBy("company")
        .agg(F.min("first").alias("first"), *[F.sum(c).alias(c) for c in ("accounts", "lost", "replacing", "revenue")])
        .where(F.col("accounts") >= 2)
        .select(
            F.col("first.customer_id").alias("first_customer_id"),
            F.col("first.company_name").alias("company_name"),
            "accounts",
            F.col("lost").alias("lost_accounts"),
            F.col("replacing").alias("replacement_accounts"),
            F.col("revenue").cast("decimal(28,2)").alias("total_revenue"),
        )
    )
