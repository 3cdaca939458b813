"""The data sets behind the dashboard, published together as one release."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise import DEFAULT_AS_OF
from cohortwise.operators.attribution import attribution_comparison
from cohortwise.operators.churn_model import churn_scores, risk_bands, value_at_risk
from cohortwise.operators.economics import unit_economics
from cohortwise.operators.retention import cohort_retention
from cohortwise.plans import churn_scoring
from cohortwise.plans.releases import write_release
from cohortwise.sources import Tables


def _reports(tables: Tables, as_of: dt.date | str) -> dict[str, DataFrame]:
    return {
        "cohort_retention": cohort_retention(tables.customers, as_of),
        "unit_economics": unit_economics(tables.touchpoints, tables.customers, tables.revenue),
        "attribution_comparison": attribution_comparison(tables.touchpoints, tables.customers, tables.revenue),
    }


def refresh_dashboard_views(
    spark: SparkSession, tables: Tables, target: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Write the cohort retention, unit economics and attribution comparison tables and publish them.

    The three become one release under ``target`` and are registered as
    temporary views, so dashboard queries read the written rows instead of
    computing them.  Returns one row per view with its row count.
    """
    draft = write_release(spark, target, {f"vw_{name}": df for name, df in _reports(tables, as_of).items()})
    draft.publish()
    counts = []
    for name, df in draft.tables.items():
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def publish_dashboard(
    spark: SparkSession, tables: Tables, target: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Publish all the dashboard draws as one release under ``target``, risk against lifetime value included.

    ``tables`` are read once at their present state, and the churn model is
    fitted on the same.  Readers see all four data sets of this release or all
    of the former one.  Returns the number of rows per data set and plan tier.
    """
    standardized, model = churn_scoring.fit(tables.customers, tables.subscriptions, tables.revenue, as_of)
    bands = risk_bands(churn_scores(model, standardized))
    at_risk = {"value_at_risk": value_at_risk(tables.customers, tables.revenue, bands)}
    draft = write_release(spark, target, _reports(tables, as_of) | at_risk)
    draft.publish()
    counts = [
        df.groupBy("plan_tier").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "plan_tier", "row_count")
        for name, df in draft.tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
