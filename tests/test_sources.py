"""Typed reads and writes of the input tables, from files and from the catalog."""

import pytest

from cohortwise.sources import SCHEMAS, read_catalog_tables, read_table, read_tables, write_tables
from cohortwise.sources.tables import SchemaMismatch
from tests.conftest import data_dir


def test_write_then_read_round_trip(spark, scratch):
    tables = read_tables(spark, data_dir("odd"))
    write_tables(tables, scratch)
    again = read_tables(spark, scratch)
    for a, b in zip(
        [tables.customers, tables.subscriptions, tables.touchpoints, tables.revenue, tables.prices],
        [again.customers, again.subscriptions, again.touchpoints, again.revenue, again.prices],
    ):
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_catalog_views_read_with_declared_types(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    views = {
        # The churn flag is stored as a boolean here to check that reads cast it to the declared int.
        "customers": tables.customers.withColumn("is_churned", tables.customers.is_churned == 1),
        "subscriptions": tables.subscriptions,
        "marketing_touchpoints": tables.touchpoints,
        "revenue_events": tables.revenue,
        "plan_prices": tables.prices,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        from_catalog = read_catalog_tables(spark)
        assert [f.dataType for f in from_catalog.customers.schema] == [f.dataType for f in SCHEMAS["customers"]]
        assert from_catalog.customers.exceptAll(tables.customers).count() == 0
        assert from_catalog.touchpoints.count() == tables.touchpoints.count()
    finally:
        for name in views:
            spark.catalog.dropTempView(name)


def test_mismatched_schema_fails_before_reading(spark, scratch):
    bad = read_table(spark, data_dir("sf0.001"), "plan_prices").withColumnRenamed("monthly_price", "price")
    bad.write.parquet(f"{scratch}/plan_prices.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "plan_prices")
