"""Physical plan shape: no Python in analytic plans, windows only over bounded rows, one scan per table."""

import re

import pytest

from cohortwise import jobs
from cohortwise.oracles import oracle_sql
from tests.conftest import data_dir

ANALYTIC = sorted(
    n for n in oracle_sql()
    if not n.startswith("stream_") and n not in ("load_input_tables", "incremental_revenue_load", "upsert_customer_ltv")
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partition_sizes(df) -> list[int]:
    """Number of partition-by expressions of every window operator in the physical plan."""
    sizes = []

    def walk(node):
        if node.nodeName() == "Window":
            sizes.append(node.partitionSpec().size())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return sizes


@pytest.fixture
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_and_no_global_window(no_aqe, name):
    df = getattr(jobs, name)(no_aqe, data_dir("sf0.001"))
    plan = physical_plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The ledger's truncating fold must run in order; it streams sorted partitions through Arrow batches.
    assert ("MapInArrow" in plan) == (name == "subscription_ledger")
    global_windows = [n for n in window_partition_sizes(df) if n == 0]
    # The only window over all rows ranks the twenty rows left after a top-k limit.
    if name == "top_touch_accounts":
        assert len(global_windows) == 1 and "TakeOrderedAndProject" in plan
    else:
        assert not global_windows


def _scans(plan: str) -> list[str]:
    return sorted(re.findall(r"FileScan parquet \[[^\]]*\].*?/(\w+)\.parquet", plan))


@pytest.mark.parametrize(
    "name",
    [
        "attribution_comparison",
        "attribution_comparison_by_channel",
        "attribution_comparison_rounded",
        "attribution_matrix",
        "attribution_by_signup_month",
        "linear_attribution",
        "single_touch_attribution",
        "time_decay_attribution",
        "time_decay_attribution_rounded",
    ],
)
def test_attribution_reads_each_table_once(no_aqe, name):
    plan = physical_plan(getattr(jobs, name)(no_aqe, data_dir("sf0.001")))
    assert set(_scans(plan)) - {"customers"} == {"marketing_touchpoints", "revenue_events"}
    assert len(_scans(plan)) == (2 if name == "linear_attribution" else 3)


def test_scans_read_only_needed_columns(no_aqe):
    plan = physical_plan(jobs.unit_economics(no_aqe, data_dir("sf0.001")))
    touch_scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*marketing_touchpoints", plan).group(1)
    assert "ingested_at" not in touch_scan and "is_conversion" not in touch_scan


def test_tier_slice_filter_reaches_the_scan(no_aqe):
    plan = physical_plan(jobs.tier_slice_retention(no_aqe, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(plan_tier,Enterprise\)", plan), plan


def test_conversion_flags_are_not_dealt_by_account(no_aqe):
    """One account may have a tenth of all touches, so touches are only ever joined by their own id."""
    plan = physical_plan(jobs.flag_conversion_touch(no_aqe, data_dir("sf0.001")))
    joins = re.findall(r"Join \[([^\]]*)\]", plan)
    assert joins and all("customer_id" not in keys and "touchpoint_id" in keys for keys in joins), joins


def test_dashboard_views_are_published(spark):
    base = data_dir("sf0.001")
    jobs.cohort_retention(spark, base)
    jobs.unit_economics(spark, base)
    jobs.attribution_comparison(spark, base)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"vw_cohort_retention", "vw_unit_economics", "vw_attribution_comparison"} <= names
