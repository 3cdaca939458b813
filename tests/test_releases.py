"""Tables published as a whole: readers see the former release or the new one, never a mix or a part."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortwise import jobs
from cohortwise.operators import churn_model as cm
from cohortwise.plans import churn_scoring, dashboard, releases
from cohortwise.sources import read_tables
from tests.conftest import data_dir


def values(spark, target):
    return {name: sorted(r[0] for r in df.collect()) for name, df in releases.read_release(spark, target).items()}


def test_readers_switch_to_all_tables_at_once(spark, scratch):
    assert releases.read_release(spark, scratch) == {}
    first = releases.write_release(spark, scratch, {"a": spark.range(3), "b": spark.range(2)})
    assert values(spark, scratch) == {}
    first.publish()
    held = releases.read_release(spark, scratch)["a"]
    second = releases.write_release(spark, scratch, {"a": spark.range(5), "b": spark.range(0)})
    assert values(spark, scratch) == {"a": [0, 1, 2], "b": [0, 1]}
    second.publish()
    assert values(spark, scratch) == {"a": [0, 1, 2, 3, 4], "b": []}
    assert held.count() == 3


def test_a_write_that_breaks_leaves_the_former_release(spark, scratch):
    releases.write_release(spark, scratch, {"a": spark.range(3), "b": spark.range(2)}).publish()
    before = sorted(os.listdir(scratch))
    broken = spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        releases.write_release(spark, scratch, {"a": spark.range(9), "b": broken})
    assert values(spark, scratch) == {"a": [0, 1, 2], "b": [0, 1]}
    assert sorted(os.listdir(scratch)) == before


def test_scores_stay_whole_when_the_write_breaks(spark, scratch):
    customers = read_tables(spark, data_dir("sf0.001")).customers
    score = F.pmod("customer_id", F.lit(100)).cast("int")
    bands = cm.risk_bands(customers.select("customer_id", score.alias("churn_risk_score")))
    churn_scoring.write_risk_scores(spark, bands, customers, scratch)
    before = sorted(map(tuple, releases.read_release(spark, scratch)["scores"].collect()))
    assert len(before) == customers.count()
    stop = F.when(F.col("customer_id") % 7 == 3, F.raise_error(F.lit("stop")).cast("string")).otherwise(F.col("risk_band"))
    with pytest.raises(Exception, match="stop"):
        churn_scoring.write_risk_scores(spark, bands.withColumn("risk_band", stop), customers, scratch)
    assert sorted(map(tuple, releases.read_release(spark, scratch)["scores"].collect())) == before


def test_dashboard_release_counts_rows_of_each_data_set(spark, scratch):
    base = data_dir("odd")
    found = {(r["dataset"], r["plan_tier"]): r["row_count"] for r in jobs.dashboard_release(spark, base, work_dir=scratch).collect()}
    expected = {
        (name, r["plan_tier"]): r["count"]
        for name in ("cohort_retention", "unit_economics", "attribution_comparison", "value_at_risk")
        for r in getattr(jobs, name)(spark, base).groupBy("plan_tier").count().collect()
    }
    assert found == expected
    assert sum(n for (name, _), n in found.items() if name == "value_at_risk") == read_tables(spark, base).customers.count()
    assert all(n % 19 == 0 for (name, _), n in found.items() if name == "cohort_retention")
    assert set(releases.read_release(spark, scratch)) == {name for name, _ in found}


def test_dashboard_release_that_stops_midway_changes_nothing(spark, scratch, monkeypatch):
    tables = read_tables(spark, data_dir("sf0.001"))
    dashboard.publish_dashboard(spark, tables, scratch)
    before = {name: df.count() for name, df in releases.read_release(spark, scratch).items()}
    monkeypatch.setattr(dashboard, "unit_economics", lambda *_: spark.range(1).select(F.raise_error(F.lit("stop")).alias("plan_tier")))
    with pytest.raises(Exception, match="stop"):
        dashboard.publish_dashboard(spark, tables, scratch)
    assert {name: df.count() for name, df in releases.read_release(spark, scratch).items()} == before


def test_a_fit_is_kept_until_the_input_files_change(spark, scratch, monkeypatch):
    base, store = f"{scratch}/tables", f"{scratch}/fits"
    os.makedirs(base)
    for name in ("customers", "subscriptions", "revenue_events"):
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", f"{base}/{name}.parquet")
    features, model = churn_scoring.stored_fit(spark, base, store)
    fits = []
    fit = churn_scoring.fit
    monkeypatch.setattr(churn_scoring, "fit", lambda *a: fits.append(1) or fit(*a))
    # Nothing is kept in memory, so another session finds the same.
    again, same = churn_scoring.stored_fit(spark.newSession(), base, store)
    assert same == model and again.count() == features.count() and not fits
    os.utime(f"{base}/customers.parquet", (1, 1))
    assert churn_scoring.stored_fit(spark, base, store)[1].coefficients == pytest.approx(model.coefficients)
    assert fits == [1]
