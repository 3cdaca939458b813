"""Streams and loads survive stops and reruns: results equal one pass over the whole table."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwise import jobs
from cohortwise.oracles import oracle_sql
from cohortwise.plans import loading
from cohortwise.sources import read_table
from cohortwise.streaming import jobs as streams
from tests.compare import assert_matches_sql, duck_for, duck_types
from tests.conftest import data_dir

SQL = oracle_sql()


def split_by_arrival(table_file: str, folder: str, parts: int, shuffle_seed: int | None = None):
    """Write the table as ``parts`` files in arrival order, plus a copy of some early rows in the last file."""
    table = pq.read_table(table_file)
    if shuffle_seed is None:
        table = table.sort_by("ingested_at") if "ingested_at" in table.column_names else table
    else:
        import numpy as np

        table = table.take(np.random.default_rng(shuffle_seed).permutation(table.num_rows))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, table.slice(0, 25)])
        files.append((f"{folder}/part-{i:03d}.parquet", chunk))
    return files


def write_files(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


STREAMS = [
    ("stream_touchpoint_ingest", "marketing_touchpoints", streams.run_touchpoint_ingest, streams.touchpoint_ingest_result),
    ("stream_daily_revenue", "revenue_events", streams.run_daily_revenue, streams.daily_revenue_result),
    ("stream_channel_spend_daily", "marketing_touchpoints", streams.run_channel_spend_daily, streams.channel_spend_daily_result),
    ("stream_first_last_touch", "marketing_touchpoints", streams.run_first_last_touch, streams.first_last_touch_result),
    ("stream_account_mrr", "subscriptions", streams.run_account_mrr, streams.account_mrr_result),
]


@pytest.mark.parametrize("name,table,run,result", STREAMS, ids=[s[0] for s in STREAMS])
@pytest.mark.parametrize("order", [None, 7], ids=["arrival-order", "shuffled"])
def test_stream_resumes_from_checkpoint(spark, scratch, name, table, run, result, order):
    base = data_dir("odd")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = split_by_arrival(f"{base}/{table}.parquet", source, 4, order)
    work = os.path.join(scratch, "work")
    write_files(files[:2])
    run(spark, source, work, max_files_per_trigger=1)
    write_files(files[2:])
    run(spark, source, work, max_files_per_trigger=1)
    run(spark, source, work, max_files_per_trigger=1)
    assert_matches_sql(result(spark, work), SQL[name], base)


@pytest.mark.parametrize("name,table,run,result", STREAMS, ids=[s[0] for s in STREAMS])
def test_stream_without_files_yet_gives_an_empty_result(spark, scratch, name, table, run, result):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    run(spark, source, os.path.join(scratch, "work"))
    found = result(spark, os.path.join(scratch, "work"))
    assert found.count() == 0
    assert found.dtypes == duck_types(duck_for(data_dir("odd")), SQL[name])


def test_load_rerun_adds_nothing(spark, scratch):
    base = data_dir("odd")
    first = {r["table_name"]: r for r in loading.load_input_tables(spark, base, scratch).collect()}
    again = {r["table_name"]: r for r in loading.load_input_tables(spark, base, scratch).collect()}
    assert first == again
    for table, row in first.items():
        assert row["rows_read"] == row["repeats_dropped"] + row["rows_quarantined"] + row["rows_loaded"]
        loaded = spark.read.parquet(f"{scratch}/{table}")
        assert loaded.count() == row["rows_loaded"]
    assert_matches_sql(
        spark.createDataFrame(list(first.values())), SQL["load_input_tables"], base
    )


def test_incremental_load_runs_and_reruns(spark, scratch):
    base = data_dir("odd")
    source = read_table(spark, base, "revenue_events")
    cutoffs = loading.arrival_cutoffs(source, 5)
    for cutoff in cutoffs[:3]:
        loading.incremental_revenue_load(spark, source, scratch, cutoff)
    # A rerun of the last window (as after a stop before its commit) writes nothing twice.
    loading.incremental_revenue_load(spark, source, scratch, cutoffs[2])
    for cutoff in cutoffs[3:]:
        loading.incremental_revenue_load(spark, source, scratch, cutoff)
    out = spark.read.parquet(f"{scratch}/revenue_events")
    assert_matches_sql(out, SQL["incremental_revenue_load"], base, key_len=1)


def test_upsert_merges_batches_once(spark, scratch):
    base = data_dir("odd")
    source = read_table(spark, base, "revenue_events")
    cutoffs = loading.arrival_cutoffs(source, 4)
    loading.upsert_customer_ltv(spark, source, scratch, 1, cutoffs[0])
    loading.upsert_customer_ltv(spark, source, scratch, 2, cutoffs[1])
    loading.upsert_customer_ltv(spark, source, scratch, 2, cutoffs[1])
    loading.upsert_customer_ltv(spark, source, scratch, 3, cutoffs[2])
    loading.upsert_customer_ltv(spark, source, scratch, 4, cutoffs[3])
    assert_matches_sql(loading.current_customer_ltv(spark, scratch), SQL["upsert_customer_ltv"], base, key_len=1)


def test_a_batch_writes_only_its_own_accounts(spark, scratch):
    source = read_table(spark, data_dir("sf0.001"), "revenue_events").where("customer_id is not null")
    cutoffs = loading.arrival_cutoffs(source, 60)
    for number, cutoff in enumerate([cutoffs[-4], *cutoffs[-3:]], start=1):
        loading.upsert_customer_ltv(spark, source, scratch, number, cutoff, merge_every=3)
    written = {f.split("-")[0] + f.split("-")[1]: spark.read.parquet(f"{scratch}/customer_ltv/{f}").count() for f in os.listdir(f"{scratch}/customer_ltv")}
    late = source.where(F.unix_micros("ingested_at") > cutoffs[-2]).select("customer_id").distinct().count()
    assert set(written) == {"batch1", "batch2", "batch3", "merged3", "batch4"}
    assert written["batch4"] == late < written["merged3"] / 2
    expected = source.distinct().groupBy("customer_id").agg(F.sum("amount").cast("decimal(28,2)"), F.count("*"), F.max("event_date"))
    assert sorted(map(tuple, loading.current_customer_ltv(spark, scratch).collect())) == sorted(map(tuple, expected.collect()))


def test_load_of_an_empty_table(spark, scratch):
    source = read_table(spark, data_dir("odd"), "revenue_events").limit(0)
    for _ in range(2):
        assert loading.load_table(spark, source, "revenue_events", scratch) == loading.LoadCounts("revenue_events", 0, 0, 0, 0)
    assert spark.read.parquet(f"{scratch}/revenue_events").count() == 0


def test_incremental_load_after_a_stop_before_commit(spark, scratch):
    base = data_dir("odd")
    source = read_table(spark, base, "revenue_events")
    cutoffs = loading.arrival_cutoffs(source, 3)
    loading.incremental_revenue_load(spark, source, scratch, cutoffs[0])
    # Stand in for a run that wrote part of its window and stopped before committing the mark.
    window = source.where(F.unix_micros("ingested_at").between(cutoffs[0] + 1, cutoffs[1]))
    window.dropDuplicates(["event_id"]).limit(500).write.mode("append").parquet(f"{scratch}/revenue_events")
    for cutoff in cutoffs[1:]:
        loading.incremental_revenue_load(spark, source, scratch, cutoff)
    out = spark.read.parquet(f"{scratch}/revenue_events")
    assert_matches_sql(out, SQL["incremental_revenue_load"], base, key_len=1)


@pytest.mark.parametrize("name", ["incremental_revenue_load", "upsert_customer_ltv", "stream_daily_revenue"])
def test_published_job_goes_on_in_its_work_dir(spark, scratch, name):
    base, source, work = data_dir("odd"), os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    folder = f"{source}/revenue_events.parquet"
    os.makedirs(folder)
    table = pq.read_table(f"{base}/revenue_events.parquet")
    arrived = table["ingested_at"].to_numpy()
    early = arrived <= np.sort(arrived)[len(arrived) // 2]
    pq.write_table(table.filter(early), f"{folder}/part-0.parquet")
    getattr(jobs, name)(spark, source, work_dir=work)
    before = {os.path.join(d, f) for d, _, files in os.walk(work) for f in files if f.startswith("part-")}
    pq.write_table(table.filter(~early), f"{folder}/part-1.parquet")
    result = getattr(jobs, name)(spark, source, work_dir=work)
    assert all(os.path.exists(f) for f in before)
    assert_matches_sql(result, SQL[name], base, key_len=0 if name.startswith("stream") else 1)


def test_incremental_load_of_an_empty_table(spark, scratch):
    source = read_table(spark, data_dir("odd"), "revenue_events")
    source.limit(0).write.parquet(f"{scratch}/tables/revenue_events.parquet")
    found = jobs.incremental_revenue_load(spark, f"{scratch}/tables", work_dir=f"{scratch}/work")
    assert found.schema == source.schema and found.count() == 0


def test_cutoffs_hold_in_the_hour_that_summer_time_repeats(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # Made-up payments, one every ten minutes around the end of summer time on 2023-11-05.
        rows = spark.range(16).selectExpr(
            "id AS event_id", "id % 3 AS customer_id", "DATE'2023-11-05' AS event_date", "'payment' AS event_type",
            "CAST(10 AS DECIMAL(18,2)) AS amount", "timestamp_seconds(1699160400 + id * 600) AS ingested_at",
        )
        for batch, cutoff in enumerate(loading.arrival_cutoffs(rows, 4), start=1):
            loading.incremental_revenue_load(spark, rows, f"{scratch}/load", cutoff)
            loading.upsert_customer_ltv(spark, rows, f"{scratch}/merge", batch, cutoff)
        assert spark.read.parquet(f"{scratch}/load/revenue_events").count() == 16
        assert loading.current_customer_ltv(spark, f"{scratch}/merge").agg(F.sum("payment_count")).first()[0] == 16
    finally:
        monkeypatch.undo()
        time.tzset()


def test_set_aside_rows_are_exactly_the_late_and_unusable_ones(spark, scratch):
    base = data_dir("odd")
    con = duck_for(base)
    work = os.path.join(scratch, "revenue")
    streams.run_daily_revenue(spark, f"{base}/revenue_events.parquet", work)
    late = spark.read.parquet(f"{work}/late_rows").select("event_id")
    expected_late = {
        r[0]
        for r in con.execute(
            "SELECT DISTINCT event_id FROM revenue_events "
            "WHERE ingested_at > timezone('UTC', CAST(event_date AS TIMESTAMP)) + INTERVAL 30 DAY"
        ).fetchall()
    }
    got_late = [r[0] for r in late.collect()]
    assert len(got_late) == len(set(got_late)) and set(got_late) == expected_late

    work = os.path.join(scratch, "touches")
    streams.run_touchpoint_ingest(spark, f"{base}/marketing_touchpoints.parquet", work)
    quarantine = {(r["touchpoint_id"], r["failed_rule"]) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    expected = set(
        con.execute(
            """
            SELECT DISTINCT touchpoint_id,
                   CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                        WHEN channel IS NULL THEN 'null_channel' ELSE 'null_cost' END
            FROM marketing_touchpoints
            WHERE customer_id IS NULL OR channel IS NULL OR cost IS NULL
            """
        ).fetchall()
    )
    assert quarantine == expected
