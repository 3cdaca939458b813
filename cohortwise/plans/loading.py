"""Restartable loads: typed load with quarantine, incremental payments by arrival, per-account merge.

All three are idempotent: the typed load and the incremental load find rows
already present in the target by a join on the key, and the merge counts only
batches that were committed, so a run that stopped midway is simply run again.  Commit marks are small Parquet tables written
after the data they describe.  Arrival times are handed around as whole
microseconds since 1970, which no time zone of the Python process can shift.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType, TimestampType

from cohortwise.operators.accounts import account_revenue
from cohortwise.plans.storage import exists, read_if_exists, run_id
from cohortwise.sources import unique_payments
from cohortwise.sources.schemas import KEYS, SCHEMAS
from cohortwise.sources.tables import check_schema, table_path

#: Tables whose rows must name an account to be loaded.
NEEDS_ACCOUNT = ("subscriptions", "marketing_touchpoints", "revenue_events")


@dataclass(frozen=True)
class LoadCounts:
    table_name: str
    rows_read: int
    repeats_dropped: int
    rows_quarantined: int
    rows_loaded: int


def _needed(table: str) -> list[str]:
    """Columns that a row must have to be loaded."""
    return [KEYS[table], *(["customer_id"] if table in NEEDS_ACCOUNT else [])]


def _failed_rule(table: str) -> F.Column:
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in _needed(table)])


def load_table(spark: SparkSession, source: DataFrame, table: str, target: str) -> LoadCounts:
    """Load one table: drop repeated keys, quarantine unusable rows, append the rest once.

    Rows are counted while the accepted ones are written, keys the target
    already holds left out.  The count is the last step before the write, where
    a repeated task counts only once.  Unusable rows are known by their nulls,
    so a filtered read of the source finds them again.
    """
    key = KEYS[table]
    cols = [f.name for f in SCHEMAS[table].fields]

    def classified(rows: DataFrame) -> DataFrame:
        # Rows repeating a key are copies, so grouping by the whole row keeps one per key.
        once = rows.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        no_key = rows.where(F.col(key).isNull()).select(*cols, F.lit(1).cast("long").alias("_copies"))
        return once.unionByName(no_key).withColumn("_rule", _failed_rule(table))

    root = target.rstrip("/")
    dest = f"{root}/{table}"
    held = read_if_exists(spark, dest, SCHEMAS[table]).select(key, F.lit(True).alias("_held"))
    counted = Observation()
    rows = classified(source).join(held, key, "left").observe(
        counted,
        F.sum("_copies").alias("read"),
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("_rule").isNotNull()).alias("quarantined"),
    )
    rows.where(F.col("_rule").isNull() & F.col("_held").isNull()).select(*cols).write.mode("append").parquet(dest)
    unusable = classified(source.where(reduce(or_, [F.col(c).isNull() for c in _needed(table)])))
    unusable.select(*cols, F.col("_rule").alias("failed_rule")).write.mode("overwrite").parquet(f"{root}/_quarantine/{table}")
    read, kept, quarantined = (int(counted.get[name] or 0) for name in ("read", "kept", "quarantined"))
    return LoadCounts(table, read, read - kept, quarantined, kept - quarantined)


def load_input_tables(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Typed load of the five input tables; one report row per table.

    Every schema is checked before anything is written, so a missing column or
    a type mismatch fails the whole load up front.
    """
    sources = {}
    for table in SCHEMAS:
        df = spark.read.parquet(table_path(source_dir, table))
        check_schema(df, table)
        sources[table] = df.select(*[f.name for f in SCHEMAS[table].fields])
    # The five loads are independent jobs; submitting them from separate threads
    # lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        rows = list(pool.map(lambda item: load_table(spark, item[1], item[0], target), sources.items()))
    return spark.createDataFrame(
        [(r.table_name, r.rows_read, r.repeats_dropped, r.rows_quarantined, r.rows_loaded) for r in rows],
        "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_loaded long",
    )


MARKS = StructType([StructField("run", LongType()), StructField("high_mark", TimestampType())])


def _arrived(df: DataFrame, after: int | None, until: int | None = None) -> DataFrame:
    """Rows that arrived after one time and up to another, both in microseconds."""
    if after is not None:
        df = df.where(F.col("ingested_at") > F.timestamp_micros(F.lit(after)))
    return df if until is None else df.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(until)))


def _commit(spark: SparkSession, path: str, schema: StructType, number: int, until: int) -> None:
    mark = [F.lit(number).cast("long"), F.timestamp_micros(F.lit(until))]
    spark.range(1).select(*[c.alias(name) for c, name in zip(mark, schema.names)]).write.mode("append").parquet(path)


def last_load(spark: SparkSession, target: str) -> tuple[int, int | None]:
    """Number and high mark of the last committed incremental load; 0 and None before the first."""
    marks = read_if_exists(spark, f"{target.rstrip('/')}/_marks", MARKS)
    row = marks.agg(F.max("run"), F.unix_micros(F.max("high_mark"))).first()
    return (row[0] or 0), row[1]


def incremental_revenue_load(
    spark: SparkSession, revenue: DataFrame, target: str, until: int
) -> int:
    """Load the payments that arrived after the last committed high mark, up to ``until``.

    The run appends new event ids only, then commits ``until`` as the new high
    mark.  Copies of an event share every value, ``ingested_at`` included, so
    they always fall in the same window: the only rows already in the target
    that a run can meet are those a stopped attempt of the same window wrote.
    The anti join therefore reads just the target rows of the current window,
    which Parquet statistics let the scan skip to, instead of every loaded id.
    Returns the committed run number.
    """
    root = target.rstrip("/")
    data = f"{root}/revenue_events"
    last_run, high = last_load(spark, root)
    new_rows = unique_payments(_arrived(revenue, high, until))
    if exists(spark, data):
        written = _arrived(spark.read.parquet(data), high, until).select("event_id")
        new_rows = new_rows.join(written, "event_id", "left_anti")
    new_rows.select(*[f.name for f in SCHEMAS["revenue_events"].fields]).write.mode("append").parquet(data)
    _commit(spark, f"{root}/_marks", MARKS, last_run + 1, until)
    return last_run + 1


def arrival_cutoffs(revenue: DataFrame, runs: int, after: int | None = None) -> list[int]:
    """``runs`` high marks splitting the arrival times later than ``after`` evenly; the last is the latest arrival."""
    times = [F.unix_micros(f("ingested_at")) for f in (F.min, F.max)]
    lo, hi = _arrived(revenue, after).agg(*times).first()
    return [] if lo is None else [lo + (hi - lo) * (i + 1) // runs for i in range(runs)]


LTV_STATE = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("total_revenue", DecimalType(28, 2)),
        StructField("payment_count", LongType()),
        StructField("last_event_date", DateType()),
    ]
)
#: One row per written part: a batch's own totals, or (``merged``) those of all batches up to this one.
PARTS = "batch long, high_mark timestamp, folder string, merged boolean"


def _parts(spark: SparkSession, target: str) -> DataFrame:
    return read_if_exists(spark, f"{target.rstrip('/')}/_batches", PARTS)


def current_customer_ltv(spark: SparkSession, target: str) -> DataFrame:
    """The per-account revenue table as of the last committed batch: the latest merged part and the batches since."""
    parts = _parts(spark, target)
    merged = parts.where("merged").agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    open_parts = parts.where((F.col("batch") > merged) | (F.col("merged") & (F.col("batch") == merged)))
    folders = [f"{target.rstrip('/')}/{r['folder']}" for r in open_parts.select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], LTV_STATE)
    totals = [F.sum("total_revenue"), F.sum("payment_count"), F.max("last_event_date")]
    added = spark.read.schema(LTV_STATE).parquet(*folders).groupBy("customer_id")
    return added.agg(*[c.cast(f.dataType).alias(f.name) for c, f in zip(totals, LTV_STATE.fields[1:])])


def last_batch(spark: SparkSession, target: str) -> tuple[int, int | None]:
    """Number and high mark of the last committed merge batch; 0 and None before the first."""
    row = _parts(spark, target).agg(F.max("batch"), F.unix_micros(F.max("high_mark"))).first()
    return (row[0] or 0), row[1]


def upsert_customer_ltv(
    spark: SparkSession, revenue: DataFrame, target: str, batch: int, until: int, merge_every: int = 24
) -> None:
    """Add the payments that arrived up to ``until`` to the per-account table as batch ``batch``.

    Batches are numbered from 1 and applied in order.  A batch that is already
    committed is skipped, so rerunning it changes nothing.  A batch writes the
    totals of its own accounts only, and readers add the batches up; every
    ``merge_every`` batches the sums so far are written as one part, which keeps
    reads short.  A part counts once its mark is there, so a batch that stopped
    midway is simply run again.  Copies of an event share ``ingested_at``, so
    they always fall in the same batch and are counted once by the batch's own
    de-duplication.
    """
    root = target.rstrip("/")
    last, high = last_batch(spark, root)
    if batch <= last:
        return
    if batch != last + 1:
        raise ValueError(f"batch {batch} follows uncommitted batch {last + 1}")

    def write(totals: DataFrame, merged: bool) -> None:
        folder = f"customer_ltv/{'merged' if merged else 'batch'}-{batch}-{run_id()}"
        totals.write.parquet(f"{root}/{folder}")
        mark = [F.lit(batch).cast("long"), F.timestamp_micros(F.lit(until)), F.lit(folder), F.lit(merged)]
        names = ["batch", "high_mark", "folder", "merged"]
        spark.range(0, 1, 1, 1).select(*[c.alias(n) for c, n in zip(mark, names)]).write.mode("append").parquet(f"{root}/_batches")

    write(account_revenue(_arrived(revenue, high, until)), merged=False)
    if batch % merge_every == 0:
        write(current_customer_ltv(spark, root), merged=True)
