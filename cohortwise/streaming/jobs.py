"""The streaming jobs.

Each ``run_*`` function processes what has arrived (``availableNow``) and can
be called again later with the same ``work_dir`` to continue from its
checkpoint; each ``*_result`` function reads the current result.

* touchpoint ingest: de-duplicated touches split into a clean table and a
  quarantine with the failed rule.
* daily revenue and daily channel spend: on-time rows aggregated per day,
  late rows (arrived more than 30 days after midnight UTC of their day) set
  aside.  Each batch writes partial aggregates; the result combines them, so it
  does not depend on batch boundaries.
* first/last touch and current MRR: per-account streaming aggregations whose
  state the engine keeps across batches; each batch writes the accounts it
  changed, and the result takes each account's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from cohortwise.sources.schemas import MARKETING_TOUCHPOINTS, REVENUE_EVENTS, SUBSCRIPTIONS
from cohortwise.streaming.runner import read_batches, read_stream, run_to_end, use_rocksdb_state, write_batch

LATE_AFTER = "INTERVAL 30 DAYS"

#: Per-batch partial rows of the daily revenue stream.
REVENUE_PARTIAL = StructType(
    [
        StructField("event_date", DateType()),
        StructField("event_type", StringType()),
        StructField("customer_id", LongType()),
        StructField("amount", DecimalType(28, 2)),
        StructField("events", LongType()),
    ]
)

#: Per-batch partial rows of the daily channel spend stream.
SPEND_PARTIAL = StructType(
    [
        StructField("touchpoint_date", DateType()),
        StructField("channel", StringType()),
        StructField("touches", LongType()),
        StructField("spend", DecimalType(28, 2)),
    ]
)


def _late(day_col: str) -> F.Column:
    """Arrived more than 30 days after midnight UTC of the row's day, whatever the session time zone."""
    midnight_utc = F.timestamp_seconds(F.unix_date(F.col(day_col)).cast("long") * 86400)
    return F.col("ingested_at") > midnight_utc + F.expr(LATE_AFTER)


def _dirs(work_dir: str) -> tuple[str, str]:
    root = work_dir.rstrip("/")
    return root, f"{root}/_checkpoint"


# ---------------------------------------------------------------- touchpoint ingest


def quarantine_rule() -> F.Column:
    return (
        F.when(F.col("customer_id").isNull(), "null_customer_id")
        .when(F.col("channel").isNull(), "null_channel")
        .when(F.col("cost").isNull(), "null_cost")
    )


def run_touchpoint_ingest(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Stream touches into a clean table and a quarantine, each touchpoint_id once."""
    use_rocksdb_state(spark)
    root, checkpoint = _dirs(work_dir)
    stream = read_stream(spark, source, MARKETING_TOUCHPOINTS, max_files_per_trigger).dropDuplicates(
        ["touchpoint_id"]
    )
    cols = [f.name for f in MARKETING_TOUCHPOINTS.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("failed_rule", quarantine_rule()).persist()
        write_batch(staged.where(F.col("failed_rule").isNull()).select(*cols), f"{root}/clean", batch_id)
        write_batch(staged.where(F.col("failed_rule").isNotNull()), f"{root}/quarantine", batch_id)
        staged.unpersist()

    run_to_end(stream, handle, checkpoint)


def touchpoint_ingest_result(spark: SparkSession, work_dir: str) -> DataFrame:
    cols = [f.name for f in MARKETING_TOUCHPOINTS.fields]
    return read_batches(spark, f"{work_dir.rstrip('/')}/clean", MARKETING_TOUCHPOINTS).select(*cols)


# ---------------------------------------------------------------- daily revenue


def run_daily_revenue(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Stream payments into per-batch partial daily totals; late rows go to a late-rows table."""
    use_rocksdb_state(spark)
    root, checkpoint = _dirs(work_dir)
    stream = read_stream(spark, source, REVENUE_EVENTS, max_files_per_trigger).dropDuplicates(["event_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("late", _late("event_date")).persist()
        write_batch(staged.where("late").drop("late"), f"{root}/late_rows", batch_id)
        partial = (
            staged.where(~F.col("late"))
            .groupBy("event_date", "event_type", "customer_id")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("events"))
        )
        write_batch(partial, f"{root}/partials", batch_id)
        staged.unpersist()

    run_to_end(stream, handle, checkpoint)


def daily_revenue_result(spark: SparkSession, work_dir: str) -> DataFrame:
    partials = read_batches(spark, f"{work_dir.rstrip('/')}/partials", REVENUE_PARTIAL)
    return partials.groupBy("event_date", "event_type").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("events").cast("long").alias("events"),
        F.count_distinct("customer_id").alias("accounts"),
    )


# ---------------------------------------------------------------- daily channel spend


def run_channel_spend_daily(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Stream touches into per-batch partial daily spend per channel; late rows set aside."""
    use_rocksdb_state(spark)
    root, checkpoint = _dirs(work_dir)
    stream = read_stream(spark, source, MARKETING_TOUCHPOINTS, max_files_per_trigger).dropDuplicates(
        ["touchpoint_id"]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("late", _late("touchpoint_date")).persist()
        write_batch(staged.where("late").drop("late"), f"{root}/late_rows", batch_id)
        partial = (
            staged.where(~F.col("late"))
            .groupBy("touchpoint_date", "channel")
            .agg(F.count(F.lit(1)).alias("touches"), F.sum("cost").alias("spend"))
        )
        write_batch(partial, f"{root}/partials", batch_id)
        staged.unpersist()

    run_to_end(stream, handle, checkpoint)


def channel_spend_daily_result(spark: SparkSession, work_dir: str) -> DataFrame:
    partials = read_batches(spark, f"{work_dir.rstrip('/')}/partials", SPEND_PARTIAL)
    return partials.groupBy("touchpoint_date", "channel").agg(
        F.sum("touches").cast("long").alias("touches"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
    )


# ---------------------------------------------------------------- per-account state


def _latest_per_account(updates: DataFrame, cols: list[str]) -> DataFrame:
    """Each account's row from its latest batch: the engine's state after the last update."""
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return updates.groupBy("customer_id").agg(latest.alias("s")).select("customer_id", *[f"s.{c}" for c in cols])


_TOUCH = StructType(
    [
        StructField("touchpoint_date", DateType()),
        StructField("touchpoint_id", LongType()),
        StructField("channel", StringType()),
    ]
)
TOUCH_UPDATES = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("touches", LongType()),
        StructField("first", _TOUCH),
        StructField("last", _TOUCH),
    ]
)
_MRR = StructType(
    [
        StructField("event_date", DateType()),
        StructField("subscription_id", LongType()),
        StructField("mrr_amount", DecimalType(18, 2)),
        StructField("event_type", StringType()),
    ]
)
MRR_UPDATES = StructType(
    [StructField("customer_id", LongType()), StructField("current", _MRR), StructField("changes", LongType())]
)


def run_first_last_touch(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep each account's touch count and first and last touch as touches stream in, late ones included."""
    use_rocksdb_state(spark)
    root, checkpoint = _dirs(work_dir)
    touch = F.struct("touchpoint_date", "touchpoint_id", "channel")
    per_account = (
        read_stream(spark, source, MARKETING_TOUCHPOINTS, max_files_per_trigger)
        .dropDuplicates(["touchpoint_id"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("touches"), F.min(touch).alias("first"), F.max(touch).alias("last"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/updates", batch_id)

    run_to_end(per_account, handle, checkpoint, output_mode="update")


def first_last_touch_result(spark: SparkSession, work_dir: str) -> DataFrame:
    updates = read_batches(spark, f"{work_dir.rstrip('/')}/updates", TOUCH_UPDATES)
    latest = _latest_per_account(updates, ["touches", "first", "last"])
    return latest.select(
        "customer_id",
        "touches",
        F.col("first.touchpoint_id").alias("first_touchpoint_id"),
        F.col("first.channel").alias("first_channel"),
        F.col("first.touchpoint_date").alias("first_touch_date"),
        F.col("last.touchpoint_id").alias("last_touchpoint_id"),
        F.col("last.channel").alias("last_channel"),
        F.col("last.touchpoint_date").alias("last_touch_date"),
    )


def run_account_mrr(
    spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep each account's current MRR row (latest date, then highest id) as changes stream in."""
    use_rocksdb_state(spark)
    root, checkpoint = _dirs(work_dir)
    current = F.max(F.struct("event_date", "subscription_id", "mrr_amount", "event_type"))
    per_account = (
        read_stream(spark, source, SUBSCRIPTIONS, max_files_per_trigger)
        .dropDuplicates(["subscription_id"])
        .where(F.col("mrr_amount").isNotNull())
        .groupBy("customer_id")
        .agg(current.alias("current"), F.count(F.lit(1)).alias("changes"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/updates", batch_id)

    run_to_end(per_account, handle, checkpoint, output_mode="update")


def account_mrr_result(spark: SparkSession, work_dir: str) -> DataFrame:
    updates = read_batches(spark, f"{work_dir.rstrip('/')}/updates", MRR_UPDATES)
    latest = _latest_per_account(updates, ["current", "changes"])
    return latest.select(
        "customer_id",
        F.col("current.mrr_amount").alias("current_mrr"),
        F.col("current.event_date").alias("mrr_event_date"),
        F.col("current.event_type").alias("mrr_event_type"),
        "changes",
    )
