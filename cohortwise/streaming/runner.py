"""Shared plumbing of the streaming jobs: sources, state store and idempotent batch sinks.

Every job reads a table folder (or file) as a file stream, removes repeated
keys with a stateful ``dropDuplicates`` and hands each micro-batch to
``foreachBatch``.  Batch outputs are written under ``batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own earlier
output instead of adding to it; together with the checkpoint this gives
exactly-once results.  State lives in the RocksDB state store so that key
sets far larger than executor memory are fine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cohortwise.plans.storage import exists, path_is_file

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def is_file(spark: SparkSession, path: str) -> bool:
    return path_is_file(spark, path)


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over a table folder, or over one Parquet file (its folder, filtered to the file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output idempotently under its batch id."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def run_to_end(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, batch by batch, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch.
    """
    query: StreamingQuery = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch outputs under ``path`` (with their ``batch_id``), empty before the first batch."""
    if not exists(spark, path):
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))
    return spark.read.parquet(path)
