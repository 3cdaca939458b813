"""Tables replaced as a whole: a release is written beside the former one, and one mark switches readers over.

A release holds one or more tables in a folder of its own below ``target``.  It counts once its mark is
there, and a mark is a single small file.  A run that stops before leaves the former release in place,
complete, and queries that still read the former release aren't disturbed by a newer one.  Former
releases stay on disk until their owner removes them.  One run at a time publishes to a target.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.plans.storage import read_if_exists, remove_own, run_id

MARKS = "number long, folder string, tables array<string>"


@dataclass(frozen=True)
class Draft:
    """Tables written for a release that readers don't see yet."""

    spark: SparkSession
    target: str
    folder: str
    tables: dict[str, DataFrame]

    def publish(self) -> None:
        """Switch readers of the target to these tables, to all of them at once."""
        former = _latest(self.spark, self.target)
        names = F.array(*[F.lit(name) for name in self.tables])
        mark = [F.lit((former.number if former else 0) + 1).cast("long").alias("number"), F.lit(self.folder).alias("folder"), names.alias("tables")]
        self.spark.range(0, 1, 1, 1).select(*mark).write.mode("append").parquet(f"{self.target}/_releases")

    def discard(self) -> None:
        """Delete the tables; the former release stays current."""
        remove_own(self.spark, f"{self.target}/{self.folder}")


def _latest(spark: SparkSession, target: str):
    marks = read_if_exists(spark, f"{target}/_releases", MARKS)
    return marks.agg(F.max_by(F.struct("number", "folder", "tables"), "number").alias("m")).select("m.*").where("number is not null").first()


def write_release(spark: SparkSession, target: str, results: dict[str, DataFrame]) -> Draft:
    """Write ``results`` by name below ``target``, side by side; if one fails, none of them stays."""
    target, folder = target.rstrip("/"), f"release-{run_id()}"
    draft = Draft(spark, target, folder, {})

    def write(name: str) -> DataFrame:
        path = f"{target}/{folder}/{name}"
        results[name].write.parquet(path)
        return spark.read.schema(results[name].schema).parquet(path)

    try:
        with ThreadPoolExecutor(max_workers=len(results)) as pool:
            draft.tables.update(zip(results, pool.map(write, results)))
    except BaseException:
        draft.discard()
        raise
    return draft


def read_release(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the current release by name; none before the first one."""
    target = target.rstrip("/")
    current = _latest(spark, target)
    return {name: spark.read.parquet(f"{target}/{current.folder}/{name}") for name in current.tables} if current else {}
