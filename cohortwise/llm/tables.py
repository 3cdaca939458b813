"""Shared pieces of the operators: work tables, free column names, row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortwise.session import shared_dir

#: Settings for the steps inside an operator: Spark deletes the shuffle files of a query when it ends, and
#: Python workers get long texts in batches of a few MB, since they hold several batches at once.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_of(kept: list[T.StructField], added: str) -> T.StructType:
    """Fields taken over from another schema, followed by those written as DDL."""
    return T.StructType([*kept, *T.StructType.fromDDL(added).fields])


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut sorted batches where any of the first ``keys`` columns changes: (key values, rows).

    A run that goes on in the next batch comes in several parts.  Keys must not hold nulls.
    """
    for batch in batches:
        if not len(batch):
            continue
        changes = np.zeros(len(batch) - 1, bool)
        for column in batch.columns[:keys]:
            changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            yield tuple(c[start].as_py() for c in batch.columns[:keys]), batch.slice(start, end - start)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Run the queries inside with :data:`STEP_SETTINGS`, then put the session's own settings back."""
    before = {key: spark.conf.get(key, None) for key in STEP_SETTINGS}
    for key, value in STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class WorkTables:
    """Parquet tables of one run in the cluster's shared folder.

    They cut lineage, so that a lost executor costs a re-read and not a recomputation, and they keep
    results of Python code from being computed twice.  :meth:`drop` removes a table of this run that
    nothing reads any more; the ones a returned DataFrame still reads stay until the folder is cleared.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back.

        Nothing reads the shuffle files of the step again, so they go as soon as it is written.
        """
        path = f"{self.folder}/{name}"
        with step_settings(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all_but(self, *prefixes: str) -> None:
        """Remove every table whose name begins with none of ``prefixes``."""
        self.drop(*[name for name in self.written if not name.startswith(prefixes)])

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self.written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.written.discard(name)
