"""Shared pieces of the vector operators: which vectors take part, and vectors packed into blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import schema_of


def usable(vector: Column) -> Column:
    """Vectors that can be compared: neither null, zero nor with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def sample_matrix(df: DataFrame, id_col: str, vector_col: str, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, those of smallest id hash, so that row order plays no part."""
    found = df.select(id_col, vector_col).orderBy(F.xxhash64(id_col), id_col).limit(rows).collect()
    return np.array([r[1] for r in found], np.float64)


def packed(df: DataFrame, keys: list[str], id_col: str, vector_col: str, extra: str | None = None) -> DataFrame:
    """One row per block: ``ids``, ``vectors`` (row after row) and ``extra`` numbers, in the same order."""
    fields = [F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), (F.col(extra) if extra else F.lit(1)).cast("long").alias("extra")]
    rows = df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("rows"))
    return rows.select(*keys, F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"), F.col("rows.extra").alias("extra"))


def unpacked(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of a packed block."""
    numbers = np.asarray(ids.values)
    return numbers, np.asarray(vectors.values, np.float64).reshape(len(numbers), -1)


def in_blocks(df: DataFrame, keys: list[str], id_col: str, rows: int) -> DataFrame:
    """Add ``chunk``, which splits the rows of each key evenly into blocks of about ``rows``."""
    sizes = df.groupBy(*keys).agg(F.ceil(F.count("*") / rows).alias("_chunks"))
    same = [df[k].eqNullSafe(sizes[k]) for k in keys]
    joined = df.join(sizes, same) if keys else df.crossJoin(F.broadcast(sizes))
    joined = joined.drop(*[sizes[k] for k in keys])
    return joined.withColumn("chunk", F.pmod(F.xxhash64(id_col), "_chunks").cast("long")).drop("_chunks")


__all__ = ["in_blocks", "packed", "sample_matrix", "schema_of", "unpacked", "usable"]
