"""Approximate nearest neighbours by inner product, with a permutation index.

A vector is described by the order in which it sees its nearest pivots.  Each block of rows keeps one
inverted file per pivot: at which place of their order its rows have it.  Adding up, over a query's own
pivots, how far the places differ gives the footrule distance between the two orders.  The rows that
come first by it are ranked again by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables, schema_of
from cohortwise.llm.vectors import in_blocks, packed, sample_matrix, unpacked, usable

#: Rows per block of the index, and queries per block.
ROWS, QUERIES = 8000, 1000


def _orders(points: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` nearest pivots of each point, nearest first."""
    near = -(points @ pivots.T)
    first = np.argpartition(near, depth - 1, axis=1)[:, :depth] if depth < near.shape[1] else np.argsort(near, axis=1)
    return np.take_along_axis(first, np.take_along_axis(near, first, 1).argsort(1, kind="stable"), 1)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 512, depth: int = 64, reranked: float = 0.35, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for each row that ``is_query`` picks, itself left out.

    Returns ``query_id``, ``rank`` from 1, the found row's id and ``score``, the inner product of the
    original vectors in double precision; ties go to the smaller id.  Every row is indexed.  ``pivots``
    vectors, those of smallest id hash, are the only sample.  ``reranked`` is the share of rows whose
    inner product is computed: more raises recall.  With fewer than ``4 * k`` rows in a block, all are.

    Vectors that are null, zero or hold null or non-finite components take no part.  Vectors are of one
    length; their norms may differ, since an added coordinate makes them equal before pivots are seen.
    """
    work = WorkTables(vectors.sparkSession, "vector-search")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = work.save(rows.where(usable(F.col("vector")) & F.col("id").isNotNull()), "rows")
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = rows.agg(F.max(squared)).first()[0] or 0.0

    def levelled(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(1)))])

    sample = sample_matrix(rows, "id", "vector", pivots)
    seen = levelled(sample) if len(sample) else sample
    depth = min(depth, len(seen))
    index = packed(in_blocks(rows.select("id", "vector"), [], "id", ROWS), ["chunk"], "id", "vector")
    asked = packed(in_blocks(rows.where("asks").select("id", "vector"), [], "id", QUERIES), ["chunk"], "id", "vector")
    # Each block of queries visits every block of the index.
    chunks = index.select(F.col("chunk").alias("to"))
    visits = asked.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")).join(chunks)
    visits = visits.join(index, F.col("to") == F.col("chunk")).select("q_ids", "q_vectors", "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids_q, queries = unpacked(batch.column(0)[row], batch.column(1)[row])
                ids, points = unpacked(batch.column(2)[row], batch.column(3)[row])
                # Inverted files: for every pivot, its place in the order of each row, or ``depth`` if further.
                places = np.full((len(seen), len(ids)), depth, np.int16)
                orders = _orders(levelled(points), seen, depth)
                places[orders, np.arange(len(ids))[:, None]] = np.arange(depth, dtype=np.int16)
                asked_orders = _orders(np.column_stack([queries, np.zeros(len(queries))]), seen, depth)
                best = min(len(ids), max(4 * k, int(reranked * len(ids))))
                found = []
                for query, (order, own) in enumerate(zip(asked_orders, ids_q)):
                    footrule = np.abs(places[order] - np.arange(depth, dtype=np.int16)[:, None]).sum(0, dtype=np.int32)
                    near = np.argpartition(footrule, best - 1)[:best]
                    near = near[ids[near] != own]
                    scores = points[near] @ queries[query]
                    if len(near) > k:  # ties with the last place stay for the final ranking
                        last = np.partition(scores, len(near) - k)[len(near) - k]
                        near, scores = near[scores >= last], scores[scores >= last]
                    found.append((np.full(len(near), own), ids[near], scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "score"])

    hits = visits.mapInArrow(search, schema_of([], "query_id long, id long, score double"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
