"""Exact search for the largest inner products of vectors on an integer grid.

Vectors lie in blocks in vertical layout, one row per dimension.  A block of queries adds up its inner
products a few dimensions at a time, those with most mass first.  What the remaining dimensions can
still add is at most the product of the lengths of the two remainders.  Candidates that can't reach a
query's best ``k`` any more are dropped on the way, and only the survivors' products go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables, free_name, runs, schema_of

#: Rows of a task's block at most, and at least if the table has them; rows and queries handled at a time.
BLOCK, SMALL_BLOCK, ROWS, QUERIES = 50_000, 2_000, 2048, 512
#: Dimensions between two looks at the bounds.
STEP = 16


def _remainders(squares: np.ndarray) -> np.ndarray:
    """Length of what is left of each column's vector from each dimension on; slightly too long, never too short."""
    left = np.zeros((len(squares) + 1, squares.shape[1]))
    left[:-1] = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(left) * (1 + 1e-12)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query: query rows, candidate ids and scores.

    ``queries`` and ``points`` hold a vector per column, in whole numbers.  A query's own id is left out.
    Sums stay exact because doubles hold whole numbers up to 2**53; larger ones raise an error.
    """
    heavy = np.argsort(-(points**2).sum(1), kind="stable")
    queries, points = queries[heavy], points[heavy]
    left_q, left_p = _remainders(queries**2), _remainders(points**2)
    if left_q[0].max() * left_p[0].max() >= 2**53:
        raise ValueError("vectors are too long for exact scores; use a smaller scale")
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = np.full(len(query_ids), -np.inf)  # the k-th best score so far
    for first in range(0, len(ids), ROWS):
        part = slice(first, first + ROWS)
        own, columns, left = ids[part], points[:, part], left_p[:, part]
        sums = np.where(query_ids[:, None] == own, -np.inf, 0.0)
        query = row = None  # pairs still in the running, once they are few
        for d in range(0, len(points), STEP):
            end = min(d + STEP, len(points))
            if query is None:
                sums += queries[d:end].T @ columns[d:end]
                if end == len(points) and len(own) > k:
                    least = np.maximum(least, np.partition(sums, len(own) - k, axis=1)[:, len(own) - k])
                if end == len(points) or np.isfinite(least).all():
                    alive = sums + left_q[end][:, None] * left[end] >= least[:, None]
                    if end == len(points) or np.count_nonzero(alive) < alive.size / 8:
                        query, row = np.nonzero(alive)
                        sums = sums[query, row]
            else:
                sums += (queries[d:end, query] * columns[d:end, row]).sum(0)
                alive = sums + left_q[end][query] * left[end][row] >= least[query]
                query, row, sums = query[alive], row[alive], sums[alive]
        real = np.isfinite(sums)
        query, near, scores = (np.concatenate(c) for c in zip(found, (query[real], own[row[real]], sums[real])))
        order = np.lexsort((near, -scores, query))
        query, near, scores = query[order], near[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == k - 1
        least[query[last]] = scores[last]
        found = query[place < k], near[place < k], scores[place < k]
    return found


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product for each row that ``is_query`` picks, itself left out.

    Each component x counts as floor(scale * x).  Returns ``query_id``, ``rank`` from 1, the found row's
    id and the whole-number ``score``; ties go to the smaller id.  Every query meets every row, so the
    result is exact.

    Vectors that are null or hold null or non-finite components take no part, nor do rows without an id;
    zero vectors do.  Rows that share an id count as one, with the greatest of their vectors.  Vectors
    are of one length.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = rows.groupBy(F.col(id_col).alias("id")).agg(F.max(vector_col).alias("vector"), F.max(F.coalesce(is_query, F.lit(False))).alias("asks"))
    rows = WorkTables(spark, "exact-search").save(rows, "rows")
    count = rows.count()
    blocks = max(-(-count // BLOCK), min(spark.sparkContext.defaultParallelism, -(-count // SMALL_BLOCK)), 1)
    # Each task gets a block of rows and then, piece by piece, all queries.
    members = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "asks", "id", "vector")
    dealt = members.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ids, points = None, [], None, None
        for (number, asks), part in runs(batches, 2):
            if number != block:
                block, held, points = number, [], None
            own = np.asarray(part.column(2))
            grid = np.floor(scale * np.asarray(part.column(3).flatten(), np.float64)).reshape(len(own), -1).T
            if not asks:
                held.append((own, grid))
                continue
            if points is None and held:
                ids, points = np.concatenate([i for i, _ in held]), np.concatenate([g for _, g in held], axis=1)
            for first in range(0, len(own) if held else 0, QUERIES):
                some = own[first : first + QUERIES]
                query, near, scores = best_in_block(some, grid[:, first : first + QUERIES], ids, points, k)
                yield pa.RecordBatch.from_arrays([pa.array(some[query]), pa.array(near), pa.array(scores.astype(np.int64))], names=["query_id", "id", "score"])

    hits = dealt.mapInArrow(search, schema_of([], "query_id long, id long, score long"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = hits.withColumn("rank", best).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(free_name(ranked.select("query_id", "rank", "score"), id_col)), "score")
