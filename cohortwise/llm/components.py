"""Connected components of a link table, by rounds of joins that keep every link distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables


def _with_lowest(links: DataFrame) -> DataFrame:
    """(u, v, m): each link with the lowest neighbour of ``u``, or ``u`` itself if lower."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(lowest, "u")


def connected_components(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: hand each node's higher neighbours to its lowest
    neighbour, then do the same with its lower ones.  Every component shrinks to a star around its
    smallest node within a logarithmic number of rounds.  Hot nodes are minima of partial aggregates
    and skewed joins, never one group in memory.  Links must not hold nulls.
    """
    edges = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{name}-0")
    before, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = _with_lowest(large)
        small = small.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e")).select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
        step += 1
        edges = work.save(small.where("u <> v").distinct(), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
