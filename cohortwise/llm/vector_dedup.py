"""Find groups of nearly equal vectors with cover trees.

Vectors of one label are dealt to nodes around centres of a cover, and large nodes into chunks.  Two
nodes whose centres are further apart than both covering radii and the link distance hold no link and
are never read together.  For the rest, both nodes become cover trees whose radii halve from level to
level, and the trees are walked together under the same bound down to small leaves, where every pair
is decided by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.tables import WorkTables, schema_of
from cohortwise.llm.vectors import in_blocks, packed, sample_matrix, unpacked, usable

#: Vectors per chunk of a node, and per leaf of the trees.
CHUNK, LEAF = 2000, 128
#: Vectors from which the centres of the top nodes are chosen, and how many centres there are at most.
SAMPLE, CENTRES = 4000, 256
#: Rounding slack on distances, far above the error of double precision.
SLACK = 1e-7


def cover_centres(points: np.ndarray, most: int) -> np.ndarray:
    """Centres of nested covers: each level halves the radius and adds points no centre covers."""
    if not len(points):
        return points
    chosen, distance = [0], np.linalg.norm(points - points[0], axis=1)
    radius = distance.max()
    while len(chosen) < most and distance.max() > SLACK:
        radius /= 2
        for i in np.flatnonzero(distance > radius):
            if distance[i] > radius and len(chosen) < most:
                chosen.append(i)
                distance = np.minimum(distance, np.linalg.norm(points - points[i], axis=1))
    return points[chosen]


class CoverNode:
    """Points within ``radius`` of ``centre``; its children cover them with half the radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        self.points, self.rows, self.centre = points, rows, centre
        self.distance = np.linalg.norm(points[rows] - centre, axis=1)
        self.radius = float(self.distance.max())
        self._children: list[CoverNode] | None = None

    @property
    def is_leaf(self) -> bool:
        return len(self.rows) <= LEAF or self.radius < SLACK

    def children(self) -> list[CoverNode]:
        if self._children is None:
            self._children = []
            # At most 16 children; what they leave uncovered joins the nearest of them, whose own radius is measured.
            own = self.points[self.rows]
            centres = cover_centres(own, 16)
            nearest = np.argmax(own @ centres.T - (centres**2).sum(1) / 2, axis=1)
            for i in range(len(centres)):
                if (nearest == i).any():
                    self._children.append(CoverNode(self.points, self.rows[nearest == i], centres[i]))
        return self._children


def leaf_pairs(a: CoverNode, b: CoverNode, reach: float) -> Iterator[tuple[CoverNode, CoverNode]]:
    """Pairs of leaves, one from each tree, that may hold points within ``reach`` of each other."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + reach + SLACK:
            continue
        if a.is_leaf and b.is_leaf:
            yield a, b
        elif b.is_leaf or not a.is_leaf and a.radius >= b.radius:
            waiting += [(child, b) for child in a.children()]
        else:
            waiting += [(a, child) for child in b.children()]


def _links(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` whose cosine reaches the threshold, in pieces of limited size."""
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    unit_x, unit_y = x / norm_x[:, None], y / norm_y[:, None]
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    tree_x = CoverNode(unit_x, np.arange(len(x)), unit_x.mean(0))
    tree_y = CoverNode(unit_y, np.arange(len(y)), unit_y.mean(0))
    for a, b in leaf_pairs(tree_x, tree_y, reach):
        for first in range(0, len(a.rows), 1024):
            rows = a.rows[first : first + 1024]
            cosine = (x[rows] @ y[b.rows].T) / (norm_x[rows][:, None] * norm_y[b.rows])
            i, j = np.nonzero(cosine >= threshold)
            yield rows[i], b.rows[j]


def _lowest(n: int, links: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> np.ndarray:
    """For ``n`` points, the smallest id each reaches over the links."""
    lowest = ids.copy()
    while True:
        before = lowest.copy()
        for i, j in links:
            np.minimum.at(lowest, i, lowest[j])
            np.minimum.at(lowest, j, lowest[i])
        if (before == lowest).all():
            return lowest


def link_near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is at least ``threshold``.

    Returns per row the id, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own).  Rows whose label is
    null or whose vector is null, zero or holds a null or non-finite component link with nothing.
    Equal vectors are compared once for all of them and counted as often as they occur.  All vectors
    have the same length.  Ids are integers.
    """
    work = WorkTables(vectors.sparkSession, "vector-dedup")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = rows.withColumn("key", F.when(takes_part, F.xxhash64("vector")))
    distinct = work.save(rows.where("key IS NOT NULL").groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")

    sample = sample_matrix(distinct, "id", "vector", SAMPLE)
    sample = sample / np.linalg.norm(sample, axis=1)[:, None] if len(sample) else np.zeros((1, 1))
    centres = cover_centres(sample, min(CENTRES, max(1, distinct.count() // (4 * CHUNK))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, points = unpacked(pa.scalar(batch.column(0).to_pylist(), pa.list_(pa.int64())), pa.scalar(batch.column(2).flatten(), pa.list_(pa.float64())))
                yield batch.append_column("node", pa.array((points @ centres.T).argmax(1)))

    dealt = distinct.select("id", "label", "vector", "copies").mapInArrow(deal, schema_of([distinct.schema[c] for c in ("id", "label", "vector", "copies")], "node long"))
    blocks = packed(in_blocks(dealt, ["label", "node"], "id", CHUNK), ["label", "node", "chunk"], "id", "vector", "copies")
    blocks = work.save(blocks.withColumn("block", F.xxhash64("label", "node", "chunk")), "blocks")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            middles, radii = [], []
            for ids, flat in zip(batch.column(2), batch.column(3)):
                _, points = unpacked(ids, flat)
                points = points / np.linalg.norm(points, axis=1)[:, None]
                middles.append(points.mean(0))
                radii.append(float(np.linalg.norm(points - middles[-1], axis=1).max()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(middles, pa.list_(pa.float64())), pa.array(radii, pa.float64())], names=["label", "block", "middle", "radius"])

    nodes = work.save(blocks.select("label", "block", "ids", "vectors").mapInArrow(bound, schema_of([blocks.schema["label"]], "block long, middle array<double>, radius double")), "nodes")
    a, b = (nodes.select("label", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "middle", "radius")]) for side in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("middle_a", "middle_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    pairs = a.join(b, "label").where(F.col("block_a") <= F.col("block_b")).where(apart <= F.col("radius_a") + F.col("radius_b") + reach + SLACK).select("block_a", "block_b")
    for side in "ab":
        pairs = pairs.join(blocks.select(F.col("block").alias(f"block_{side}"), *[F.col(c).alias(f"{c}_{side}") for c in ("ids", "vectors", "extra")]), f"block_{side}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                same = batch.column(0)[row].as_py() == batch.column(1)[row].as_py()
                ids_x, x = unpacked(batch.column(2)[row], batch.column(3)[row])
                ids_y, y = unpacked(batch.column(5)[row], batch.column(6)[row])
                copies_x, copies_y = (np.asarray(batch.column(c)[row].values) for c in (4, 7))
                counts, links = np.zeros(len(x) + len(y), np.int64), []
                for i, j in _links(x, y, threshold):
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(counts, i, copies_y[j])
                    if not same:
                        np.add.at(counts, j + len(x), copies_x[i])
                    links.append((i, j if same else j + len(x)))
                ids = np.concatenate([ids_x, ids_y])
                lowest = _lowest(len(ids), links, ids)
                found = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(counts[found]), pa.array(lowest[found])], names=["id", "links", "lowest"])

    columns = ["block_a", "block_b", "ids_a", "vectors_a", "extra_a", "ids_b", "vectors_b", "extra_b"]
    linked = work.save(pairs.select(*columns).mapInArrow(compare, schema_of([], "id long, links long, lowest long")), "links")
    groups = connected_components(linked.select(F.col("id").alias("a"), F.col("lowest").alias("b")), work, "components")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    kinds = distinct.select("label", "key", F.col("id").alias("first"), "copies")
    kinds = kinds.join(counts, F.col("first") == counts["id"], "left").drop("id").join(groups, F.col("first") == F.col("node"), "left")
    kinds = kinds.select("label", "key", "first", "copies", "links", "component")
    done = rows.select("id", "label", "key").join(kinds, ["label", "key"], "left")
    component = F.coalesce("component", "first", "id")
    return done.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
