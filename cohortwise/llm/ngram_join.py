"""Find documents whose sets of word shingles overlap by a given share, and the groups they form.

Shingles are hashed into groups and a document is the point of its group counts.  Two sets share at
most the sum over groups of the smaller count, so a pair whose sum is too small is dropped unread.
The same holds for the nodes of an R-tree over the points, whose corner is the largest count of any
member in each group.

Pairs to try come from an exact rule: with a similarity of ``percent`` or more, two sets have common
elements among the first few of each, in any fixed order.  Several are asked for, since unrelated texts
often share one.  Rare shingles come first in that order, so a
passage that half of all documents quote doesn't bring them together.  The order needs the frequency of
shingles only roughly and uses a table of bounded size.

Most tokens that only two sets share are chance.  The sizes of two sets say how many leading tokens they
must share to link; if those that only these two have and the others of either are too few together,
the former can go, and so can sets that are left with too few tokens.

Groups grow in steps, so that pairs within a group needn't all be compared.  First every set is tried
against two others per common shingle.  Then sets that crowd around one shingle are put into leaves,
and those of a leaf are joined in one task, where a pair already connected is skipped.  What still
shares leading shingles across groups is compared by pairs of leaves, again in one task each: a set
takes part if the other leaf's corner allows a link.  Pairs that just miss the threshold thus never
become rows, and no link between different groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.components import connected_components
from cohortwise.llm.tables import WorkTables, schema_of, step_settings
from cohortwise.llm.vectors import in_blocks
from cohortwise.llm.words import WORD_BASE, mix, read_words, run_hashes, text_blocks

#: Groups that shingles are hashed into: the dimensions of the tree.
GROUPS = 64
#: Fewest and most bits in the number of cells of the table of rough shingle frequencies, and the rows it is summed in.
CELL_BITS, SLICES = (16, 23), 64
#: Fewest and most bits of the table that says which texts are wanted, and how many it has for each.
WANTED_BITS, BITS_PER_TEXT = (1 << 15, 1 << 26), 32
#: Sets around one shingle that are joined at a time.
LEAF = 500


def least_common(percent: int) -> int:
    """Elements that two different sets of this similarity share among their leading ones: up to four.

    Different sets that link have at least percent / (100 - percent) elements in common.
    """
    return 4 if percent >= 80 else -(-percent // (100 - percent))


def shingle_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, repeats included, and where each text's begin.

    A text of fewer than ``size`` words has all its words as one shingle; one without words has none.
    """
    words = read_words(texts, lower=True)
    at, owner, hashes = words.runs(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = run_hashes(words.hashes, words.first[short], words.first[short + 1], WORD_BASE)
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.argsort(owner, kind="stable")
    return hashes[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """log2 of the count of all shingles that fall into each cell, rounded up.

    The table grows with the texts, so that rare shingles stay apart from common ones, up to 8 MB.
    """
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = 1 << min(max((held // 16).bit_length(), CELL_BITS[0]), CELL_BITS[1])
    width = cells // SLICES

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.uint32)
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                hashes, _ = shingle_hashes(texts, size)
                np.add.at(counts, hashes & np.uint64(cells - 1), 1)
        if counts.any():
            # Most counts of one task are small: each slice is sent in the narrowest type that holds it.
            parts = [c.astype(np.min_scalar_type(c.max())).tobytes() for c in counts.reshape(SLICES, width)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = counts.as_buffer()
                sums[part] = sums.get(part, 0) + np.frombuffer(held, f"u{held.size // width}").astype(np.int64)
        levels = [np.ceil(np.log2(np.maximum(c, 1))).astype(np.uint8).tobytes() for c in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], names=["slice", "counts"])

    schema = schema_of([], "slice int, counts binary")
    with step_settings(docs.sparkSession):
        rows = docs.select("text").mapInArrow(tally, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    table = np.zeros((SLICES, width), np.uint8)
    for row in rows:
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return table.ravel()


def _points(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per text: set size, a key for the set, group counts and the leading shingles."""
    common = least_common(percent)
    levels = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                hashes, starts = shingle_hashes(texts, size)
                # The rarity goes into the top bits, so that plain order is order by frequency.
                ordered = hashes >> np.uint64(6) | level[hashes & np.uint64(len(level) - 1)].astype(np.uint64) << np.uint64(58)
                sizes, keys, counts, leading = [], [], [], []
                for a, b in zip(starts[:-1], starts[1:]):
                    own = np.unique(ordered[a:b])
                    n = len(own)
                    sizes.append(n)
                    keys.append(int((mix(own).sum(dtype=np.uint64) + np.uint64(n)).view(np.int64)))
                    counts.append(np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes())
                    leading.append(own[: n - (percent * n + 99) // 100 + common].view(np.int64))
                part = batch.slice(first, len(texts))
                arrays = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(counts, pa.binary()), pa.array(leading, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *arrays], names=["id", "text_key", "n", "set_key", "counts", "leading"])

    return docs.select("id", "text_key", "text").mapInArrow(measure, schema_of([docs.schema["id"]], "text_key long, n long, set_key long, counts binary, leading array<long>"))


def _bounded(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link by their counts: (a, b) with (counts_a, low_a) and (counts_b, low_b).

    ``low`` is the smallest set size below the node, ``counts`` its corner.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4").reshape(-1, GROUPS) for i in (2, 3))
            common = np.minimum(a, b).sum(1, dtype=np.int64)
            low = np.asarray(batch.column(4)) + np.asarray(batch.column(5))
            # common >= percent/100 * (|A| + |B| - common)
            yield batch.select([0, 1]).filter(pa.array((100 + percent) * common >= percent * low))

    return pairs.select("a", "b", "counts_a", "counts_b", "low_a", "low_b").mapInArrow(keep, schema_of([], "a long, b long"))


def _with_counts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add both nodes' corner and smallest size; nodes: (node, counts, low)."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("counts").alias(f"counts_{side}"), F.col("low").alias(f"low_{side}")), side)
    return pairs


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets do overlap enough, counted on the texts themselves."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                sets = []
                for column in (2, 3):
                    hashes, starts = shingle_hashes([t.as_py().encode() for t in part.column(column)], size)
                    sets.append([np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])])
                linked = []
                for x, y in zip(*sets):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("set_key").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(check, schema_of([], "a long, b long"))


def _likely_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` (id, text_key, text) without most of those whose text_key ``wanted`` lacks.

    Few texts are wanted, and a join would shuffle them all.  The table of bits is at most 8 MB; where more
    texts are wanted than it can tell apart, more of the others stay, and none that is wanted goes.
    """
    bits = 1 << min(max(BITS_PER_TEXT * wanted.count(), WANTED_BITS[0]) - 1, WANTED_BITS[1] - 1).bit_length()
    place = F.col("text_key").bitwiseAND(F.lit(bits - 1)) + 1  # bitmap functions count from one
    rows = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held"))
    table = np.zeros((bits // WANTED_BITS[0], WANTED_BITS[0] // 8), np.uint8)
    with step_settings(texts.sparkSession):
        for row in rows.collect():
            table[row["part"] - 1] = np.frombuffer(row["held"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(table.ravel())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            at = np.asarray(batch.column(1)) & (bits - 1)
            yield batch.filter(pa.array((held[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return texts.select("id", "text_key", "text").mapInArrow(keep, schema_of([texts.schema["id"]], "text_key long, text string"))


def _corners(members: DataFrame) -> DataFrame:
    """(node, counts, low) of each node from its members' (node, counts, low): largest counts, smallest size."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "counts", "low"]
        rest = None  # the last node of a batch may go on in the next
        for batch in batches:
            if not len(batch):
                continue
            nodes, row = np.unique(np.asarray(batch.column(0)), return_inverse=True)
            counts = np.zeros((len(nodes), GROUPS), np.uint32)
            np.maximum.at(counts, row, np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u4").reshape(-1, GROUPS))
            low = np.full(len(nodes), np.iinfo(np.int64).max)
            np.minimum.at(low, row, np.asarray(batch.column(2)))
            if rest and rest[0] == nodes[0]:
                counts[0], low[0] = np.maximum(counts[0], rest[1]), min(low[0], rest[2])
            elif rest:
                yield pa.RecordBatch.from_arrays([pa.array([rest[0]]), pa.array([rest[1].tobytes()], pa.binary()), pa.array([rest[2]])], names=names)
            rest = nodes[-1], counts[-1], low[-1]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[:-1]), pa.array([c.tobytes() for c in counts[:-1]], pa.binary()), pa.array(low[:-1])], names=names)
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array([rest[0]]), pa.array([rest[1].tobytes()], pa.binary()), pa.array([rest[2]])], names=names)

    # Folded where the rows are first, so that a large node sends a few rows and not all its members.
    schema = schema_of([], "node long, counts binary, low long")
    folded = members.select("node", "counts", "low").mapInArrow(fold, schema)
    return folded.repartition("node").sortWithinPartitions("node").mapInArrow(fold, schema)


def _joined(rows: DataFrame, leaf: list[str], size: int, percent: int) -> DataFrame:
    """(a, b): links that connect the sets of each leaf as far as they can be.

    ``rows`` holds the ``leaf`` columns, set_key, node (the set's group so far), side and text.  Sets of
    one group aren't compared, nor those of one side where a leaf has two.
    """

    def connect(found: pa.Table) -> pa.Table:
        keys, group, side = (found[c].to_numpy().copy() for c in ("set_key", "node", "side"))
        sets = []
        for _, block in text_blocks(found["text"]):
            hashes, starts = shingle_hashes(block, size)
            sets += [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
        points = np.stack([np.bincount((x % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for x in sets])
        n = np.array([len(x) for x in sets])
        places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(n)[:-1])
        held, sided, links = np.zeros(n.sum(), bool), len(np.unique(side)) > 1, []
        for i in range(1, len(sets)):
            near = (100 + percent) * np.minimum(points[:i], points[i]).sum(1) >= percent * (n[:i] + n[i])
            near &= group[:i] != group[i]
            if sided:
                near &= side[:i] != side[i]
            held[places[i]] = True
            for j in np.flatnonzero(near).tolist():
                if group[i] != group[j]:
                    common = np.count_nonzero(held[places[j]])
                    if 100 * common >= percent * (n[i] + n[j] - common):
                        links.append((keys[i], keys[j]))
                        group[group == group[i]] = group[j]
            held[places[i]] = False
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return rows.select(*leaf, "set_key", "node", "side", "text").groupBy(*leaf).applyInArrow(connect, schema_of([], "a long, b long"))


def _leaves(tokens: DataFrame, seen: DataFrame, least: int) -> DataFrame:
    """(set_key, leaf): each set beside others that have the same token, the one that most groups share.

    Sets whose tokens have fewer than ``least`` groups each are left out.
    """
    crowded = seen.groupBy("token").agg(F.count("*").alias("nodes")).where(F.col("nodes") >= least)
    home = tokens.join(crowded, "token").groupBy("set_key").agg(F.max(F.struct("nodes", "token")).alias("t"))
    home = in_blocks(home.select("set_key", F.col("t.token").alias("token")), ["token"], "set_key", LEAF)
    return home.select("set_key", F.xxhash64("token", "chunk").alias("leaf"))


def _leaf_pairs(tokens: DataFrame, leaves: DataFrame, member: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(x, y, set_key, node, side): for two leaves, or one and itself, the sets that may link across them.

    A set is listed if it shares enough tokens with the other leaf and that leaf's corner allows a link.
    """
    placed = tokens.join(leaves, "set_key")
    there = placed.select("token", F.col("leaf").alias("b")).distinct()
    near = placed.select("token", F.col("set_key").alias("a")).join(there, "token").groupBy("a", "b").agg(F.count("*").alias("common"))
    corners = _corners(leaves.join(sets.withColumnRenamed("node", "set_key"), "set_key").withColumnRenamed("leaf", "node"))
    near = _bounded(_with_counts(near.where(F.col("common") >= least_common(percent)), sets.unionByName(corners)), percent)
    near = near.withColumnRenamed("a", "set_key").join(leaves, "set_key").join(member, "set_key")
    return near.select(F.least("leaf", "b").alias("x"), F.greatest("leaf", "b").alias("y"), "set_key", "node", F.col("leaf").alias("side"))


def common_needed(a: F.Column, b: F.Column, percent: int) -> F.Column:
    """Leading shingles that two different sets of ``a`` and ``b`` elements share at least if they link.

    The set whose leading part ends first in the common order finds all its matches there within the
    leading part of the other.
    """
    overlap = F.ceil(percent * (a + b) / (100 + percent))
    return overlap + F.least(F.lit(0), least_common(percent) - F.ceil(percent * F.greatest(a, b) / 100))


def _promising(shared: DataFrame, sizes: DataFrame, percent: int, work: WorkTables, name: str) -> DataFrame:
    """``shared`` (token, set_key) without rows that can't bring about a link, and with two sets per token.

    ``sizes`` holds (set_key, n).  Sets that link keep all tokens they have in common.
    """
    tokens = shared.groupBy("token").agg(F.count("*").alias("sets"), F.min("set_key").alias("low_key"), F.max("set_key").alias("high_key"))
    tokens = work.save(tokens.where("sets > 1"), f"{name}-tokens")
    held = shared.select("token", "set_key").join(tokens, "token")
    totals = held.groupBy("set_key").agg(F.count("*").alias("tokens"), F.count_if(F.col("sets") > 2).alias("wide"))
    totals = work.save(totals.where(F.col("tokens") >= least_common(percent)).join(sizes, "set_key"), f"{name}-totals")
    pairs = tokens.where("sets = 2").groupBy("low_key", "high_key").agg(F.count("*").alias("own"))
    for side in ("low", "high"):
        pairs = pairs.join(totals.select(F.col("set_key").alias(f"{side}_key"), F.col("wide").alias(f"{side}_wide"), F.col("n").alias(f"{side}_n")), f"{side}_key")
    a, b = F.col("low_n"), F.col("high_n")
    fits = (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (F.col("own") + F.least("low_wide", "high_wide") >= common_needed(a, b, percent))
    kept = tokens.where("sets = 2").join(pairs.where(fits).select("low_key", "high_key"), ["low_key", "high_key"], "left_semi")
    kept = work.save(kept.unionByName(tokens.where("sets > 2")), f"{name}-kept").select("token", "low_key", "high_key")
    return work.save(shared.select("token", "set_key").join(kept, "token").join(totals.select("set_key"), "set_key", "left_semi"), name)


def _ordered(a: str, b: str) -> F.Column:
    return F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def _apart(tokens: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(set_key, node), the group of each set, and (token, node) of tokens that more than one group has."""
    member = tokens.select("set_key").distinct().join(groups, F.col("set_key") == F.col("node"), "left")
    member = member.select("set_key", F.coalesce("component", "set_key").alias("node"))
    seen = tokens.join(member, "set_key").select("token", "node").distinct()
    apart = seen.groupBy("token").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y").select("token")
    return member, seen.join(apart, "token")


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Similarity groups of documents by shared word shingles.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  Two documents
    link when their sets of ``size``-word shingles have ``100 * common >= percent * union``.  Returns
    per row the id, ``n_shingles``, ``component_id`` (the smallest id reachable by links, its own
    included), and ``text_key`` and ``keeps``: the key of the row's text, and whether this text is the
    one that stands for the group.

    Null and empty texts have no shingles and link with nothing.  Rows that share an id are documents
    of their own.  A null id links like any other but is never the smallest.
    """
    work = WorkTables(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    points = work.save(_points(texts, size, percent), "points")
    leading = points.where("n > 0").select(F.explode("leading").alias("token"), "set_key")
    # Stored, so that Spark can split the many rows of a common token in the join.
    hubs = work.save(leading.groupBy("token").agg(F.min("set_key").alias("low_key"), F.max("set_key").alias("high_key")).where("low_key <> high_key").select("token"), "hubs")
    shared = work.save(leading.join(hubs, "token").distinct(), "shared")
    # The leading shingles are most of the table and have done their work.
    points = work.save(points.drop("leading"), "sizes")
    work.drop("points", "hubs")
    filled = points.where("n > 0")
    sizes = filled.select("set_key", "n").distinct()
    # What the first pass drops leaves more tokens to only two sets, which the second can judge.
    shared = _promising(_promising(shared, sizes, percent, work, "first-pass"), sizes, percent, work, "second-pass")
    work.drop_all_but("sizes", "second-pass")

    # The sets still in play, with one text for each.  Stored first, so that Spark knows how few they are.
    in_play = filled.join(shared.select("set_key").distinct(), "set_key").groupBy("set_key", "counts", "n").agg(F.min(F.struct("text_key", "id")).alias("t"))
    in_play = work.save(in_play.select("set_key", "counts", "n", "t.*"), "in-play")
    sets = in_play.select(F.col("set_key").alias("node"), "counts", F.col("n").alias("low"))
    bodies = _likely_wanted(texts, in_play).join(in_play.select("set_key", "text_key", F.col("id").alias("wanted_id")), "text_key").where("id <=> wanted_id").select("set_key", "text")
    bodies = work.save(bodies, "texts")

    tried = shared.select(F.explode(F.array(_ordered("set_key", "low_key"), _ordered("set_key", "high_key"))).alias("p")).select("p.*").where("a <> b")
    tried = tried.groupBy("a", "b").agg(F.count("*").alias("common")).where(F.col("common") >= least_common(percent)).select("a", "b")
    tried = work.save(_bounded(_with_counts(tried, sets), percent), "tried")
    links = work.save(_verified(tried, bodies, size, percent), "links")

    groups = connected_components(links, work, "groups")
    tokens = shared.select("token", "set_key")
    member, seen = _apart(tokens, groups)
    crowds = work.save(_leaves(tokens, seen, 3).join(member, "set_key").withColumn("side", F.lit(0)), "crowds")
    links = work.save(links.union(_joined(crowds.join(bodies, "set_key"), ["leaf"], size, percent)), "crowd-links")

    member, seen = _apart(tokens, connected_components(links, work, "crowd-groups"))
    member, seen = work.save(member, "members"), work.save(seen, "seen")
    tokens = tokens.join(seen.select("token").distinct(), "token")
    leaves = work.save(_leaves(tokens, seen, 2), "leaves")
    near = work.save(_leaf_pairs(tokens, leaves, member, sets, percent), "leaf-pairs")
    open_pairs = near.groupBy("x", "y").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("node", "side")])
    open_pairs = open_pairs.where("min_node <> max_node and (x = y or min_side <> max_side)").select("x", "y")
    more = _joined(near.join(open_pairs, ["x", "y"], "left_semi").join(bodies, "set_key"), ["x", "y"], size, percent)

    groups = connected_components(links.union(more), work, "components")
    work.drop_all_but("sizes", "components")
    rows = points.join(groups, F.col("set_key") == F.col("node"), "left").select("id", "text_key", "n", F.when(F.col("n") > 0, F.coalesce("component", "set_key")).alias("group"))
    first = rows.where("n > 0").groupBy("group").agg(F.min("id").alias("first_id"), F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"))
    rows = rows.join(first, "group", "left")
    alone = F.col("n") == 0
    return rows.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("first_id")).alias("component_id"),
        "text_key",
        (alone | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))).alias("keeps"),
    )


def keep_one_of_similar(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each similarity group: the one of smallest id.

    Repeated rows leave one row.  Documents without words all stay, each text once per id.
    """
    kept = link_similar_documents(docs, size, percent, id_col, text_col).where("keeps").select(F.col(id_col).alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left_semi")
    return rows.dropDuplicates(["id", "text_key"]).select("row.*")
