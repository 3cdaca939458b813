"""Pack tokenised documents into training sequences of a fixed number of tokens.

The plan is made from the histogram of piece lengths alone: best fit decreasing over counts, so its
cost depends on the sequence length and not on the number of documents.  It says which ranks of each
length go where; every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.byte_bpe import blocks, load
from cohortwise.llm.tables import WorkTables, schema_of

#: Pieces ``first_rank`` .. ``first_rank + pieces - 1`` of a length fill sequences from ``sequence`` on,
#: ``per_sequence`` in each, beginning at ``offset``.
PLAN_SCHEMA = "length int, first_rank long, pieces long, per_sequence int, sequence long, offset int"


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit decreasing over a histogram {length: pieces}, as rows of :data:`PLAN_SCHEMA`.

    Sequences with the same room left are handled as one range.  Each length splits at most one range
    and opens at most one, so there are at most 2 x capacity ranges and the plan has a size that
    depends on ``capacity`` only.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left: ranges of (first sequence, sequences)
    rooms: list[int] = []
    plan, opened = [], 0

    def give_back(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                bisect.insort(rooms, left)
            room.setdefault(left, []).append((first, n))

    for length in sorted(counts, reverse=True):
        waiting, rank = counts[length], 0
        while waiting:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                new = -(-waiting // (capacity // length))
                give_back(capacity, opened, new)
                opened += new
                continue
            left = rooms[at]
            first, n = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
            each = left // length
            full = min(n, waiting // each)
            if full:
                plan.append((length, rank, full * each, each, first, capacity - left))
                give_back(left - each * length, first, full)
                rank, waiting, first, n = rank + full * each, waiting - full * each, first + full, n - full
            if n and waiting:
                plan.append((length, rank, waiting, waiting, first, capacity - left))
                give_back(left - waiting * length, first, 1)
                first, n, waiting = first + 1, n - 1, 0
            give_back(left, first, n)
    return plan


def added_tokens(vocabulary: str) -> dict[str, int]:
    """Tokens that a tokenizer.json adds beside its vocabulary, such as an end-of-text mark, with their ids."""
    with open(vocabulary, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def encode_with_added(encode: Callable[[list[str]], list[bytes]], texts: list[str], added: dict[str, int]) -> list[bytes]:
    """Little-endian 32-bit ids of each text, where an added token stands for itself and splits the text."""
    if not any(token in text for token in added for text in texts):
        return encode(texts)
    marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")
    parts = [marks.split(text) for text in texts]
    plain = iter(encode([part for own in parts for part in own[::2]]))
    return [b"".join(added[part].to_bytes(4, "little") if at % 2 else next(plain) for at, part in enumerate(own)) for own in parts]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: the document's ids and ``end_id``, cut into ``capacity`` tokens if longer.

    ``vocabulary`` is a tokenizer.json.  The first piece of a cut document is the short one.  A null text counts as empty and yields one
    piece with the end token alone.  ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit integers, which ``with_ids`` adds as a binary column.  ``task`` and ``task_rank`` number the
    pieces of each length within the task that made them.
    """
    schema = schema_of([docs.schema[id_col]], "piece int, start long, length int, ids_crc32 long, task int, task_rank long" + ", ids binary" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, added, task = load(vocabulary), added_tokens(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1)):
                rows, numbers, starts, lengths, sums, pieces = [], [], [], [], [], []
                for row, ids in enumerate(encode_with_added(bpe.encode_batch, block, added), done):
                    ids += end_id.to_bytes(4, "little")
                    total = len(ids) // 4
                    first = total % capacity or capacity
                    for number, end in enumerate(range(first, total + 1, capacity)):
                        start = max(0, end - capacity) if number else 0
                        piece = ids[4 * start : 4 * end]
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(end - start)
                        sums.append(zlib.crc32(piece))
                        pieces.append(piece)
                done += len(block)
                length = np.array(lengths, np.int64)
                order = np.argsort(length, kind="stable")
                ranks = np.empty(len(length), np.int64)
                in_order = length[order]
                ranks[order] = seen[in_order] + np.arange(len(length)) - np.searchsorted(in_order, in_order)
                seen += np.bincount(length, minlength=capacity + 1)
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(sums, pa.int64()), pa.array(np.full(len(rows), task, np.int32)), pa.array(ranks)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.binary())] * with_ids, names=schema.names)

    return docs.select(docs[id_col], docs[text_col].cast("string")).mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece of a stored table its ``sequence_id`` and ``offset``.

    ``pieces`` needs ``length``, ``task`` and ``task_rank``.  Only the histogram, of at most
    ``capacity`` rows, and the plan made from it pass through the driver.
    """
    spark = pieces.sparkSession
    tallies = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = F.broadcast(spark.createDataFrame(best_fit_plan(histogram, capacity), PLAN_SCHEMA))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = tallies.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).withColumn("rank", F.col("base") + F.col("task_rank"))
    within = F.col("rank") - F.col("first_rank")
    placed = ranked.join(plan, (ranked["length"] == plan["length"]) & within.between(0, F.col("pieces") - 1)).drop(plan["length"])
    place = placed.withColumn("sequence_id", F.col("sequence") + F.floor(within / F.col("per_sequence")))
    place = place.withColumn("offset", F.col("offset") + F.col("length") * (within % F.col("per_sequence")))
    return place.drop("task", "task_rank", "base", "rank", "first_rank", "pieces", "per_sequence", "sequence")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    Returns per piece the document's id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and the ids themselves if asked for.  Repeated rows and rows with a
    null id are documents of their own; no document gives no rows.  Tokenised pieces are stored once in
    the shared folder and read for both the histogram and the placing.
    """
    work = WorkTables(docs.sparkSession, "packing")
    pieces = work.save(cut_documents(docs, vocabulary, capacity, end_id, id_col, text_col, with_ids), "pieces")
    columns = [id_col, "piece", F.col("start").cast("long"), F.col("length").cast("long"), "ids_crc32", F.col("sequence_id").cast("long"), F.col("offset").cast("long")]
    return place_pieces(pieces, capacity).select(*columns, *["ids"] * with_ids)
