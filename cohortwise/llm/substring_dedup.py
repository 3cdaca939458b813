"""Remove passages that an earlier document already holds.

Each document is parsed greedily against the blocks of all earlier documents, in the manner of
relative Lempel-Ziv coding: a factor copies consecutive words from one earlier document, whatever no
reference block covers stays literal.  A reference block is a run of ``window`` words.  Where one
factor ends and the next begins, the blocks that span the boundary are looked up like any other, so
no repeated run of ``window`` words is missed there.

Only blocks that can repeat are indexed.  The smallest hash among a block's word groups is its anchor;
equal blocks have equal anchors, so a block whose anchor occurs in one text alone is unique.  Anchors
are about a twentieth of all words and are the only thing gathered from every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables, free_name, schema_of
from cohortwise.llm.words import WordBatch, read_words, text_blocks

#: Words in the groups whose hashes give a block's anchor.
ANCHOR_WORDS = 8


def _block_anchors(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and anchor of every block of ``window`` words."""
    at, owner, _ = words.runs(window)
    if not len(at):
        return at, owner, np.zeros(0, np.uint64)
    group = min(ANCHOR_WORDS, window)
    # Hashes of all word groups, those across two texts included: a block never uses them.
    n = len(words.hashes) - group + 1
    lowest = np.zeros(n, np.uint64)
    places, _, hashes = words.runs(group)
    lowest[places] = hashes
    span, have = window - group + 1, 1
    while have < span:
        step = min(have, span - have)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        have += step
    return at, owner, lowest[at]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, text_key, id): each text's distinct anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                _, owner, anchor = _block_anchors(read_words(texts), window)
                order = np.lexsort((anchor, owner)) if len(owner) else np.zeros(0, np.int64)
                owner, anchor = owner[order], anchor[order]
                new = np.ones(len(owner), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])
                rows = pa.array(first + owner[new])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), batch.column(1).take(rows), batch.column(0).take(rows)], names=["anchor", "text_key", "id"])

    return docs.select("id", "text_key", "text").mapInArrow(find, schema_of([], "anchor long, text_key long").add(docs.schema["id"]))


def _blocks(marked: DataFrame, window: int) -> DataFrame:
    """(block, id, text_key, word): the blocks whose anchor is in the row's ``anchors``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                words = read_words(texts)
                at, owner, anchor = _block_anchors(words, window)
                _, _, block = words.runs(window)
                lists = batch.column(3).slice(first, len(texts))
                shared = np.asarray(lists.flatten()).view(np.uint64)
                shared_owner = np.repeat(np.arange(len(texts)), np.asarray(lists.value_lengths().fill_null(0)))
                # An anchor belongs to its text: mix both into one number and compare those.
                salt = np.uint64(0xA24BAED4963EE407)
                kept = np.isin(anchor + owner.astype(np.uint64) * salt, shared + shared_owner.astype(np.uint64) * salt)
                rows = pa.array(first + owner[kept])
                word = (at - words.first[owner])[kept].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(block[kept].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(word)], names=["block", "id", "text_key", "word"])

    return marked.select("id", "text_key", "text", "anchors").mapInArrow(find, schema_of([], "block long").add(marked.schema["id"]).add("text_key", marked.schema["text_key"].dataType).add("word", schema_of([], "word int")["word"].dataType))


def _factors(words: np.ndarray, sources: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Greedy parse: (first word, word after the last, source) of each factor, in order.

    ``words`` are the block starts found in earlier documents and ``sources`` the documents.  A factor
    runs on while the next block comes from the same source.  Factors overlap where a boundary block
    comes from another source than the blocks before it.
    """
    order = np.argsort(words, kind="stable")
    words, sources = words[order], sources[order]
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words) > 1) | (sources[1:] != sources[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(words)) - 1
    return list(zip(words[first].tolist(), (words[last] + window).tolist(), sources[first].tolist()))


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of any ``window``-word run that a document with a smaller id holds.

    All columns stay; three are added: ``n_words`` and ``n_removed``, counted on the input text, and
    ``factors``, the copied spans as (first word, end word, source id).  White space between kept words
    stays as it was.  Runs are judged on the input, not on what is left of it.

    Ids are integers.  Rows that share an id never cut each other.  A row with a null id is neither cut
    nor a source.  A null text stays null and has no words.  Texts shorter than ``window`` words stay.
    An exact copy of a longer text is one factor.  Columns of ``docs`` with the added names are replaced.
    """
    work = WorkTables(docs.sparkSession, "substring-dedup")
    id_type = docs.schema[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("text_key"), F.hash(text_col).alias("text_key2"))

    # Exact copies: the smallest id of each text keeps it and stands for the others.
    owners = texts.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text_key", "text_key2")
    kept_by = owners.groupBy("text_key", "text_key2").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").drop("last")

    anchors = work.save(_anchors(texts.where("id IS NOT NULL"), window), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a <> b").select("anchor")
    marks = anchors.join(shared, "anchor").groupBy("id", "text_key").agg(F.collect_set("anchor").alias("anchors"))
    marks = marks.join(kept_by, "text_key", "left").where("owner IS NULL OR id = owner").select("id", "text_key", "anchors")

    blocks = work.save(_blocks(texts.join(marks, ["id", "text_key"]), window), "blocks")
    work.drop("anchors")
    sources = blocks.groupBy("block").agg(F.min("id").alias("source"), F.max("id").alias("last")).where("source < last").drop("last")
    found = blocks.join(sources, "block").where("id > source")
    found = found.groupBy("id", "text_key").agg(F.collect_list(F.struct("word", "source")).alias("found"))

    rest = [c for c in docs.columns if c not in ("n_words", "n_removed", "factors")]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_key"), F.hash(text_col).alias("row_key2"))
    rows = rows.join(found, (F.col("row_id") == F.col("id")) & (F.col("row_key") == F.col("text_key")), "left").drop("id", "text_key")
    rows = rows.join(kept_by, (F.col("row_key") == F.col("text_key")) & (F.col("row_key2") == F.col("text_key2")) & (F.col("row_id") > F.col("owner")), "left")
    added = [F.col(c).alias(free_name(docs, f"found_{i}")) for i, c in enumerate(("owner", "found.word", "found.source"))]
    ready = rows.select(*[F.col("row")[c].alias(c) for c in rest], *added)
    schema = schema_of([docs.schema[c] for c in rest], f"n_words long, n_removed long, factors array<struct<start: int, `end`: int, source: {id_type.dataType.simpleString()}>>")
    at = rest.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, places, source_ids = batch.columns[len(rest) :]
            for first, block in text_blocks(batch.column(at)):
                words = read_words(block)
                out, removed, all_factors = [], [], []
                for i, n in enumerate(words.counts.tolist()):
                    row, factors = first + i, []
                    if owner[row].is_valid and n >= window:
                        factors = [(0, n, owner[row].as_py())]
                    elif places[row].is_valid:
                        factors = _factors(np.asarray(places[row].values), np.asarray(source_ids[row].values), window)
                    text, gone, done, parts = block[i], 0, 0, []
                    begin, base = words.text_starts[i], words.first[i]
                    for start, end, _ in factors:
                        start = max(start, done)
                        if end <= start:
                            continue
                        cut_from = words.starts[base + start] - begin
                        cut_to = words.starts[base + end] - begin if end < n else len(text)
                        parts.append((cut_from, cut_to))
                        gone, done = gone + end - start, end
                    position, kept = 0, []
                    for cut_from, cut_to in parts:
                        kept.append(text[position:cut_from])
                        position = cut_to
                    out.append((b"".join(kept) + text[position:]).decode() if batch.column(at)[row].is_valid else None)
                    removed.append(gone)
                    all_factors.append([{"start": a, "end": b, "source": s} for a, b, s in factors])
                part = batch.slice(first, len(block))
                columns = part.columns[: len(rest)]
                columns[at] = pa.array(out, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(all_factors, FACTORS)], names=schema.names)

    return ready.mapInArrow(cut, schema)


FACTORS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64())]))
