"""Sample documents so that their word n-grams come to resemble a target collection.

Every run of one to three words falls into one of a fixed number of buckets.  A bucket's gain is the
logarithm of how much more often the target uses it than the documents do, and a document's weight is
the sum of gains over its runs.  Noise that is fixed by the document's id turns the highest weights into
a draw without replacement.

Runs repeat a lot.  Each batch puts its words, and then its runs of words, into open-addressed tables,
where they are found by a 64-bit xxHash and told apart by their content.  A slot holds the bucket of its
run, so buckets are computed once per distinct run, and every occurrence looks its own up by slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables, schema_of
from cohortwise.llm.words import PUNCTUATION, text_blocks

#: Bytes of text whose runs share a table.
BYTES = 500_000
#: Words of this many bytes or more are handled one at a time.
LONG = 32
#: The five primes of 64-bit xxHash.
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _add_lane(h: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(h ^ _turn(lane * PRIMES[1], 31) * PRIMES[0], 27) * PRIMES[0] + PRIMES[3]


def _finish(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(33)) * PRIMES[1]
    h = (h ^ h >> np.uint64(29)) * PRIMES[2]
    return h ^ h >> np.uint64(32)


def intern(keys: np.ndarray, equal: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Put items into an open-addressed table: each item's slot, and each slot's first-come item.

    ``keys`` are the items' hashes; ``equal`` compares items by number, pair by pair.  Slots in use are
    numbered without gaps.
    """
    room = 1 << (2 * len(keys)).bit_length()
    held = np.full(room, -1, np.int64)
    slot = (keys & np.uint64(room - 1)).astype(np.int64)
    waiting = np.arange(len(keys))
    while len(waiting):
        tried = slot[waiting]
        free = held[tried] < 0
        held[tried[free]] = waiting[free]
        holder = held[tried]
        same = keys[holder] == keys[waiting]
        same[same] = equal(holder[same], waiting[same])
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (room - 1)
    used = held >= 0
    return (np.cumsum(used) - 1)[slot], held[used]


class Words:
    """Words of some texts: letters, digits and non-ASCII characters, with A-Z lower-cased."""

    def __init__(self, texts: list[bytes]):
        raw = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        edges = np.flatnonzero(np.diff(PUNCTUATION[raw], prepend=True))
        self.source = np.concatenate([raw, np.zeros(8, np.uint8)])
        self.starts, self.sizes = edges[::2], edges[1::2] - edges[::2]
        self.owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.starts, side="right")
        self.counts = np.bincount(self.owner, minlength=len(texts))

    def text(self, word: int) -> bytes:
        return self.source[self.starts[word] : self.starts[word] + self.sizes[word]].tobytes()

    def _bytes(self, words: np.ndarray, done: int) -> np.ndarray:
        """Up to eight bytes of each word from its byte ``done`` on, as a little-endian number."""
        spare = np.uint64(8) * (8 - np.minimum(self.sizes[words] - done, 8)).astype(np.uint64)
        return np.ndarray(len(self.source) - 7, "<u8", self.source, strides=(1,))[self.starts[words] + done] << spare >> spare

    def hashes(self) -> np.ndarray:
        """64-bit xxHash of every word."""
        one, two, three, _, five = PRIMES
        result = five + self.sizes.astype(np.uint64)
        short = np.flatnonzero(self.sizes < LONG)
        for done in range(0, LONG, 8):
            some = short[self.sizes[short] >= done + 8]
            result[some] = _add_lane(result[some], self._bytes(some, done))
        at, left = self.sizes & ~7, self.sizes & 7
        some = short[left[short] >= 4]
        result[some] = _turn(result[some] ^ (self._bytes(some, at[some]) & np.uint64(0xFFFFFFFF)) * one, 23) * two + three
        at, left = self.sizes & ~3, self.sizes & 3
        for byte in range(3):
            some = short[left[short] > byte]
            result[some] = _turn(result[some] ^ self.source[self.starts[some] + at[some] + byte].astype(np.uint64) * five, 11) * one
        result = _finish(result)
        long = np.flatnonzero(self.sizes >= LONG)
        result[long] = [xxhash.xxh64_intdigest(self.text(word)) for word in long.tolist()]
        return result

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` have the same bytes, pair by pair."""
        same = self.sizes[a] == self.sizes[b]
        short = np.flatnonzero(same & (self.sizes[a] < LONG))
        for done in range(0, LONG, 8):
            short = short[self.sizes[a[short]] > done]
            same[short] &= self._bytes(a[short], done) == self._bytes(b[short], done)
        for pair in np.flatnonzero(same & (self.sizes[a] >= LONG) & (a != b)).tolist():
            same[pair] = self.text(a[pair]) == self.text(b[pair])
        return same


def _checksum_shifts() -> np.ndarray:
    """What a CRC-32 becomes when 0 .. LONG more bytes follow, for each value of each of its four bytes."""
    step = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONG):
        tables.append(step[tables[-1] & np.uint32(255)] ^ tables[-1] >> np.uint32(8))
    return np.stack(tables)


_SHIFTS = _checksum_shifts()


def run_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words of each text: CRC-32 modulo ``buckets``.

    Returns the bucket of every run, text by text; the first run of each text and one more; and each
    text's number of words.
    """
    words = Words(texts)
    word, kinds = intern(words.hashes(), words.equal)
    names = [words.text(k) for k in kinds.tolist()]
    alone, spaced = (np.array([zlib.crc32(mark + name) for name in names], np.uint32) for mark in (b"", b" "))
    sizes = words.sizes[kinds]
    found, owners = [], []
    for n in range(1, longest + 1):
        at = np.arange(max(0, len(word) - n + 1))
        at = at[words.owner[at] == words.owner[at + n - 1]]
        parts = np.stack([word[at + i] for i in range(n)])
        keys = np.full(len(at), PRIMES[4] + np.uint64(8 * n))
        for part in parts:
            keys = _add_lane(keys, part.astype(np.uint64))
        slot, first = intern(_finish(keys), lambda a, b, parts=parts: (parts[:, a] == parts[:, b]).all(0))
        kept = parts[:, first]
        sums = alone[kept[0]]
        for part in kept[1:]:
            length = np.minimum(sizes[part] + 1, LONG)
            sums = _SHIFTS[length, 0, sums & 255] ^ _SHIFTS[length, 1, sums >> 8 & 255] ^ _SHIFTS[length, 2, sums >> 16 & 255] ^ _SHIFTS[length, 3, sums >> 24] ^ spaced[part]
        for run in np.flatnonzero((sizes[kept[1:]] >= LONG).any(0)).tolist():
            sums[run] = zlib.crc32(b" ".join(names[w] for w in kept[:, run]))
        bucket = sums.astype(np.int64) % buckets
        found.append(bucket[slot])
        owners.append(words.owner[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(texts) + 1)), words.counts


def _kind(buckets: int) -> np.dtype:
    """The smallest little-endian number that holds a bucket."""
    return np.min_scalar_type(buckets - 1).newbyteorder("<")


def _bucketed(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(id, words, buckets) of each row of (id, text): the buckets of its runs as packed numbers."""
    kind = _kind(buckets)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1), BYTES):
                found, starts, words = run_buckets(block, longest, buckets)
                packed = found.astype(kind)
                runs = [packed[a:b].tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), pa.array(words), pa.array(runs, pa.binary())], names=["id", "words", "buckets"])

    return texts.mapInArrow(read, schema_of([texts.schema["id"]], "words long, buckets binary"))


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """floor(1000 ln(share in the target / share in the source)), each count raised by one."""
    wide, narrow = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * wide / ((s + 1) * narrow))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def in_order(rows: DataFrame, order: list, work: WorkTables, name: str) -> DataFrame:
    """``rows`` stored in the given order with ``position``, counted from 1 over the whole table.

    Rows are numbered within each sorted partition; only the partitions' sizes are added up.
    """
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id())
    stored = work.save(numbered, name).withColumn("part", F.shiftright("position", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("position").bitwiseAND((1 << 33) - 1) + 1
    return stored.join(F.broadcast(sizes), "part").withColumn("position", place).drop("part", "before")


def _totals(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall into each bucket; one number per bucket reaches the driver."""
    kind = _kind(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                totals += np.bincount(np.frombuffer(runs.as_buffer(), kind), minlength=buckets)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in bucketed.select("buckets").mapInArrow(count, schema_of([], "bucket long, n long")).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 5, longest: int = 3, buckets: int = 10_000, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents of ``min_words`` words or more, by likeness to ``target``.

    Returns for every row its id, ``n_features`` (its runs of words), ``weight`` (the sum of their gains),
    ``score`` (the weight with noise from ``seed`` and the id) and ``rank`` from 1 among those drawn, null
    for the others.  The highest scores are drawn, ties going to the smaller id.

    Null and empty texts have no runs and weight 0.  Repeated rows are documents of their own with equal
    scores.  With an empty target, buckets that the documents use least gain most.  A null id has no
    noise, so it gets no score and is never drawn.  The buckets of all runs are stored once, in about the
    size of the texts, since both the totals and the weights need them.
    """
    work = WorkTables(docs.sparkSession, "importance")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    bucketed = work.save(_bucketed(rows, longest, buckets), "buckets")
    wanted = _bucketed(target.select(F.lit(0).alias("id"), F.col(target_col).cast("string")), longest, buckets)
    gains, kind = bucket_gains(_totals(wanted, buckets), _totals(bucketed, buckets)), _kind(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(runs.as_buffer(), kind) for runs in batch.column(2)]
            columns = [*batch.columns[:2], pa.array([len(runs) for runs in found], pa.int64()), pa.array([gains[runs].sum() for runs in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "words", "n_features", "weight"])

    weighed = bucketed.mapInArrow(weigh, schema_of([rows.schema["id"]], "words long, n_features long, weight long"))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = scored.withColumn("fits", (F.col("words") >= min_words) & F.col("id").isNotNull())
    ranked = in_order(scored, [F.desc("fits"), F.desc("score"), F.asc("id")], work, "ranked")
    work.drop("buckets")
    drawn = ranked.where("fits").count() * percent // 100
    rank = F.when(F.col("fits") & (F.col("position") <= drawn), F.col("position"))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
