"""Byte-level BPE: texts to token ids and back, over whole tables.

:func:`encode_texts` adds the token ids of each text and the byte offset at which each token starts;
:func:`decode_ids` turns ids back into bytes.  Both are one pass over the rows without a shuffle.
Texts are split by :mod:`cohortwise.llm.presplit`; each distinct slice is merged once per worker and
then looked up.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.llm.presplit import split_points
from cohortwise.llm.tables import free_name, schema_of

#: Slices up to this many bytes are kept as two exact 64-bit keys and merged many at a time.
SHORT = 16
#: Slots for remembered slices; a later slice takes the slot of an earlier one. Bounds memory, not results.
SLOTS = 2**19
#: Ids remembered before the worker starts anew.
REMEMBERED_IDS = 4_000_000
#: Characters encoded at a time, unless one text alone is longer.
BLOCK_CHARS = 250_000
#: Above every rank.
NO_PAIR = 2**40
#: Masks that keep the first n of 8 little-endian bytes.
KEPT_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def _read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def vocabulary_from_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a ``.tiktoken`` rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, _read_bytes(path).splitlines())}


def vocabulary_from_json(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level ``tokenizer.json``, whose strings stand for bytes.

    Printable Latin-1 characters stand for themselves and all other bytes for code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    model = json.loads(_read_bytes(path))["model"]
    return {bytes(byte_of[c] for c in token): number for token, number in model["vocab"].items()}


class ByteBpe:
    """Encoder and decoder for one vocabulary, in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), 2**62], np.int64)
        self.pair_ranks = np.array([*(pairs[k] for k in sorted(pairs)), NO_PAIR], np.int64)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair of ids joins to, NO_PAIR if none; ids below 0 stand for no part."""
        key = np.where((left < 0) | (right < 0), -1, left << 32 | np.maximum(right, 0))
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_PAIR)

    def _merge_short(self, source: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of slices of ``source``, one after the other, and how many each has.

        Every round joins one pair, the lowest and leftmost, in every slice that still has one.
        """
        width = int(sizes.max()) + 1
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self.of_byte[source[starts[:, None] + columns]], -1)
        ranks = self._pair_rank(ids[:, :-1], ids[:, 1:])
        result = np.full(ids.shape, -1, np.int64)
        rows = np.arange(len(starts))
        while True:
            at = ranks.argmin(1)
            best = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            going = best != NO_PAIR
            if not going.all():
                result[rows[~going]] = ids[~going]
                rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
                if not len(rows):
                    break
            line = np.arange(len(rows))
            moved = columns[:-1] > at[:, None]
            np.copyto(ids[:, :-1], ids[:, 1:].copy(), where=moved)
            ids[:, -1] = -1
            ids[line, at] = best
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=moved[:, :-1])
            ranks[:, -1] = NO_PAIR
            ranks[line, at] = self._pair_rank(best, ids[line, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self._pair_rank(ids[left, at[left] - 1], best[left])
        return result[result >= 0], (result >= 0).sum(1)

    def _learn(self, source: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge slices not seen before and add their ids to the remembered ones: place and count of each."""
        place, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        new, held = [], sum(map(len, self.held))
        text = source.tobytes()
        whole = np.array([self.ranks.get(text[a : a + n], -1) for a, n in zip(starts.tolist(), sizes.tolist())], np.int64)
        known, short = np.flatnonzero(whole >= 0), (whole < 0) & (sizes <= SHORT)
        groups = [(known, whole[known], np.ones(len(known), np.int64))]
        for low in range(0, SHORT, 4):
            if len(at := np.flatnonzero(short & (sizes > low) & (sizes <= low + 4))):
                groups.append((at, *self._merge_short(source, starts[at], sizes[at])))
        for i in np.flatnonzero((whole < 0) & ~short).tolist():
            ids = self.merge(text[starts[i] : starts[i] + sizes[i]])
            groups.append((np.array([i]), ids, np.array([len(ids)])))
        for at, ids, counts in groups:
            place[at] = held + np.cumsum(counts) - counts
            count[at] = counts
            held += len(ids)
            new.append(ids.astype(np.uint32))
        self.held = [np.concatenate([*self.held, *new])]
        return place, count

    def merge(self, piece: bytes) -> np.ndarray:
        """Ids of one slice of any length: join the adjacent pair of lowest rank, leftmost first, until none is left."""
        end = len(piece)
        after = list(range(1, end + 1))  # where the part that starts here ends; 0 once it is joined to the left
        before = list(range(-1, end))
        waiting = [(rank, i, 2) for i in range(end - 1) if (rank := self.ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, length = heapq.heappop(waiting)
            middle = after[i]
            if not middle or middle == end or after[middle] - i != length:
                continue  # one of the two parts has changed since
            after[i] = stop = after[middle]
            after[middle] = 0
            before[stop] = i
            if stop < end and (rank := self.ranks.get(piece[i : after[stop]])) is not None:
                heapq.heappush(waiting, (rank, i, after[stop] - i))
            if (left := before[i]) >= 0 and (rank := self.ranks.get(piece[left:stop])) is not None:
                heapq.heappush(waiting, (rank, left, stop - left))
        parts, i = [], 0
        while i < end:
            parts.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return np.array(parts, np.int64)

    def _forget(self) -> None:
        self.held = [np.zeros(0, np.uint32)]
        # Workers keep these between tasks, so they are as narrow as slices of SHORT bytes allow.
        self.slot_words, self.slot_size = np.zeros((2, SLOTS), np.uint64), np.zeros(SLOTS, np.uint8)
        self.slot_place, self.slot_count = np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.uint8)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        filled = [t for t in texts if t]
        if not filled:
            return [b""] * len(texts)
        lengths = np.array([len(t) for t in filled], np.int64)
        text_starts = np.cumsum(lengths) - lengths
        joined = "".join(filled)
        points, to_byte = split_points(joined, text_starts)
        source = np.frombuffer(joined.encode() + bytes(2 * SHORT), np.uint8)
        starts = to_byte[points]
        sizes = np.diff(starts, append=len(source) - 2 * SHORT)

        # The slice itself is the key: its first 8 bytes, its next 8 and its length.
        words = np.ndarray(len(source) - 7, "<u8", source, strides=(1,))
        keys = np.empty((3, len(starts)), np.uint64)
        keys[0] = words[starts] & KEPT_BYTES[np.minimum(sizes, 8)]
        keys[1] = words[starts + 8] & KEPT_BYTES[np.clip(sizes - 8, 0, 8)]
        keys[2] = sizes
        mixed = (keys[0] * np.uint64(0x9E3779B97F4A7C15) ^ keys[1]) * np.uint64(0xC2B2AE3D27D4EB4F) + keys[2]
        slots = (mixed >> np.uint64(44)).astype(np.int64) % SLOTS
        if len(self.held[0]) > REMEMBERED_IDS:
            self._forget()
        place, count = self.slot_place[slots].astype(np.int64), self.slot_count[slots].astype(np.int64)
        missing = np.flatnonzero((self.slot_words[:, slots] != keys[:2]).any(0) | (self.slot_size[slots] != sizes) | (sizes > SHORT))
        if len(missing):
            missing = missing[np.argsort(mixed[missing], kind="stable")]
            own = keys[:, missing]
            first = np.concatenate([[True], (own[:, 1:] != own[:, :-1]).any(0)]) | (own[2] > SHORT)
            chosen = missing[first]
            new_place, new_count = self._learn(source, starts[chosen], sizes[chosen])
            which = np.cumsum(first) - 1
            place[missing], count[missing] = new_place[which], new_count[which]
            short = sizes[chosen] <= SHORT
            at = slots[chosen[short]]
            self.slot_place[at], self.slot_count[at] = new_place[short], new_count[short]
            self.slot_words[:, at], self.slot_size[at] = keys[:2, chosen[short]], sizes[chosen[short]]

        ends = np.cumsum(count)
        ids = self.held[0][np.repeat(place - ends + count, count) + np.arange(ends[-1])].astype("<u4").tobytes()
        bounds = [*(4 * (ends - count)[np.searchsorted(points, text_starts)]).tolist(), len(ids)]
        encoded = (ids[a:b] for a, b in zip(bounds, bounds[1:]))
        return [next(encoded) if t else b"" for t in texts]

    def offsets(self, ids: bytes) -> np.ndarray:
        """Byte offset in the text at which each token starts."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4" if lengths.sum() < 2**32 else "<u8")

    def decode(self, ids: bytes, offsets: np.ndarray | None = None) -> bytes:
        """The bytes that ids stand for; offsets, if kept from encoding, are not computed again."""
        numbers = np.frombuffer(ids, "<u4")
        if not len(numbers):
            return b""
        lengths = self.lengths[numbers]
        at = (np.cumsum(lengths) - lengths) if offsets is None else offsets.astype(np.int64)
        source = np.repeat(self.starts[numbers] - at, lengths)
        source += np.arange(len(source))
        return self.flat[source].tobytes()


@cache
def load(path: str) -> ByteBpe:
    """The encoder of a rank file or tokenizer.json, once per process."""
    return ByteBpe(vocabulary_from_json(path) if path.endswith(".json") else vocabulary_from_ranks(path))


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts (null: empty) in lists of limited total length."""
    block, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def vocabulary_path(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids", offsets_col: str = "offsets") -> DataFrame:
    """All columns of ``df`` but the text, with two binary columns.

    ``ids``: token ids as little-endian unsigned 32-bit integers.  ``offsets``: where each token
    starts in the UTF-8 text, in the same form.  A null or empty text gives empty binaries.  Rows,
    repeated ones too, stay as they are.  ``vocabulary`` must be readable on every worker.
    """
    rest = [c for c in df.columns if c != text_col]
    text = free_name(df, "text_")
    schema = schema_of([df.schema[c] for c in rest], f"`{ids_col}` binary, `{offsets_col}` binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            done = 0
            for block in blocks(batch.column(len(rest))):
                ids = bpe.encode_batch(block)
                starts = [bpe.offsets(x).astype("<u4").tobytes() for x in ids]
                columns = [batch.column(i).slice(done, len(block)) for i in range(len(rest))]
                done += len(block)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary()), pa.array(starts, pa.binary())], names=schema.names)

    return df.select(*rest, df[text_col].cast("string").alias(text)).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, vocabulary: str, ids_col: str = "ids", offsets_col: str = "offsets", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the decoded bytes of each row in place of the offsets; null ids give empty bytes."""
    rest = [c for c in df.columns if c != offsets_col]
    schema = schema_of([df.schema[c] for c in rest], f"`{bytes_col}` binary")
    at = rest.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                pairs = zip(part.column(at), part.column(len(rest)))
                texts = [bpe.decode(i.as_py() or b"", np.frombuffer(o.as_py(), "<u4") if o.is_valid else None) for i, o in pairs]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(rest)], pa.array(texts, pa.binary())], names=schema.names)

    return df.select(*rest, offsets_col).mapInArrow(decode, schema)
