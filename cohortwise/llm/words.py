"""Words of many texts as arrays: positions and 64-bit hashes, without a Python loop over words.

A word is a run of characters other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return).  Those bytes never occur inside a multi-byte UTF-8 character, so texts are
handled as bytes.  Hashes of word runs come from prefix sums of a polynomial with an odd base, whose
inverse exists modulo 2**64: any run's hash takes one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd bases for bytes within words and for words within runs, with their inverses modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
#: Bytes handled at a time, unless one text alone is longer.
BLOCK_BYTES = 250_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes that separate words where punctuation does: all ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and lengthened as needed."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = held = np.multiply.accumulate(steps)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal runs wherever they lie."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=sums[1:])
    inverse = powers(pow(base, -1, 2**64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class WordBatch:
    """Words of a block of texts."""

    source: np.ndarray  #: UTF-8 bytes of all texts, a line feed after each
    text_starts: np.ndarray  #: first byte of each text; one more at the end
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: a hash for each word
    first: np.ndarray  #: index of each text's first word; one more at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes, or of the whole word if shorter."""
        return run_hashes(_BYTE_VALUES[self.source], self.starts, np.minimum(self.ends, self.starts + size), BYTE_BASE)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``length`` words within one text: first word, text and hash."""
        owner = np.repeat(np.arange(len(self.first) - 1), self.counts)
        at = np.arange(max(0, len(owner) - length + 1))
        at = at[owner[at] == owner[at + length - 1]] if len(at) else at
        return at, owner[at], run_hashes(self.hashes, at, at + length, WORD_BASE)


def read_words(texts: list[bytes], lower: bool = False, separators: np.ndarray = _SPACE) -> WordBatch:
    """Find and hash the words of some texts; ``lower`` maps A-Z to a-z first.

    ``separators`` marks the bytes between words: ASCII white space by default.
    """
    source = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if lower:
        source = _LOWER[source]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    text_starts = np.concatenate([[0], np.cumsum(sizes)])
    edges = np.flatnonzero(np.diff(separators[source], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = run_hashes(_BYTE_VALUES[source], starts, ends, BYTE_BASE)
    return WordBatch(source, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as bytes, null as empty) in blocks of ``limit`` bytes, or of one longer text."""
    first, block, size = 0, [], 0
    for row, text in enumerate(column.cast(pa.binary())):
        text = text.as_py() or b""
        if block and size + len(text) > limit:
            yield first, block
            first, block, size = row, [], 0
        block.append(text)
        size += len(text)
    if block:
        yield first, block
