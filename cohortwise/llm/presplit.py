"""Pre-tokenisation without regular expressions: where a byte-level BPE text is split.

The split rule of the public 50k byte-level vocabularies cuts a text into English contractions
(``'s 't 're 've 'm 'll 'd``), runs of letters, runs of digits and runs of other symbols, each run
taking one space before it along, and white space.  Here every code point becomes a small class
number (with one or two characters of look-ahead folded in), each class is a transition function
between eight states, and composing functions is associative.  A blocked prefix scan over function
numbers therefore yields the state before every character of a whole batch of texts at once.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import tiktoken

#: States: what the token being read is.  START also means "the last token has ended".
START, LETTERS, DIGITS, SYMBOLS, SPACES, SPACE_BEFORE, ONE_LEFT, TWO_LEFT = range(8)
#: Classes of characters.
(LETTER, DIGIT, SYMBOL, QUOTE_1, QUOTE_2, SPACE_INSIDE, SPACE_LAST, OTHER_SPACE_LAST) = range(8)

#: The code points that count as white space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a token starts at the character."""
    if kind == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (START if state == ONE_LEFT else ONE_LEFT), False
        return LETTERS, state not in (LETTERS, SPACE_BEFORE)
    if kind == DIGIT:
        return DIGITS, state not in (DIGITS, SPACE_BEFORE)
    if kind == SPACE_INSIDE:
        return SPACES, state != SPACES
    if kind == SPACE_LAST:
        return SPACE_BEFORE, True
    if kind == OTHER_SPACE_LAST:
        return START, True
    if kind == SYMBOL or state in (SYMBOLS, SPACE_BEFORE):
        return SYMBOLS, state not in (SYMBOLS, SPACE_BEFORE)
    return (ONE_LEFT if kind == QUOTE_1 else TWO_LEFT), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(result of function f in state s, composition table, whether a token starts, size).

    Functions 0-7 are the classes; 8-15 the same classes at the first character of a text, where
    whatever was read before doesn't matter; 16 is the identity; the rest arise by composing.
    """
    found = [tuple(_step(s, kind)[0] for s in range(8)) for kind in range(8)]
    found += [(f[START],) * 8 for f in found]
    found.append(tuple(range(8)))
    number = {}
    for i, f in enumerate(found):
        number.setdefault(f, i)
    rows: list[list[int]] = []
    i = 0
    while i < len(found):
        for g in found[:17]:
            h = tuple(g[s] for s in found[i])
            if h not in number:
                number[h] = len(found)
                found.append(h)
        i += 1
    for f in found:
        rows.append([number[tuple(g[s] for s in f)] for g in found])
    starts = np.array([[_step(s, kind)[1] for s in range(8)] for kind in range(8)])
    return np.array(found, np.uint8), np.array(rows, np.uint16), starts, len(found)


@cache
def _kinds() -> np.ndarray:
    """Class of each code point, before look-ahead.

    Which code points are letters or digits depends on the Unicode version.  The installed
    tokenizer library is asked once per process, so that both agree on new scripts.
    """
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        probe = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(probe.encode_ordinary(every)).decode()
        table[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    table[WHITE_SPACE] = SPACE_INSIDE
    return table


def _scan(functions: np.ndarray) -> np.ndarray:
    """The state before each character, by composing functions in blocks and then across blocks."""
    results, compose, _, size = _automaton()
    flat = compose.ravel()
    width = 64

    def prefixes(f: np.ndarray) -> np.ndarray:
        """Composition of f[0..i] for every i."""
        if len(f) <= width:
            out = f.astype(np.uint16)
            for i in range(1, len(out)):
                out[i] = compose[out[i - 1], out[i]]
            return out
        rows = -(-len(f) // width)
        grid = np.full(rows * width, 16, np.uint16)
        grid[: len(f)] = f
        grid = np.ascontiguousarray(grid.reshape(rows, width).T)
        for i in range(1, width):
            grid[i] = flat.take(grid[i - 1].astype(np.intp) * size + grid[i])
        before = np.concatenate([[16], prefixes(grid[-1])[:-1]]).astype(np.intp) * size
        for i in range(width):
            grid[i] = flat.take(before + grid[i])
        return grid.T.reshape(-1)[: len(f)]

    states = np.empty(len(functions), np.uint8)
    states[0] = START
    states[1:] = results[prefixes(functions)[:-1], START]
    return states


def split_points(joined: str, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``joined`` where tokens start, and the place of each character in the UTF-8 bytes.

    ``joined`` is a batch of texts without separators; ``text_starts`` has the position of each
    text, none of them empty.  No token crosses from one text into the next.
    """
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _kinds()[codes]
    last = np.zeros(len(codes), bool)
    last[text_starts[1:] - 1] = True
    last[-1] = True

    space = kinds == SPACE_INSIDE
    at = np.flatnonzero(space[:-1] & ~space[1:] & ~last[:-1])
    kinds[at] = np.where(codes[at] == 32, SPACE_LAST, OTHER_SPACE_LAST)

    at = np.flatnonzero((codes == ord("'")) & ~last)
    following = codes[at + 1]
    kinds[at[np.isin(following, [ord(c) for c in "stmd"])]] = QUOTE_1
    inside = ~last[at + 1]
    at, following = at[inside], following[inside]
    after = codes[at + 2]
    pair = np.isin(following, [ord("r"), ord("v")]) & (after == ord("e")) | (following == ord("l")) & (after == ord("l"))
    kinds[at[pair]] = QUOTE_2

    functions = kinds.copy()
    functions[text_starts] += 8
    states = _scan(functions)
    states[text_starts] = START
    starts = _automaton()[2]
    widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    return np.flatnonzero(starts[kinds, states]), np.cumsum(widths) - widths
