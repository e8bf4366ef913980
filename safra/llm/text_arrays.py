"""Words, word hashes and shingles of whole text columns as numpy arrays.

Spark hands Python workers Arrow batches whose strings lie one after another in a
single buffer. These functions find and hash all words of such a batch with a few
array operations instead of a Python call per word. Texts are worked through in
pieces of about ``PIECE`` bytes that end between words, so memory stays bounded
for very long texts while every word is still seen whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def word_bytes(separators: bytes, signs: bytes = b"") -> np.ndarray:
    """The kind of each byte value: 0 between words, 1 inside words, 2 for ``signs``, which make words of their own."""
    kinds = np.ones(256, np.uint8)
    kinds[list(signs)] = 2
    kinds[list(separators)] = 0
    return kinds


_SPACE = b" \t\n\x0b\x0c\r"
_NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())
#: Words end at white space only.
BY_SPACE = word_bytes(_SPACE)
#: Words are runs of letters, digits and characters beyond ASCII.
ALPHANUMERIC = word_bytes(_NOT_ALPHANUMERIC)
#: The same, and runs of punctuation are words too.
WITH_PUNCTUATION = word_bytes(_SPACE, _NOT_ALPHANUMERIC)
LINES = word_bytes(b"\n")


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_ODD))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        n = max(n, 2 * PIECE)
        _powers["up"] = np.cumprod(np.full(n, _U(_ODD)))
        _powers["down"] = np.cumprod(np.full(n, _U(_INVERSE)))
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins; the last offset ends the last text. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE`` bytes. Each begins with a text or with the first of some separators, so it cuts neither words nor gaps."""
    start = 0
    while start < len(data):
        at = start + PIECE
        if at >= len(data):
            yield start, len(data)
            return
        text_end, step = int(offsets[np.searchsorted(offsets, at)]), 256
        while at < text_end:
            between = kinds[data[at - 1:min(at + step, text_end)]] == 0
            found = np.flatnonzero(between[1:] & ~between[:-1])
            if len(found):
                at += int(found[0])
                break
            at, step = min(at + step, text_end), 2 * step
        yield start, at
        start = at


def hash_ranges(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each given range of bytes."""
    up, down = _power_tables(len(part) + 1)
    sums = np.zeros(len(part) + 1, _U)
    np.cumsum(values[part] * up[:len(part)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(column: pa.Array, kinds: np.ndarray = BY_SPACE, fold: bool = True,
                with_places: bool = False) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all words of a column, and the bounds of each text's words.

    The words of text i are ``hashes[bounds[i]:bounds[i + 1]]``. ``fold`` ignores the case
    of A to Z. ``with_places`` adds the byte buffer and where each word starts and ends in it.
    """
    data, offsets = text_buffer(column)
    values = _FOLDED_VALUES if fold else _BYTE_VALUES
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    hashes, starts, ends = [], [], []
    for begin, end in pieces(data, offsets, kinds):
        part = data[begin:end]
        kind = kinds[part]
        fresh = np.ones(len(part) + 1, bool)  # no word reaches across these places
        fresh[1:-1] = kind[1:] != kind[:-1]
        first, last = np.searchsorted(text_starts, [begin, end])
        fresh[text_starts[first:last] - begin] = True
        word_start = np.flatnonzero((kind > 0) & fresh[:-1])
        word_end = np.flatnonzero((kind > 0) & fresh[1:]) + 1
        hashes.append(hash_ranges(part, word_start, word_end, values))
        starts.append(word_start + begin)
        if with_places:
            ends.append(word_end + begin)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    found = np.concatenate(hashes) if hashes else np.zeros(0, _U)
    bounds = np.searchsorted(starts, offsets)
    if with_places:
        return found, bounds, data, starts, np.concatenate(ends) if ends else np.zeros(0, np.int64)
    return found, bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, whichever text they are from."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    total = np.full(n, _U(size))
    for j in range(size):
        total *= _U(_ODD)
        total += words[j:j + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text.

    A text with fewer words has its whole sequence as its one shingle, a text without words none.
    """
    words, bounds = word_hashes(column)
    windows = window_hashes(words, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a:b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, _U)
