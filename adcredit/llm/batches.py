"""Words of Arrow text batches as flat numpy arrays.

A batch's texts lie in one UTF-8 buffer, so word limits, word hashes and word
prefixes are found for all of them by a few array passes, with no Python loop
over words. Separators and word bytes are given as a 256-entry table; every
byte of a non-ASCII character is above 0x7F, so tables that treat those bytes
alike are exact at character level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 19) - 1
"""Texts are worked on in runs of about this many bytes, so that memory does not grow with a batch."""

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_table(pattern_bytes: set[int], inside: bool = True) -> np.ndarray:
    """True for the given bytes (or for all others)."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table if inside else ~table


NOT_SPACE = byte_table({0x20, *range(0x09, 0x0E)}, inside=False)
LETTERS_AND_DIGITS = byte_table({*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)})
LETTERS = byte_table({*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)})

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(size, np.uint64(_BASE))
    down = np.full(size, np.uint64(inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@dataclass
class Texts:
    """Rows `first` to `first + len(offsets) - 1` of a batch: their bytes and where each text starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column (null: empty) in runs of about `limit` bytes, one text at least."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words:
    """The words of some texts: start and stop byte, row, and 64-bit hashes of the A-Z lower-cased bytes."""

    def __init__(self, texts: Texts, word_bytes: np.ndarray):
        data, offsets = texts.data, texts.offsets
        self.texts = texts
        inside = word_bytes[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
        ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
        self.start = np.flatnonzero(begins)
        self.stop = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        """Word number at which each text starts; one more entry than texts."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts.rows), self.counts)

    def hashes(self, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
        """Hash of every word, then for each length of `prefixes` the hash of its first bytes (0: the word is shorter)."""
        size = len(self.texts.data)
        if not len(self.start):
            return [np.zeros(0, np.uint64) for _ in range(1 + len(prefixes))]
        up, down = _powers(1 << max(19, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[LOWER[self.texts.data]] * up[:size], out=sums[1:])
        before, scale = sums[self.start], down[self.start]
        found = [mix((sums[self.stop] - before) * scale)]
        for n in prefixes:
            reach = np.minimum(self.start + n, size)
            value = mix((sums[reach] - before) * scale + np.uint64(n))
            found.append(np.where(self.stop - self.start >= n, value, np.uint64(0)))
        return found


def word_hash(word: str) -> np.uint64:
    """The hash that `Words.hashes` gives to `word`."""
    raw = word.encode()
    return Words(Texts(0, np.frombuffer(raw, np.uint8), np.array([0, len(raw)])), np.ones(256, bool)).hashes()[0][0]


def characters_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Code points of a UTF-8 text that start before each byte position."""
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    return starts[positions]
