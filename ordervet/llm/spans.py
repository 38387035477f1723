"""Hashes of words, shingles and byte spans, computed on Arrow text columns.

Texts are read straight from Arrow's UTF-8 buffers. One prefix sum over a
block of texts gives the hash of any span in it with two lookups, so words,
character n-grams and long windows cost array operations, not Python loops.
Equal spans have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_WORD_FACTORS = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * 2 + 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least `n` powers of an odd base modulo 2**64, kept for later blocks."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Consecutive whole texts: row `first + i` is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def lowered(self) -> Block:
        """The block with A-Z in lower case and all else as it is."""
        return Block(self.first, _LOWER[self.data], self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data))[:len(self.data)],
                  out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        shift = powers(pow(_BASE, -1, 2**64), len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts]
                   + (ends - starts).astype(np.uint64))

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The text (counted from the block's first) that holds each byte."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all runs of bytes other than ASCII white space."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = ~_SPACE[self.data]
        edges = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        before = np.concatenate([[False], inside[:-1]])
        before[edges] = False
        after = np.concatenate([inside[1:], [False]])
        after[edges[edges > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about `limit` bytes; null reads as empty.

    Texts are never cut: one longer than the limit is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Block(first, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def shingles(block: Block, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words and the text that holds each, in order.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none. Repeated shingles are repeated in the result.
    """
    starts, ends = block.words()
    words, rows = block.hashes(starts, ends), block.rows_of(starts)
    if not len(words):
        return words, rows
    limit = np.searchsorted(rows, rows, "right")
    begin = np.searchsorted(rows, rows, "left")
    at = np.arange(len(words))
    kept = np.flatnonzero((at + n <= limit) | (at == begin))
    total = np.zeros(len(kept), np.uint64)
    for j in range(n):
        inside = kept + j < limit[kept]
        total += np.where(inside, words[np.minimum(kept + j, len(words) - 1)]
                          * _WORD_FACTORS[j], np.uint64(j))
    return mix(total), rows[kept]


def shingle_sets(block: Block, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    values, rows = shingles(block, n)
    bounds = np.searchsorted(rows, np.arange(len(block) + 1))
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
