"""Fuzzy fingerprints of texts, by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts next to it. Each piece gives one character of a signature, and
similar texts have signatures at a small edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordervet.llm.spans import Block, blocks

ROLLING_BYTES = 7
#: A signature has 32 to 64 characters where the text allows it. The 64th stands
#: for all the rest of the text.
SIGNATURE_LENGTH = 64
SMALLEST_SIZE = 2

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _cuts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Ends of possible pieces, and the largest power of two at which each is cut."""
    ends = np.arange(ROLLING_BYTES, len(block.data) + 1)
    rolling = block.hashes(ends - ROLLING_BYTES, ends)
    cut = (rolling & np.uint64(2**SMALLEST_SIZE - 1)) == 0
    ends, rolling = ends[cut], rolling[cut]
    inside = ends - ROLLING_BYTES >= block.offsets[block.rows_of(ends - 1)]
    ends, rolling = ends[inside], rolling[inside] | np.uint64(1 << 62)
    return ends, np.log2((rolling & (~rolling + np.uint64(1))).astype(np.float64)).astype(np.int64)


def _fingerprints(block: Block) -> list[str]:
    ends, sizes = _cuts(block)
    bounds = np.searchsorted(ends, block.offsets, "right")
    starts_of, ends_of, counts, chosen = [], [], [], []
    for i in range(len(block)):
        first, last = block.offsets[i], block.offsets[i + 1]
        here, size = ends[bounds[i]:bounds[i + 1]], sizes[bounds[i]:bounds[i + 1]]
        level = max(SMALLEST_SIZE, int(np.ceil(np.log2(max(last - first, 1) / SIGNATURE_LENGTH))))
        while level > SMALLEST_SIZE and np.count_nonzero(size >= level) < SIGNATURE_LENGTH // 2:
            level -= 1
        chosen.append(level)
        for step in (level, level + 1):
            cut = here[size >= step][:SIGNATURE_LENGTH - 1]
            if last > first and not (len(cut) and cut[-1] == last):
                cut = np.append(cut, last)
            ends_of.append(cut)
            starts_of.append(np.concatenate([[first], cut[:-1]]) if len(cut) else cut)
            counts.append(len(cut))
    hashes = block.hashes(np.concatenate(starts_of).astype(np.int64),
                          np.concatenate(ends_of).astype(np.int64))
    letters = _LETTERS[(hashes >> np.uint64(58)).astype(np.int64)].tobytes().decode()
    at = np.concatenate([[0], np.cumsum(counts)])
    return [f"{2**level}:{letters[at[2 * i]:at[2 * i + 1]]}:{letters[at[2 * i + 1]:at[2 * i + 2]]}"
            for i, level in enumerate(chosen)]


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text: piece size, and signatures for it and for twice it.

    Equal texts have equal fingerprints; null reads as empty.
    """
    return pa.array([x for block in blocks(text) for x in _fingerprints(block)], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Signatures are compared where their piece sizes agree: one minus their edit
    distance as a part of the longer one. Fingerprints with no size in common
    are not alike at all.
    """
    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest > 0, 1 - F.levenshtein(x, y) / longest).otherwise(1.0)

    (size_a, one_a, two_a), (size_b, one_b, two_b) = (
        [F.split_part(x, F.lit(":"), F.lit(i)) for i in (1, 2, 3)] for x in (a, b))
    size_a, size_b = size_a.cast("long"), size_b.cast("long")
    return (F.when(a == b, 1.0).when(size_a == size_b, F.greatest(alike(one_a, one_b), alike(two_a, two_b)))
            .when(size_a == 2 * size_b, alike(one_a, two_b))
            .when(size_b == 2 * size_a, alike(two_a, one_b)).otherwise(0.0))
