"""Texts with their words joined by single spaces, as the phrase operators read them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordervet.llm.spans import Block


@dataclass
class Words:
    """The words of a block: word i is text.data[starts[i]:ends[i]].

    One space stands between neighbours. `rows` names the text of each word,
    `pieces` the part of a text; words of one piece follow each other directly.
    """

    text: Block
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


def joined_words(block: Block, blanks: bytes, stops: bytes = b"") -> Words:
    """Cut texts into words at ASCII characters; `stops` also end a piece."""
    data, edge = block.data, np.zeros(len(block.data) + 1, bool)
    edge[block.offsets] = True
    outer = np.concatenate([[True], _table(blanks + stops)[data], [True]])
    inside = ~outer[1:-1]
    starts = np.flatnonzero(inside & (outer[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (outer[2:] | edge[1:])) + 1
    sizes, order = ends - starts, np.arange(len(starts))
    text = np.full(int(sizes.sum()) + len(sizes), ord(" "), np.uint8)
    text[np.arange(len(text) - len(sizes)) + np.repeat(order, sizes)] = data[inside]
    to = np.cumsum(sizes + 1) - 1
    rows = block.rows_of(starts)
    pieces = rows + np.cumsum(_table(stops)[data])[starts] if len(starts) else rows
    return Words(Block(0, text, np.array([0, len(text)])), to - sizes, to, rows, pieces)
