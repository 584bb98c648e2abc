"""Rows of different lengths in flat numpy arrays, and a growing table of encoded words."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


def take_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Concatenate the given rows of a ragged array."""
    sizes = lengths[rows]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    shift = np.repeat(starts[rows] - ends + sizes, sizes)
    shift += np.arange(ends[-1])
    return flat[shift]


class _Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number


class WordTable:
    """Token ids of words, each encoded once however often it occurs.

    ``encode`` turns a list of distinct words into flat ids and the number of ids per word.
    The table is emptied when it holds more than ``limit`` words, which bounds its memory
    and changes no result.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 250_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self):
        self.numbers = _Numbering()
        self.flat = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def ids(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, given as lists of words, and the number of ids per text."""
        if len(self.numbers) > self.limit:
            self._clear()
        counts = np.array([len(t) for t in texts], np.int64)
        rows = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int32, int(counts.sum()))
        if self.numbers.new:
            flat, lengths = self.encode(self.numbers.new)
            self.numbers.new = []
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
        per_word = np.concatenate([[0], np.cumsum(self.lengths[rows])])
        bounds = per_word[np.concatenate([[0], np.cumsum(counts)])]
        return take_rows(self.flat, self.starts, self.lengths, rows), np.diff(bounds)
