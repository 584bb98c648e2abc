"""Quality rules that find repetition inside documents with suffix arrays of words."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from punchclock.llm.texts import add_text_columns

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COLUMNS = StructType(
    [StructField(c, LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [
        StructField("base_failed", BooleanType()),
        StructField("repeated_fraction", DoubleType()),
        StructField("longest_repeat", LongType()),
        StructField("kept", BooleanType()),
    ]
)


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on occur elsewhere in the same document too.

    Suffixes are sorted by prefix doubling, separately per document but all at once; ``doc``
    numbers the documents in order. A suffix lies in the deepest interval of the suffix array
    whose members share a prefix, so its longest repeat is the larger of the common prefixes
    with its two neighbours.
    """
    n = len(words)
    result = np.zeros(n, np.int32)
    if not n:
        return result
    end = np.searchsorted(doc, doc, side="right")
    key = doc.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    fresh = np.diff(key[order], prepend=-1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels = [rank]
    width = 1
    while True:
        sorted_rank = levels[-1][order]
        same = sorted_rank[1:] == sorted_rank[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        place = order[tied]
        after = place + width
        following = np.where(after < end[place], levels[-1][np.minimum(after, n - 1)], -1)
        group = sorted_rank[tied]
        inner = np.lexsort((following, group))
        order[tied] = place = place[inner]
        group, following = group[inner], following[inner]
        new = np.ones(len(tied), bool)
        new[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        rank = levels[-1].copy()
        rank[place] = np.maximum.accumulate(np.where(new, tied, 0))
        levels.append(rank)
        width *= 2
    first = levels[0][order]
    pairs = np.flatnonzero(first[1:] == first[:-1])
    a, b = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < end[a]) & (y < end[b])
        equal = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        common += equal * (1 << level)
    np.maximum.at(result, a, common)
    np.maximum.at(result, b, common)
    return result


def _covered(repeats: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words; spans are cut at ``most``."""
    at = np.arange(len(repeats))
    length = repeats if most is None else np.minimum(repeats, most)
    return np.maximum.accumulate(np.where(repeats >= least, at + length, 0)) > at


def add_repetition_rules(
    docs: DataFrame,
    text_col: str = "text",
    min_repeat: int = 8,
    max_fraction: float = 0.5,
    max_longest: int = 100,
) -> DataFrame:
    """Append word counts, repetition measures and a verdict per whole text.

    - ``n_words``, ``word_chars``: words between ASCII white space, and their characters;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside three-word windows that occur more than once;
    - ``base_failed``: under 50 words, or more than half of them such repeats;
    - ``repeated_fraction``: share of words in repeated passages of ``min_repeat`` words or more;
    - ``longest_repeat``: words of the longest repeated passage;
    - ``kept``: base rules met, and neither of the last two above its limit.

    Null and empty texts have no words and fail. Input columns of these names are replaced.
    """

    def compute(texts: list[bytes]) -> list[pa.Array]:
        words = [t.split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(words)), np.int64, int(counts.sum()))
        doc = np.repeat(np.arange(len(texts)), counts)
        repeats = longest_repeats(ids, doc)
        per_doc = lambda marked: np.bincount(doc[marked], minlength=len(texts))
        windows = per_doc(_covered(repeats, WINDOW, WINDOW))
        passages = per_doc(_covered(repeats, min_repeat))
        longest = np.zeros(len(texts), np.int64)
        np.maximum.at(longest, doc, repeats)
        lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
        fraction = passages / np.maximum(counts, 1)
        failed = (counts < MIN_WORDS) | (100 * windows > MAX_REPEATED_PERCENT * counts)
        return [
            pa.array(counts),
            pa.array([len(b"".join(w).decode("utf-8", "replace")) for w in words], pa.int64()),
            pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
            pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
            pa.array(windows.astype(np.int64)),
            pa.array(failed),
            pa.array(fraction),
            pa.array(longest),
            pa.array(~failed & (fraction <= max_fraction) & (longest <= max_longest)),
        ]

    return add_text_columns(docs, text_col, COLUMNS, lambda: compute)
