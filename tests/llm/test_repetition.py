"""Repetition measures against a comparison of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from punchclock.llm.repetition import add_repetition_rules, longest_repeats


def brute_repeats(words):
    n = len(words)
    def common(a, b):
        k = 0
        while max(a, b) + k < n and words[a + k] == words[b + k]:
            k += 1
        return k
    return [max((common(a, b) for b in range(n) if b != a), default=0) for a in range(n)]


@pytest.mark.parametrize("kinds", [1, 2, 5, 40])
def test_longest_repeats_equal_all_pairs(kinds):
    rng = random.Random(kinds)
    docs = [[rng.randrange(kinds) for _ in range(size)] for size in (0, 1, 2, 37, 60, 5)] * 2
    words = np.array([w for d in docs for w in d])
    doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    assert longest_repeats(words, doc).tolist() == [r for d in docs for r in brute_repeats(d)]


def plain_base(text):
    words = text.encode().split()
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.encode().split(b"\n") if line.split())
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return (len(words), sum(len(w.decode()) for w in words), symbols, sum(n - 1 for n in lines.values()), len(inside), failed)


def test_measures_and_verdict(spark):
    fresh = " ".join(f"w{i}é" for i in range(200))
    passage = " ".join(f"p{i}" for i in range(40))
    texts = {
        "fresh": (fresh, True),
        "null": (None, False),
        "empty": ("", False),
        "short": ("a b\n\na b\n \n", False),
        "looped": ("spam " * 30_000, False),
        "mostly repeated": (fresh + " " + (passage + " ") * 7, False),
        "one long copy": (" ".join(f"z{i}" for i in range(1000)) + " " + " ".join(f"z{i}" for i in range(120)), False),
        "signs": (fresh + " # | <b> 100% $5 &\x0b*\x0c&\r\n", True),
    }
    rows = [(name, t, 7) for name, (t, _) in texts.items()]
    got = {r.name: r for r in add_repetition_rules(spark.createDataFrame(rows, "name string, text string, n_words int")).collect()}
    for name, (text, kept) in texts.items():
        r = got[name]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_base(text or "")
        assert r.kept == kept, name
    assert got["one long copy"].longest_repeat == 120 and got["fresh"].longest_repeat == 0


def test_empty_table(spark):
    assert add_repetition_rules(spark.createDataFrame([], "text string")).collect() == []
