"""Packing: every token has its place, sequences are full and gapless."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from punchclock.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size,most_open", [(16, 2), (64, 8), (4096, 64)])
def test_pieces_hold_all_tokens_and_fill_sequences(spark, tokenizer, size, most_open):
    texts = [None, "", " ", "one two three " * 30, "x" * 500, *["few words %d" % i * (i % 9) for i in range(400)]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "twice", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(5)
    pieces = packing.pack_documents(docs, tokenizer, 1, size, most_open).collect()

    library = Tokenizer.from_file(tokenizer)
    want = sorted([-1 if i is None else i, *library.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows)
    found = defaultdict(list)
    for p in sorted((p for p in pieces if p.doc_id not in (3, None)), key=lambda p: p.piece):
        assert p.start == len(found[p.doc_id]) == p.piece * size and p.length <= size
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert [f for f in want if f[0] not in (3, -1)] == sorted([i, *ids] for i, ids in found.items())

    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(places[-1]) <= size
    tokens = sum(p.length for p in pieces)
    assert tokens == sum(len(w) - 1 for w in want)
    assert len(sequences) <= 1.15 * tokens / size + 2


def test_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(10, 2)
    assert sequences.add(("a", 0, 0, 6, b"")) == []
    assert sequences.add(("b", 0, 0, 7, b"")) == []
    assert [p[0] for p in sequences.add(("c", 0, 0, 8, b""))] == ["b"]
    assert [p[0] for p in sequences.add(("d", 0, 0, 2, b""))] == ["c", "d"]
    assert [(p[0], *p[5:]) for p in sequences.add(("e", 0, 0, 4, b""))] == [("a", 0, 0), ("e", 0, 6)]


def test_empty_table(spark, tokenizer):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer, 1).collect() == []
