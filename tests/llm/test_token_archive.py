"""Token archives: exact round trips, positions, damage and odd rows."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from punchclock.llm import ans, token_archive
from punchclock.session import fresh_location


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size,kinds", [(1, 1), (5, 3), (300_000, 1), (1_048_576, 40_000), (700_001, 2)])
def test_block_round_trip_from_every_checkpoint(size, kinds):
    rng = np.random.default_rng(size)
    symbols = np.minimum(rng.geometric(5 / (kinds + 5), size) - 1, kinds - 1)
    counts = np.maximum(np.bincount(symbols, minlength=kinds), 1)
    table = ans.Frequencies.of_counts(counts)
    block = memoryview(ans.encode_block(symbols, table))
    assert ans.block_size(block) == len(block)
    for point in range(-(-size // (ans.LANES * ans.CHECKPOINT_STEPS))):
        got = ans.decode_block(block, table, table.slots(), point)
        assert np.array_equal(got, symbols[point * ans.CHECKPOINT_STEPS * ans.LANES :])


def test_damaged_block_is_refused():
    table = ans.Frequencies.of_counts(np.array([3, 1]))
    block = bytearray(ans.encode_block(np.array([0, 0, 1, 0]), table))
    block[-1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        ans.decode_block(memoryview(block), table, table.slots())


def test_archive_holds_every_document_in_order(spark, tokenizer):
    texts = ["It's ONE café, 42!", None, "", " \t\n", "a<|endoftext|>b", "é É é ́x Σ ΑΣ", "x y\x1cz", "long " * 50_000]
    rows = [(10 - i, t, "clash") for i, t in enumerate(texts)] + [(5, "twice", None), (None, "no id", None)]
    path = fresh_location(spark, "token-archive")
    token_archive.write_token_archive(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, tokenizer, 1)
    got = token_archive.read_token_archive(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer)
    encoded = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows]
    assert [r.doc_id for r in got] == sorted((i for i, _ in encoded), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted((i or 0, t) for i, t in encoded)
    ends = np.cumsum([r.n_tokens for r in got])
    assert [r.start for r in got] == [0, *ends[:-1].tolist()]


def test_empty_table(spark, tokenizer):
    path = fresh_location(spark, "token-archive")
    token_archive.write_token_archive(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer, 1)
    assert token_archive.read_token_archive(spark, path).collect() == []
