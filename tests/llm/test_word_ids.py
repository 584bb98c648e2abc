"""Token ids of words and pieces against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from punchclock.llm import word_ids


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def compare(table, path, texts):
    library = Tokenizer.from_file(path)
    expected = [[*e.ids, 1] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    flat, lengths = table.encode(pa.array(texts, pa.string()), 1)
    assert lengths.tolist() == [len(e) for e in expected]
    assert flat.tolist() == [i for e in expected for i in e]


def test_every_character_equals_the_library(path):
    compare(word_ids.WordIds(path), path, [f"a{chr(c)} {chr(c)}b{chr(c)} {chr(c)}'S" for c in range(1, 0x3100)])


def test_odd_texts_equal_the_library_also_after_forgetting(path, monkeypatch):
    # Invented texts: contractions, special tokens, signs and white space in unusual places.
    texts = ["It's ONE café, 42!", None, "", " \t\n", "a<|endoftext|>b <|end", "''s 'Re DON'T ½²x", "İstanbul ıI ß ẞ ΑΣ", "x\x1cz\xa0y", "w" * 9999]
    monkeypatch.setattr(word_ids, "MOST_WORDS", 5)
    monkeypatch.setattr(word_ids, "MOST_PIECES", 5)
    table = word_ids.WordIds(path)
    for _ in range(2):
        compare(table, path, texts)
        compare(table, path, texts[::-1])
    compare(table, path, [])
