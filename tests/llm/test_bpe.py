"""BPE against the tokenizers library, and exact round trips."""

import os

import pytest
from tokenizers import Tokenizer

from punchclock.llm.bpe import decode, encode

# Invented texts with the cases that split or merge in unusual ways.
TEXTS = [
    None,
    "",
    " ",
    "plain words, and it's fine",
    "a" * 3001 + " " + "ab" * 999,
    "tabs\t\t  and \n\n lines \r\n",
    "x<|endoftext|><|endoftext|> y",
    " 　 café \U0001f600‍\U0001f680 Δσ 12345 \x1c\x1d.",
    "word " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "repeated", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode(docs, vocabulary, decoded_col="again")
    got = decode(encoded, vocabulary).collect()
    library = Tokenizer.from_file(vocabulary)
    assert len(got) == len(rows)
    for row in got:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.again == row.decoded == library.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_every_character_class_equals_the_library(spark, vocabulary):
    texts = [f".{chr(c)}  b{chr(c)}c" for c in range(1, 0x3100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    library = Tokenizer.from_file(vocabulary)
    for row in encode(docs, vocabulary).collect():
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids


def test_decode_of_unknown_ids_and_cut_characters(spark, vocabulary):
    cut = Tokenizer.from_file(vocabulary).encode("\U0001f600").ids[:1]
    rows = [(None,), ([],), ([-1, 10**8, None],), (cut,)]
    got = decode(spark.createDataFrame(rows, "ids array<int>"), vocabulary).collect()
    assert [r.decoded for r in got] == ["", "", "", "�"]


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(empty, vocabulary), vocabulary).collect() == []
