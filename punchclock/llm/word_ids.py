"""Token ids by a word-level tokenizer: each distinct word, and each distinct piece, is encoded once.

The tokenizer normalizes text (composed characters, lower case), splits it into pieces by its
pattern and never joins text across white space. Words come back in many spellings ("Word,",
"word", "WORD."), so their pieces are remembered too. The library's own model turns a piece
into ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from punchclock.llm.bpe import byte_letters
from punchclock.llm.ragged import take_rows
from punchclock.llm.texts import CHUNK_BYTES, text_chunks

# Latin characters without combining marks or white space: all the normalizer does to them is
# to lower their case. Words with other characters, or with what may be a special token, go
# through the library whole.
PLAIN = re.compile("[!-~\xa1-\u012f\u0131-\u024f]*\\Z")
SPECIAL = b"<|"
# Remembered words and pieces. Beyond that, they are forgotten and encoded anew.
MOST_WORDS = 300_000
MOST_PIECES = 400_000
WORD_END = -1


class Remembered:
    """Token ids of strings, each encoded once; all are forgotten when they are too many."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict = {}
        self.flat, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def ids(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all keys in turn, and the number of ids per key."""
        if len(self.numbers) > self.most:
            self._forget()
        new = list(set(keys).difference(self.numbers))
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            flat, lengths = self.encode(new)
            self.flat, self.lengths = np.concatenate([self.flat, flat]), np.concatenate([self.lengths, lengths])
        rows = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        return take_rows(self.flat, np.cumsum(self.lengths) - self.lengths, self.lengths, rows), self.lengths[rows]


class WordIds:
    """Ids of whole texts. White space between words is that of ASCII."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            splitter = json.load(f)["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(splitter["pattern"]["Regex"] + r"|\n").findall
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.letters = dict(enumerate(byte_letters()))
        self.pieces = Remembered(self._encode_pieces, MOST_PIECES)
        self.words = Remembered(self._encode_words, MOST_WORDS)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        model, letters = self.library.model.tokenize, self.letters
        shown = "\n".join(pieces).encode().decode("latin-1").translate(letters | {10: "\n"}).split("\n")
        if "\n" in pieces:  # it stands between two others that came of splitting at it
            at = pieces.index("\n")
            shown[at : at + 2] = [""]
        ids: list[int] = []
        ends = []
        for piece in shown:  # no list per piece outlives its turn, which spares the garbage collector
            ids.extend([t.id for t in model(piece)] if piece else [WORD_END])
            ends.append(len(ids))
        return np.array(ids, np.int32), np.diff(np.array(ends, np.int64), prepend=0)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        plain = [SPECIAL not in w and (w.isascii() or PLAIN.match(w.decode("utf-8", "replace")) is not None) for w in words]
        text = b"\n".join([w if p else b"" for w, p in zip(words, plain)]).decode()
        flat, _ = self.pieces.ids(self.split(text.lower() + "\n"))
        ends = np.flatnonzero(flat == WORD_END)
        lengths = np.diff(ends, prepend=-1) - 1
        flat = np.delete(flat, ends)
        rest = np.flatnonzero(~np.array(plain))
        if len(rest):
            texts = [words[r].decode("utf-8", "replace") for r in rest]
            ids = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
            more, counts = np.array(list(chain.from_iterable(ids)), np.int32), np.array(list(map(len, ids)))
            flat = np.insert(flat, np.repeat((np.cumsum(lengths) - lengths)[rest], counts), more)
            lengths[rest] = counts
        return flat, lengths

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and their number per text.

        Null texts count as empty ones.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        flat, lengths = self.words.ids(words.dictionary.cast(pa.binary()).to_pylist())
        rows = words.indices.to_numpy()
        held = np.concatenate([[0], np.cumsum(lengths[rows])])
        ends = held[np.cumsum(pc.list_value_length(split).to_numpy())]
        ids = take_rows(flat, np.cumsum(lengths) - lengths, lengths, rows)
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join Arrow batches of (id, text), and cut them, to chunks of a few megabytes of text.

    What a chunk's words have in common is looked up once. A longer single text stays whole.
    """
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        for start, length in text_chunks(batch.column(1)):
            part = batch.slice(start, length)
            size = pc.sum(pc.binary_length(part.column(1))).as_py() or 0
            if waiting and held + size > CHUNK_BYTES:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
            waiting.append(part)
            held += size
    if waiting:
        yield pa.concat_batches(waiting)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The tokenizer of a file, shared by all tasks of a worker process."""
    return WordIds(path)
