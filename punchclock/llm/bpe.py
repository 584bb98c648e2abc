"""Byte-level BPE encoding and decoding over an index of pair occurrences.

All distinct words of a batch lie in one linked list of symbols. An index maps every
mergeable pair to the positions where it occurs. The pairs are merged in ascending rank:
each merge rewrites all its occurrences at once and adds the pairs that arise beside them to
the index. Its cost follows the number of merges, not their product with word lengths.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from punchclock.llm.ragged import WordTable, take_rows
from punchclock.llm.texts import add_text_columns

# How byte-level vocabularies split text before merging (contractions, letters, digits,
# other signs, white space).
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No token runs from a sign into following white space, so a text can be cut there and each
# distinct piece be split and encoded once. The class holds Unicode's white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
END = -1
GONE = -2


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Merges, token bytes and special tokens of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.first = np.array([ids[c] for c in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        made = {int(t): r for r, t in reversed(list(enumerate(self.merged)))}
        if any(made.get(int(t), -1) > r for side in (self.left, self.right) for r, t in enumerate(side)):
            raise ValueError(f"{path} merges a token before the merge that makes it")
        keys = self.left << 32 | self.right
        order = np.argsort(keys)
        self.rank_order = np.append(order, -1)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.split = regex.compile(SPLIT)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        tokens = {i: bytes(value[c] for c in t) for t, i in ids.items()}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        rows = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in rows], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(rows), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where the vocabulary doesn't merge it."""
        keys = left << 32 | right
        at = self.keys.searchsorted(keys)
        return np.where(self.keys[at] == keys, self.rank_order[at], -1)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct pieces of text, flat, and the number of ids per piece."""
        words = [[p] if p in self.special else self.split.findall(p) for p in pieces]
        flat, lengths = self._encode_words([w for piece in words for w in piece])
        counts = np.array([len(piece) for piece in words], np.int64)
        return flat, np.add.reduceat(lengths, np.cumsum(counts) - counts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw], np.int64)
        symbols = np.full(sizes.sum() + len(raw), END, np.int64)
        owner = np.repeat(np.arange(len(raw)), sizes)
        inside = np.arange(sizes.sum()) + owner
        symbols[inside] = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        for at, word in zip((np.cumsum(sizes + 1) - sizes - 1).tolist(), words):
            if word in self.special:
                symbols[at : at + len(word.encode())] = GONE
                symbols[at] = self.special[word]
        _merge(symbols, self)
        alive = symbols[inside] >= 0
        return symbols[inside][alive], np.bincount(owner[alive], minlength=len(raw))

    def text(self, ids: np.ndarray) -> str:
        """What the ids stand for; ids outside the vocabulary stand for nothing."""
        ids = ids[(ids >= 0) & (ids < len(self.lengths))]
        return take_rows(self.bytes, self.starts, self.lengths, ids).tobytes().decode("utf-8", "replace")


def _merge(symbols: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply all merges in place; absorbed symbols become GONE."""
    after = np.arange(1, len(symbols) + 1, dtype=np.int32)
    before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    after[-1] = before[0] = len(symbols) - 1
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(places: np.ndarray) -> None:
        ranks = vocabulary.ranks(symbols[places], symbols[after[places]])
        known = ranks >= 0
        places, ranks = places[known], ranks[known]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank not in index:
                index[rank] = []
                heappush(active, rank)
            index[rank].append(places[start:end])

    add(np.arange(len(symbols) - 1))
    while active:
        rank = heappop(active)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        places = np.unique(np.concatenate(index.pop(rank)))
        places = places[(symbols[places] == left) & (symbols[after[places]] == right)]
        if left == right and len(places) > 1:
            places = _every_other(places, before)
        if not len(places):
            continue
        absorbed = after[places]
        following = after[absorbed]
        symbols[places] = vocabulary.merged[rank]
        symbols[absorbed] = GONE
        after[places] = following
        before[following] = places
        add(np.concatenate([before[places], places]))


def _every_other(places: np.ndarray, before: np.ndarray) -> np.ndarray:
    """In runs of one repeated symbol, take pairs from the left without overlap."""
    starts = np.ones(len(places), bool)
    starts[1:] = before[places[1:]] != places[:-1]
    run_start = np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))
    return places[(np.arange(len(places)) - run_start) % 2 == 0]


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[Vocabulary, WordTable, re.Pattern | None]:
    """One vocabulary and word table per Python worker, kept between its tasks."""
    vocabulary = Vocabulary(path)
    special = "|".join(re.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
    return vocabulary, WordTable(vocabulary.encode_pieces), re.compile(f"({special})") if special else None


def encode(
    docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None
) -> DataFrame:
    """Append the token ids of each whole text, as array<int>.

    ``vocabulary`` is the path of a byte-level tokenizer JSON file that every executor can
    open. Special tokens that occur in a text get their own id. Null and empty texts give an
    empty array. With ``decoded_col``, the ids are also decoded again in the same pass, to
    verify them. Columns of these names are replaced.
    """

    def prepare():
        known, table, special = _loaded(vocabulary)

        def pieces(text: str) -> list[str]:
            if special is None or not special.search(text):
                return PIECES.findall(text)
            parts = special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else PIECES.findall(part))]

        def compute(texts: list[bytes]) -> list[pa.Array]:
            ids, counts = table.ids([pieces(t.decode("utf-8", "replace")) for t in texts])
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            arrays = [pa.ListArray.from_arrays(ends, pa.array(ids))]
            if decoded_col:
                arrays.append(pa.array([known.text(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string()))
            return arrays

        return compute

    added = [StructField(ids_col, ArrayType(IntegerType()))]
    if decoded_col:
        added.append(StructField(decoded_col, StringType()))
    return add_text_columns(docs, text_col, StructType(added), prepare)


def decode(tokens: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Append the text that each array of token ids stands for.

    Ids outside the vocabulary stand for nothing, bytes that aren't UTF-8 become U+FFFD, and
    null or empty arrays give an empty text. A column named ``text_col`` is replaced.
    """
    kept = [c for c in tokens.columns if c != text_col]
    at = kept.index(ids_col)

    def run(batches):
        known = _loaded(vocabulary)[0]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = []
                for row in part.column(at):
                    ids = np.array([] if row.values is None else row.values.drop_null(), np.int64)
                    texts.append(known.text(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*kept, text_col])

    schema = StructType([*(tokens.schema[c] for c in kept), StructField(text_col, StringType())])
    return tokens.select(*[tokens[f"`{c}`"] for c in kept]).mapInArrow(run, schema)
