"""Pack tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: a piece goes to the open sequence whose free space it fills
best. Only so many sequences are open at a time; the fullest closes to make room for a new
one. Closed sequences never change, so a task holds little, however many documents it reads.

Each task packs its own documents. The few sequences that are still open when tasks end are
packed once more, together, so that their free space isn't lost once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchclock.llm.texts import BATCH_BYTES_CONF, CHUNK_BYTES, checkpointed
from punchclock.llm.word_ids import small_batches, word_ids

MAX_OPEN = 64
# Left-over pieces packed by one task, in tokens.
TOKENS_PER_TASK = 4_000_000
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, closed boolean"
NAMES = [c.split()[0] for c in PLACED.split(", ")]

Piece = tuple  # (doc_id, piece, start, length, ids as bytes)


class OpenSequences:
    """Open sequences in a bitset keyed by free space: bit f is set if one has f places left."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.spaces = 0
        self.by_space: list[list[int]] = [[] for _ in range(size)]
        self.held: dict[int, list] = {}
        self.started = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return sequence

    def add(self, piece: Piece) -> list:
        """Place a piece; returns the placed pieces of a sequence that closed, if any did."""
        length = piece[3]
        fits = self.spaces >> length
        closed: list = []
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            if len(self.held) == self.most:
                fullest = (self.spaces & -self.spaces).bit_length() - 1
                closed = self.held.pop(self._take(fullest))
            space, sequence = self.size, self.started
            self.started += 1
            self.held[sequence] = []
        self.held[sequence].append((*piece, sequence, self.size - space))
        if space == length:
            closed = closed + self.held.pop(sequence)
        else:
            self.spaces |= 1 << (space - length)
            self.by_space[space - length].append(sequence)
        return closed


def _pack(pieces: Iterator[Piece], size: int, most: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Place all pieces of a task. Sequence numbers differ between tasks and turns."""
    first = turn << 62 | TaskContext.get().partitionId() << 36
    sequences = OpenSequences(size, most)
    rows: list = []
    held = 0

    def batch(closed: bool) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*rows)]
        columns[5] = [first + s for s in columns[5]]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([closed] * len(rows))], names=NAMES)

    for piece in pieces:
        placed = sequences.add(piece)
        rows += placed
        held += sum(4 * p[3] for p in placed)
        if held > CHUNK_BYTES:
            yield batch(True)
            rows, held = [], 0
    if rows:
        yield batch(True)
    rows = [p for held_rows in sequences.held.values() for p in held_rows]
    if rows:
        yield batch(False)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, max_open: int = MAX_OPEN,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Tokenize every whole text and pack the ids into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a word-level tokenizers JSON file. Every document ends with
    ``end_id``; null and empty texts hold nothing else. Only documents longer than ``size`` are
    cut, into pieces of ``size`` tokens and a shorter last one. Returns one row per piece:
    doc_id, piece (from 0), start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit numbers), sequence_id and offset (its place there, without gaps from 0).
    Rows that repeat an id, or have none, are documents of their own; other columns are left
    out. An empty table gives no rows.
    """
    docs.sparkSession.conf.set(BATCH_BYTES_CONF, 2 * CHUNK_BYTES)

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = word_ids(tokenizer).encode
        for batch in small_batches(batches):
            flat, lengths = encode(batch.column(1), end_id)
            raw = flat.astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            for doc_id, first, end in zip(batch.column(0).to_pylist(), (ends - lengths).tolist(), ends.tolist()):
                for number, at in enumerate(range(first, end, size)):
                    stop = min(at + size, end)
                    yield doc_id, number, at - first, stop - at, raw[4 * at : 4 * stop]

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(pieces_of(batches), size, max_open, 0)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        return _pack(pieces, size, max_open, 1)

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    placed = checkpointed(texts.mapInArrow(pack_texts, PLACED))
    rest = placed.filter("not closed").select(*NAMES[:5])
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    # Longest first, since best fit leaves least space in that order.
    rest = rest.repartition(1 + tokens // TOKENS_PER_TASK).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return placed.filter("closed").unionByName(rest.mapInArrow(pack_again, PLACED)).drop("closed")
