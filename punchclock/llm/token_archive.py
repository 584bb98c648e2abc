"""Compressed archives of token ids, in document order, for training loaders.

An archive is a Parquet table of segments, so that it can lie in any store Spark writes to
and is committed as a whole. A segment's ``data`` holds:

- the number of documents, symbols and blocks (three little-endian 32-bit numbers);
- per document its id (64 bits), whether the id is known (8 bits) and its token count (64);
- per symbol its token id and scaled frequency (32 bits each): the table all blocks share;
- the blocks, as :mod:`punchclock.llm.ans` writes them.

Segments are numbered by ``part`` and ``seq`` in document order and decode independently.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from punchclock.llm import ans
from punchclock.llm.word_ids import small_batches, word_ids

SEGMENT_TOKENS = 4 * ans.BLOCK_STEPS * ans.LANES
SEGMENT_SCHEMA = "part int, seq int, n_tokens long, data binary"


def pack_segment(doc_ids: list, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One segment of whole documents; ``tokens`` holds their ids one after another."""
    counts = np.bincount(tokens)
    used = np.flatnonzero(counts)
    table = ans.Frequencies.of_counts(counts[used])
    places = np.empty(len(counts), np.int32)
    places[used] = np.arange(len(used))
    symbols = places[tokens]
    size = ans.BLOCK_STEPS * ans.LANES
    blocks = [ans.encode_block(symbols[at : at + size], table) for at in range(0, len(symbols), size)]
    return b"".join([
        struct.pack("<3I", len(doc_ids), len(used), len(blocks)),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is not None for d in doc_ids], "<u1").tobytes(),
        lengths.astype("<u8").tobytes(),
        used.astype("<u4").tobytes(),
        table.scaled.astype("<u4").tobytes(),
        *blocks,
    ])


def unpack_segment(data: bytes) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, token counts and all token ids of a segment."""
    view, at = memoryview(data), 12
    docs, used, blocks = struct.unpack_from("<3I", view)

    def column(kind: str, count: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(view, kind, count, at)
        at += values.nbytes
        return values

    ids, known, lengths = column("<i8", docs), column("<u1", docs), column("<u8", docs).astype(np.int64)
    names, table = column("<u4", used), ans.Frequencies(column("<u4", used))
    slots, parts = table.slots(), []
    for _ in range(blocks):
        parts.append(names[ans.decode_block(view[at:], table, slots)])
        at += ans.block_size(view[at:])
    return [i if k else None for i, k in zip(ids.tolist(), known.tolist())], lengths, np.concatenate(parts)


def write_token_archive(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every whole text and write the ids in ascending document order.

    ``tokenizer`` is the path of a tokenizers JSON file whose split pattern drops white
    space, so that words can be encoded once each. Every document ends with ``end_id``; null
    and empty texts hold nothing else. Documents with a null id come first, and rows that
    repeat an id stay separate. An empty table writes an empty archive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        part, seq = TaskContext.get().partitionId(), 0
        ids: list = []
        done: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def segment() -> pa.RecordBatch:
            nonlocal held, seq, ids, done
            lengths = np.concatenate([n for _, n in done])
            tokens = np.concatenate([t for t, _ in done])
            row = {"part": [part], "seq": [seq], "n_tokens": [len(tokens)], "data": [pack_segment(ids, lengths, tokens)]}
            held, seq, ids, done = 0, seq + 1, [], []
            types = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in small_batches(batches):
            ids += batch.column(0).to_pylist()
            done.append(encode(batch.column(1), end_id))
            held += len(done[-1][0])
            if held >= SEGMENT_TOKENS:
                yield segment()
        if done:
            yield segment()

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of an archive: doc_id, ``start`` (tokens of all documents before), n_tokens, ids.

    ``ids`` is binary: the document's token ids as little-endian unsigned 32-bit numbers. A
    segment that was damaged in storage raises an error.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def tokens_before(order: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", tokens_before(Window.orderBy("part")).alias("earlier"))  # one row per writing task
    within = segments.select("part", "seq", tokens_before(Window.partitionBy("part").orderBy("seq")).alias("inside"))
    starts = within.join(parts, "part").select("part", "seq", (F.col("earlier") + F.col("inside")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch.column("start"), batch.column("data")):
                ids, lengths, tokens = unpack_segment(data.as_py())
                raw = tokens.astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                before = ends - lengths
                for at in range(0, len(ids), 1000):
                    rows = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[rows], pa.int64()),
                            pa.array(before[rows] + first.as_py()),
                            pa.array(lengths[rows]),
                            pa.array([raw[4 * a : 4 * b] for a, b in zip(before[rows].tolist(), ends[rows].tolist())], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    placed = segments.join(starts, ["part", "seq"]).select("start", "data")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
