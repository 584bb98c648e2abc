"""Static range asymmetric numeral system (rANS) coding of symbol streams with numpy.

A block holds the symbols of many interleaved lanes, one 64-bit state each, which are coded
side by side. All blocks of a segment share one frequency table. Each block starts with a
checksum and keeps the states and stream position at regular steps, from which decoding can
start without what comes before.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
SCALE_BITS = 20
LOW = 1 << 31
BLOCK_STEPS = 1024
CHECKPOINT_STEPS = 256
HEAD = struct.Struct("<4I")


class Frequencies:
    """Symbol frequencies scaled to a power of two, each one at least."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.before = np.cumsum(self.scaled) - self.scaled

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Frequencies:
        total = 1 << SCALE_BITS
        if len(counts) > total:
            raise ValueError(f"a table holds at most {total} symbols")
        scaled = 1 + (counts * ((total - len(counts)) / counts.sum())).astype(np.int64)
        scaled[np.argmax(scaled)] += total - scaled.sum()
        return cls(scaled)

    def slots(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.scaled), dtype=np.int32), self.scaled.astype(np.int64))


def encode_block(symbols: np.ndarray, table: Frequencies) -> bytes:
    """Code up to BLOCK_STEPS * LANES symbols, given as positions in the table."""
    steps = -(-len(symbols) // LANES)
    padded = np.full(steps * LANES, np.argmax(table.scaled), np.int64)
    padded[: len(symbols)] = symbols
    rows = padded.reshape(steps, LANES)
    state = np.full(LANES, LOW, np.uint64)
    words: list[np.ndarray] = []
    held, points = 0, []
    for step in range(steps - 1, -1, -1):
        size, before = table.scaled[rows[step]], table.before[rows[step]]
        full = state >= size << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype(np.uint32))
        held += len(words[-1])
        state[full] >>= np.uint64(32)
        quotient, rest = np.divmod(state, size)
        state = (quotient << np.uint64(SCALE_BITS)) + rest + before
        if step % CHECKPOINT_STEPS == 0:
            points.append((held, state.copy()))
    stream = np.concatenate(words[::-1]).astype("<u4").tobytes()
    marks = b"".join(struct.pack("<I", held - back) + s.astype("<u8").tobytes() for back, s in reversed(points))
    return HEAD.pack(len(symbols), len(points), held, zlib.crc32(marks + stream)) + marks + stream


def block_size(data: memoryview) -> int:
    _, points, words, _ = HEAD.unpack_from(data)
    return HEAD.size + points * (4 + 8 * LANES) + 4 * words


def decode_block(data: memoryview, table: Frequencies, slots: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """Symbols of a block from the given checkpoint on; a damaged block raises ValueError."""
    count, points, length, checksum = HEAD.unpack_from(data)
    if zlib.crc32(data[HEAD.size : block_size(data)]) != checksum:
        raise ValueError("a block does not match its checksum")
    mark = 4 + 8 * LANES
    (at,) = struct.unpack_from("<I", data, HEAD.size + checkpoint * mark)
    state = np.frombuffer(data, "<u8", LANES, HEAD.size + checkpoint * mark + 4).astype(np.uint64)
    words = np.frombuffer(data, "<u4", length, HEAD.size + points * mark)
    steps = -(-count // LANES)
    first = checkpoint * CHECKPOINT_STEPS
    out = np.empty((steps - first, LANES), np.int32)
    low_bits = np.uint64((1 << SCALE_BITS) - 1)
    for row in out:
        slot = state & low_bits
        row[:] = slots[slot]
        state = table.scaled[row] * (state >> np.uint64(SCALE_BITS)) + slot - table.before[row]
        short = np.flatnonzero(state < LOW)
        state[short] = state[short] << np.uint64(32) | words[at : at + len(short)]
        at += len(short)
    return out.reshape(-1)[: count - first * LANES]
