"""Compress vectors to short codes: per part of a vector, the number of the nearest codebook entry.

Vectors are scaled to integers, so that codebooks and errors come out alike however the rows
are spread. To find nearest entries, space is cut into a coarse grid. The first time a part
falls into a cell, the entries that may be nearest somewhere in its box are noted: those whose
least distance to the box isn't above another entry's greatest one. Only these are compared
with the parts of that cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchclock.operators.joins import lookup_left_join

SCALE = 4096
# Cells are this wide in scaled units, and so many are remembered per part.
CELL = 1024
MOST_CELLS = 50_000
# Beyond this size of a scaled component, squared distances could leave 64 bits.
LIMIT = 1 << 27


class NearestEntries:
    """Nearest entries of one part's codebook (entries x components, integers)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.masks: dict[bytes, int] = {}

    def _new_masks(self, cells: np.ndarray) -> list[int]:
        """Bit e is set if entry e may be nearest to a point of the cell's box."""
        low = cells[:, None, :] * CELL
        high = low + CELL - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        kept = least <= most.min(1, keepdims=True)
        return [int.from_bytes(bits.tobytes(), "little") for bits in np.packbits(kept, 1, bitorder="little")]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry per row, the lowest of equals, and its squared distance."""
        if len(self.masks) > MOST_CELLS:
            self.masks = {}
        cells, rows = _distinct(parts // CELL)
        names = [c.tobytes() for c in cells]
        new = [i for i, name in enumerate(names) if name not in self.masks]
        if new:
            self.masks.update(zip([names[i] for i in new], self._new_masks(cells[new])))
        size = -(-len(self.entries) // 8)
        packed = b"".join([self.masks[name].to_bytes(size, "little") for name in names])
        may = np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, size), 1, bitorder="little")[rows]
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.zeros(len(parts), np.int64)
        for number, entry in enumerate(self.entries):
            asked = np.flatnonzero(may[:, number])
            distance = ((parts[asked] - entry) ** 2).sum(1)
            nearer = distance < best[asked]
            best[asked[nearer]], index[asked[nearer]] = distance[nearer], number
        return index, best


def _distinct(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, and for each row the number of its distinct one."""
    low = cells.min(0)
    spans = cells.max(0) - low + 1
    if np.prod(spans.astype(float)) < 1 << 62:  # then a row fits into one number
        steps = np.cumprod(np.append(1, spans[:-1]))
        _, first, rows = np.unique((cells - low) @ steps, return_index=True, return_inverse=True)
        return cells[first], rows
    found, rows = np.unique(cells, axis=0, return_inverse=True)
    return found, rows.ravel()


def _scaled(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Integer components of the usable vectors, and which rows these are."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    whole = np.flatnonzero(lengths == width)
    flat = pc.list_flatten(vectors.take(pa.array(whole)))
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(whole), width)
    finite = np.isfinite(values).all(1)
    scaled = np.floor(values[finite] * SCALE)
    if len(scaled) and np.abs(scaled).max() > LIMIT:
        raise ValueError(f"vector components may be at most {LIMIT // SCALE} in size")
    return scaled.astype(np.int64), whole[finite]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows as (vec_id, vector) without null vectors and null, infinite or undefined components."""
    x = F.col("vector")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.filter((F.size(x) > 0) & F.coalesce(finite, F.lit(False)))


def train_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Learn one codebook per part of the vectors: integers by part, entry and component.

    Codebooks start as the vectors with the smallest ids (null first, then by their components).
    Each round assigns every part to its nearest entry and moves the entries to the mean of
    theirs, rounded down. The sums are made in the tasks; the driver gets one row per entry.
    A table without usable vectors gives codebooks without entries.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    first = [r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    width = len(first[0]) if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == width]) * SCALE).astype(np.int64)
    books = start.reshape(len(start), parts, width // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        sums = _assign(vectors, books, vector_col, _partial_sums, "part int, entry int, held long, sums array<long>")
        places = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width // parts)]
        for part, entry, held, *total in sums.groupBy("part", "entry").agg(F.sum("held"), *places).collect():
            books[part, entry] = np.array(total) // held
    return books


def _partial_sums(columns: list[pa.Array], scaled: np.ndarray, index: np.ndarray, error: np.ndarray) -> list:
    """Per part and entry, the number of its parts and their sum."""
    found = []
    for part in range(index.shape[1]):
        held = np.bincount(index[:, part])
        order = np.argsort(index[:, part], kind="stable")
        used = np.flatnonzero(held)
        sums = np.add.reduceat(scaled[order, part], (np.cumsum(held) - held)[used], axis=0)
        found += [(part, entry, held[entry], total) for entry, total in zip(used.tolist(), sums.tolist())]
    return [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))]


def _assign(vectors: DataFrame, books: np.ndarray, vector_col: str, result: Callable, schema: str, others: tuple[str, ...] = ()) -> DataFrame:
    """Assign all parts of the usable vectors, and pass them to ``result`` batch by batch."""
    parts, _, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        for batch in batches if books.size else ():
            scaled, rows = _scaled(batch.column(0), parts * length)
            if len(rows):
                scaled = scaled.reshape(-1, parts, length)
                found = [finder.find(scaled[:, part]) for part, finder in enumerate(finders)]
                index, error = (np.stack(f, 1) for f in zip(*found))
                columns = [c.take(pa.array(rows)) for c in batch.columns[1:]]
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(result(columns, scaled, index, error), names=names)

    return vectors.select(F.col(f"`{vector_col}`"), *others).mapInArrow(run, schema)


def encode_vectors(
    vectors: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Codes of all usable vectors: vec_id, label, code (binary, one byte per part) and error.

    ``error`` is the squared distance to what the code stands for, in scaled integers. Null
    vectors, and those with null, infinite or undefined components or another length than the
    codebooks', are left out. Repeated ids stay separate rows.
    """

    def coded(columns: list[pa.Array], scaled: np.ndarray, index: np.ndarray, error: np.ndarray) -> list:
        return [*columns, pa.array([c.tobytes() for c in index.astype(np.uint8)], pa.binary()), pa.array(error.sum(1))]

    names = [F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{label_col}`").cast("long").alias("label")]
    return _assign(vectors, books, vector_col, coded, "vec_id long, label long, code binary, error long", tuple(names))


def decode_vectors(codes: DataFrame, books: np.ndarray, code_col: str = "code") -> DataFrame:
    """Add the column ``decoded``: the vector that each code stands for, in original units."""
    pieces = []
    for part, entries in enumerate((books / SCALE).tolist()):
        table = F.array(*[F.array(*map(F.lit, entry)) for entry in entries])
        number = F.conv(F.hex(F.substring(F.col(code_col), part + 1, 1)), 16, 10).cast("int")
        pieces.append(F.get(table, number))
    return codes.withColumn("decoded", F.concat(*pieces))


def add_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all vectors with the same label, null being one too."""
    label = F.struct("label").alias("_label")
    totals = codes.groupBy(label).agg(F.sum("error").alias("label_error"))
    return lookup_left_join(codes.withColumn("_label", label), totals, "_label", codes.select(label), "vec_id").drop("_label")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
