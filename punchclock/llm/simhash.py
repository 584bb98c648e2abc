"""Near duplicates by 64-bit SimHash fingerprints of word shingles.

Fingerprints are compared through their bit counts. Each fingerprint is cut into 32
segments of two bits, and the count of set bits per segment places it in a grid. The
Manhattan distance between two such points never exceeds the number of differing bits, so
points further apart than the limit cannot link. The segments form eight blocks; of two
points at most four apart, at least four blocks are equal. Joining on every choice of four
blocks therefore finds every link, and the fingerprints themselves then decide.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from punchclock.llm.components import connected_components
from punchclock.llm.texts import add_text_columns, checkpointed

HASH_SEED = 42
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one UTF-8 text; a text without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = map(slice, starts, [e - 1 for e in ends[shingle - 1 :]] or [len(joined)])
    count = max(1, len(words) - shingle + 1)
    digests = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle: int = 4, out_col: str = "fingerprint"
) -> DataFrame:
    """Append the signed 64-bit fingerprint of each whole text (null counts as empty)."""

    def prepare():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return add_text_columns(docs, text_col, StructType([StructField(out_col, LongType())]), prepare)


def _counts(fp: Column) -> Column:
    """Bit counts of the 32 segments, each written as that many ones.

    In this form, the number of differing bits of two values is the Manhattan distance
    between their counts.
    """
    low, high = fp.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(max_distance: int) -> list[int]:
    """Signed masks of the block choices of which two points within the limit share one."""
    masks = []
    for chosen in combinations(range(BLOCKS), BLOCKS - max_distance):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def link_fingerprints(points: DataFrame, max_distance: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_distance`` differing bits.

    ``points`` has distinct values in ``fp``. Within a cell, each fingerprint first links to
    the cell's smallest one where the limit allows. Only pairs that do not already share
    such a hub are then compared, so a dense group of near copies is not paired in full,
    and still every two linked fingerprints are connected by the returned edges.
    """
    if not 0 <= max_distance < BLOCKS:
        raise ValueError(f"max_distance must lie between 0 and {BLOCKS - 1}")
    counts = _counts(F.col("fp"))
    cells = F.array(*[F.struct(F.lit(i).alias("c"), counts.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_cells(max_distance))])
    cell = Window.partitionBy("c", "key")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance
    # Most cells that are shared at all hold two unrelated fingerprints, which ends them here.
    shared = checkpointed(
        points.select("fp", F.explode(cells).alias("cell"))
        .select("fp", "cell.c", "cell.key")
        .withColumns({"least": F.min("fp").over(cell), "most": F.max("fp").over(cell), "n": F.count("fp").over(cell)})
        .filter((F.col("n") > 2) | (F.col("n") == 2) & near("least", "most"))
        .drop("most", "n")
    )
    hubs = shared.filter(near("fp", "least")).groupBy("fp").agg(F.min("least").alias("hub"))
    placed = shared.drop("least").join(hubs, "fp", "left").withColumn("hub", F.coalesce("hub", "fp"))
    mixed = (
        placed.groupBy("c", "key").agg(F.min("hub").alias("x"), F.max("hub").alias("y")).filter("x < y").select("c", "key")
    )
    placed = placed.join(mixed, ["c", "key"], "left_semi")
    left = placed.select("c", "key", F.col("fp").alias("a"), F.col("hub").alias("a_hub"))
    right = placed.select("c", "key", F.col("fp").alias("b"), F.col("hub").alias("b_hub"))
    apart = F.bit_count(_counts(F.col("a")).bitwiseXOR(_counts(F.col("b"))))
    on = [left.c == right.c, left.key == right.key, F.col("a") < F.col("b"), F.col("a_hub") != F.col("b_hub"), apart <= max_distance, near("a", "b")]
    pairs = left.join(right, reduce(Column.__and__, on)).select("a", "b")
    return pairs.unionByName(hubs.select(F.col("hub").alias("a"), F.col("fp").alias("b")))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id in the group. Texts without words share fingerprint zero and link like any
    other. Rows with a null id stay and take the group's smallest known id, if there is one.
    An empty table gives no rows.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marked = checkpointed(add_fingerprints(rows, "text", shingle, "fp").select("id", "fp"))
    points = checkpointed(marked.groupBy("fp").agg(F.min("id").alias("first")))
    roots = connected_components(link_fingerprints(points, max_distance))
    grouped = points.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.select("fp", "root").join(first, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row of each group: that with the smallest id, with all its columns.

    Of rows that repeat an id, one stays. Rows with a null id cannot be told apart, so they
    all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_distance)
    first = groups.groupBy("component_id").agg(F.min(id_col).alias("_first")).select("_first").filter("_first is not null")
    kept = docs.join(first, docs[f"`{id_col}`"] == first["_first"], "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.filter(docs[f"`{id_col}`"].isNull()))
