"""Run a function over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punchclock.session import checkpoint_dir

# Text bytes handled at once. A longer single text still goes through whole, alone.
CHUNK_BYTES = 4_000_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Compute = Callable[..., list[pa.Array]]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold up to CHUNK_BYTES of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > CHUNK_BYTES:
            yield start, row - start
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes) - start


def add_text_columns(
    df: DataFrame, text_col: str, added: StructType, prepare: Callable[[], Compute], others: tuple[str, ...] = ()
) -> DataFrame:
    """Append the columns of ``added``, computed from the whole text of each row.

    ``prepare`` runs once per task and returns the function that turns a list of UTF-8
    texts into one Arrow array per added column. Null texts arrive as empty bytes; the values
    of the columns ``others`` follow as further lists. A column of ``df`` with the name of an
    added one is replaced; all others pass through unchanged.

    Limits the session's Arrow batches to a few megabytes, since documents can be long.
    """
    df.sparkSession.conf.set(BATCH_BYTES_CONF, 2 * CHUNK_BYTES)
    kept = [c for c in df.columns if c not in added.names]
    fields = [df.schema[c] for c in kept]
    at = len(kept)
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text_col}`"].cast("binary").alias("_text"))
    names = [*kept, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start, length in text_chunks(batch.column(at)):
                part = batch.slice(start, length)
                texts = [t or b"" for t in part.column(at).to_pylist()]
                more = [part.column(c).to_pylist() for c in others]
                yield pa.RecordBatch.from_arrays([*part.columns[:at], *compute(texts, *more)], names=names)
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, StructType([*fields, *added.fields]))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so that lost executors cost no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bounded_sample(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """About ``most`` rows, drawn by a hash of the keys; all rows if there are no more.

    Reruns draw the same rows. The sample is checkpointed and stays spread over tasks.
    """
    share = most / max(rows.count(), 1)
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64(*keys), F.lit(1_000_000)) < int(share * 1_000_000))
    return checkpointed(rows)
