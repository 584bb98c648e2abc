"""Delivered employee and shift files as tables of lines, and their parsed data lines.

Files are read as plain lines, which keeps the exact text (byte-order mark, carriage returns,
extra ``;``) that a CSV reader would reinterpret. Large files are read in many splits at once.
Everything downstream works on the line table ``(file_name, line_no, line, received_at)``,
whichever way it was produced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchclock.functions.compute_once import with_computed
from punchclock.functions.lines import (
    MAX_FIELD_CHARS,
    clean_line,
    id_is_well_formed,
    parse_id,
    split_fields,
)


@dataclass(frozen=True)
class FileKind:
    """Layout of one kind of delivered file."""

    kind: str
    fields: tuple[str, ...]
    id_fields: tuple[str, ...]
    key: str


# Column layouts of the two delivered file kinds (header order).
EMPLOYEE_FILE = FileKind("employee", ("employee_id", "full_name"), ("employee_id",), "employee_id")
WORKTIME_FILE = FileKind(
    "worktime",
    ("id", "employee_id", "start_date", "start_time", "stop_date", "stop_time"),
    ("id", "employee_id"),
    "id",
)


def read_delivered_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read a folder of delivered files, of any size, into the line table.

    ``received_at`` is the time the file was last changed, in the session time zone. Each split
    of a file numbers its own lines; counting the lines of all splits first tells where each
    one starts. An empty file has one empty line.
    """
    about = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_block_start", "file_size", "file_modification_time")]
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob)
    lines = reader.text(path).select("value", *about, F.monotonically_increasing_id().alias("row"))
    split = ["file_path", "file_block_start"]
    splits = lines.groupBy(*split).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("held"), F.sum(F.octet_length("value") + 1).alias("bytes")
    )
    whole = Window.partitionBy("file_path")
    earlier = F.sum("held").over(whole.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select(*split, (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"), F.sum("bytes").over(whole).alias("bytes"))
    numbered = lines.join(splits, split).withColumn("line_no", F.col("row") + F.col("shift"))
    # The reader drops a byte-order mark. A file with more bytes than its lines and breaks had one.
    marked = (F.col("line_no") == 1) & (F.col("file_size") > F.col("bytes"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    # Nothing at all, or a byte-order mark alone, is no line to the reader.
    empty = files.where("length in (0, 3)").join(splits, F.col("path") == F.col("file_path"), "left_anti")
    text = F.when(F.col("length") == 0, F.lit("")).otherwise(F.lit("\ufeff"))
    empty = empty.select("path", F.lit(1).cast("long"), text, F.col("modificationTime").cast("timestamp_ntz"))
    return numbered.select(
        F.col("file_path").alias("file_name"),
        "line_no",
        F.when(marked, F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value")).alias("line"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("received_at"),
    ).union(empty)


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_delivered_files_stream(spark: SparkSession, path: str, glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of delivered files as a stream of lines.

    Every file arrives whole, as one row of bytes, so that a batch never holds part of one. Files
    may have up to 2 GB.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return lines_of_files(reader.load(path))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split ``binaryFile`` rows into numbered lines (1-based), keeping ``\\r``.

    A line break at the end of the file ends its last line and starts no further one.
    ``received_at`` is the file's modification time in the session time zone.
    """
    text = F.decode(F.col("content"), "UTF-8")
    text = F.when(F.endswith(text, F.lit("\n")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    exploded = files.select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
    )
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "received_at"
    )


def parse_data_lines(lines: DataFrame, layout: FileKind) -> DataFrame:
    """Data lines (after line 1) with their fields, ``reason`` (null if well-formed) and ids.

    The reason is the first that applies of 'fields' (too few ``;``), 'id' (an id field
    neither empty nor a plain signed 32-bit integer) and 'width' (a field over 255
    characters). Ids are parsed with empty text meaning 0.
    """
    n = len(layout.fields)
    data = with_computed(
        lines.where(F.col("line_no") > 1), {"_parts": split_fields(clean_line(F.col("line")), n)}
    )
    fields = {name: F.get(F.col("_parts"), i) for i, name in enumerate(layout.fields)}
    fields_ok = F.size("_parts") == n
    ids_ok = _all([id_is_well_formed(fields[f]) for f in layout.id_fields])
    width_ok = _all([F.coalesce(F.length(c) <= MAX_FIELD_CHARS, F.lit(True)) for c in fields.values()])
    reason = (
        F.when(~fields_ok, F.lit("fields"))
        .when(~ids_ok, F.lit("id"))
        .when(~width_ok, F.lit("width"))
    )
    computed = {
        name: (parse_id(c) if name in layout.id_fields else c) for name, c in fields.items()
    }
    computed["reason"] = reason
    out = with_computed(data.select("file_name", "line_no", "received_at", "_parts"), computed)
    return out.drop("_parts")


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def file_order(received_at: str = "received_at", file_name: str = "file_name") -> Column:
    """Arrival order of files: received_at, then file_name (comparable struct)."""
    return F.struct(F.col(received_at).alias("r"), F.col(file_name).alias("f"))


def line_order() -> Column:
    """Order of lines across files: arrival of their file, then line number."""
    return F.struct(F.col("received_at").alias("r"), F.col("file_name").alias("f"), F.col("line_no").alias("n"))


def read_employee_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Delivered employee files as typed data lines: employee_id BIGINT, full_name, with
    file_name, line_no, received_at and the malformed-line ``reason`` (null when clean)."""
    return parse_data_lines(read_delivered_files(spark, path, glob), EMPLOYEE_FILE)


def read_worktime_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Delivered shift files as typed data lines: id and employee_id BIGINT, the four date
    and time texts as written, with file_name, line_no, received_at and ``reason``."""
    return parse_data_lines(read_delivered_files(spark, path, glob), WORKTIME_FILE)
