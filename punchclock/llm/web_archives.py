"""Convert legacy ARC web archives to WARC, with repeated payloads stored once.

Archives are read and written through Spark's file sources, so they can lie in any store it
reaches, and a written archive appears as a whole or not at all. Both formats may be
compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from punchclock.llm.texts import CHUNK_BYTES

# Fields of a record's header line after its URL, by the version that the file declares.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD_SCHEMA = (
    "record_id string, type string, url string, date string, ip string, content_type string, "
    "http binary, payload binary, payload_digest string"
)
STORED_SCHEMA = (
    "record_id string, type string, url string, date string, refers_to string, payload_digest string, "
    "http binary, payload binary"
)
END_OF_RECORD = "\r\n\r\n"


def _opened(data: bytes) -> BinaryIO:
    """The content of a file as a stream, so that only one record at a time is unpacked."""
    stream = io.BytesIO(data)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16) if data[:2] == b"\x1f\x8b" else stream


def parse_arc(data: bytes) -> Iterator[tuple[int, dict[str, bytes], bytes]]:
    """Offset, header fields and content of each record, the file's own description first."""
    stream, at = _opened(data), 0
    fields = ARC_FIELDS[b"1"]
    while raw := stream.readline():
        line = raw.rstrip(b"\r\n")
        if not line:
            at += len(raw)
            continue
        describes_file = line.startswith(b"filedesc:")
        if describes_file:  # its own line may follow either version; the length is last in both
            url, *values = line.split(b" ")
            header = {"ip": values[0], "date": values[1], "content_type": values[2], "length": values[-1]}
        else:
            url, *values = line.rsplit(b" ", len(fields))
            header = dict(zip(fields, values, strict=True))
        length = int(header["length"])
        content = stream.read(length)
        if len(content) < length:
            raise ValueError(f"the record at byte {at} is cut off")
        if describes_file:
            fields = ARC_FIELDS[content.split(b" ", 1)[0].strip()]
        yield at, {"url": url, **header}, content
        at += len(raw) + length


def _http_parts(content: bytes) -> tuple[bytes, bytes]:
    """Response headers, with the blank line that ends them, and payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(content.find(mark), len(mark)) for mark in (b"\r\n\r\n", b"\n\n")]
    found = min((at + size for at, size in ends if at >= 0), default=len(content))
    return content[:found], content[found:]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _converted(path: str, offset: int, header: dict[str, bytes], content: bytes) -> tuple:
    text = {k: v.decode("utf-8", "replace") for k, v in header.items()}
    d = text["date"].ljust(14, "0")
    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
    http, payload = _http_parts(content)
    kind = "warcinfo" if text["url"].startswith("filedesc:") else "response" if http else "resource"
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}>"
    return name, kind, text["url"], date, text["ip"], text["content_type"], http, payload, digest(payload)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files in a folder, with the identity WARC gives them.

    Identifiers derive from file and offset, so that a repeated conversion gives the same
    ones. A record cut off before its declared length raises an error. An empty folder of
    archives gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                yield from _batches((_converted(name, *record) for record in parse_arc(data.as_py())), RECORD_SCHEMA)

    return _files(spark, path).mapInArrow(run, RECORD_SCHEMA)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _batches(records: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few megabytes; a larger record goes alone."""
    waiting: list[tuple] = []
    held = 0
    for record in records:
        waiting.append(record)
        held += sum(len(v) for v in record if isinstance(v, bytes))
        if held > CHUNK_BYTES:
            yield _batch(waiting, schema)
            waiting, held = [], 0
    yield _batch(waiting, schema)


def _batch(records: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(f.split() for f in schema.split(", ")))
    columns = list(zip(*records)) or [()] * len(names)
    kinds = [pa.binary() if t == "binary" else pa.string() for t in types]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(names))


def link_revisits(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """Turn responses that repeat a payload into revisits of the first one.

    Of responses with equal payloads of at least ``min_bytes``, the one with the smallest
    ``order`` stays (unknown last, ties by record id). Adds ``refers_to``, ``refers_url`` and
    ``refers_date``, null for all but revisits, whose payload becomes empty.
    """
    shared = (F.col("type") == "response") & (F.octet_length("payload") >= min_bytes)
    keyed = records.withColumn("_same", F.when(shared, F.col("payload_digest")))
    first = (
        records.filter(shared)
        .groupBy(F.col("payload_digest").alias("_same"))
        .agg(F.min(F.struct(order.isNull().alias("unknown"), order.alias("order"), "record_id", "url", "date")).alias("_first"))
    )
    joined = keyed.join(first, "_same", "left")
    again = F.col("_first.record_id") != F.col("record_id")
    return joined.select(
        *[c for c in records.columns if c not in ("type", "payload")],
        F.when(again, "revisit").otherwise(F.col("type")).alias("type"),
        F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        *[F.when(again, F.col(f"_first.{c}")).alias(n) for c, n in (("record_id", "refers_to"), ("url", "refers_url"), ("date", "refers_date"))],
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC/1.1 files; ``records`` are those of :func:`link_revisits`."""
    revisit = F.col("type") == "revisit"
    has_http = F.octet_length("http") > 0
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null, and so left out, where the value is
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.col("type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        F.when(F.col("type") != "warcinfo", line("WARC-Target-URI", F.col("url"))),
        F.when(F.col("ip").rlike(r"^[0-9A-Fa-f.:]+$") & (F.col("type") != "warcinfo"), line("WARC-IP-Address", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Refers-To-Target-URI", F.col("refers_url")),
        line("WARC-Refers-To-Date", F.col("refers_date")),
        line("Content-Type", F.when(has_http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", (F.octet_length("http") + F.octet_length("payload")).cast("string")),
    )
    record = F.concat(F.concat(head, F.lit(END_OF_RECORD)).cast("binary"), F.col("http"), F.col("payload"), F.lit(END_OF_RECORD).cast("binary"))
    members = records.select(record.alias("record")).mapInArrow(_members, "value binary, last int")
    # Spark ends each value with a line separator. The last byte of a member, the highest of
    # its size, takes that part: zero for records of less than 16 MB. Larger ones follow, by that byte.
    seen = Observation()
    _write_members(members.observe(seen, F.collect_set("last").alias("last")), 0, path)
    for last in sorted({*seen.get["last"]} - {0}):
        _write_members(members, last, path)


def _write_members(members: DataFrame, last: int, path: str) -> None:
    rows = members.filter(F.col("last") == last).select(F.col("value").cast("string"))
    rows.write.mode("append" if last else "error").options(lineSep=chr(last), compression="none").text(path)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record by itself; the last byte of each member stands apart."""
    for batch in batches:
        members = [gzip.compress(record.as_py(), 6, mtime=0) for record in batch.column(0)]
        columns = [pa.array([m[:-1] for m in members], pa.binary()), pa.array([m[-1] for m in members], pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["value", "last"])


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record."""
    stream, at = _opened(data), 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        lines = list(iter(stream.readline, b"\r\n"))
        names = (line.decode("utf-8", "replace").partition(":") for line in lines)
        fields = {k.lower(): v.strip() for k, _, v in names}
        length = int(fields["content-length"])
        block = stream.read(length)
        at += len(version) + sum(map(len, lines)) + 2 + length
        if len(block) < length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record before byte {at} does not end there")
        yield fields, block
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder; ``payload_digest`` is bare, without its method."""

    def row(fields: dict[str, str], block: bytes) -> tuple:
        http, payload = _http_parts(block)
        names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
        return *map(fields.get, names), fields.get("warc-payload-digest", "").rpartition(":")[2] or None, http, payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                yield from _batches((row(*record) for record in parse_warc(data.as_py())), STORED_SCHEMA)

    return _files(spark, path).mapInArrow(run, STORED_SCHEMA)


def http_header(name: str, column: str = "http") -> Column:
    """A header of the stored HTTP response, null where it is missing."""
    found = F.regexp_extract(F.col(column).cast("string"), rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.nullif(found, F.lit(""))


def convert_archives(
    spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, min_revisit_bytes: int = 0
) -> None:
    """Convert a folder of ARC files to WARC files.

    ``order`` decides which of several equal payloads is stored, by default the earliest.
    """
    records = read_arc(spark, arc_path)
    write_warc(link_revisits(records, F.col("date") if order is None else order, min_revisit_bytes), warc_path)
