"""ARC to WARC: both header versions, revisits, odd content and cut files. All pages are made up."""

import gzip
import os
import zlib

import pytest
from pyspark.sql import functions as F

from punchclock.llm.web_archives import convert_archives, digest, http_header, parse_arc, parse_warc, read_warc
from punchclock.session import fresh_location


def arc_file(version: int, records: list[tuple[str, bytes]]) -> bytes:
    names = b"URL IP-address Archive-date Content-type Archive-length\n"
    about = b"%d 0 example\n%s" % (version, names)
    middle = b"" if version == 1 else b"200 - - 0 old.arc "
    out = b"filedesc://old.arc 0.0.0.0 20010102030405 text/plain %s%d\n%s\n" % (middle, len(about), about)
    for url, content in records:
        out += b"%s 192.0.2.7 20020304050607 text/html %s%d\n%s\n" % (url.encode(), middle, len(content), content)
    return out


def page(key, body: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n%s" % (key, body)


def test_parse_both_versions():
    for version in (1, 2):
        content = page(1, b"a\n\nb") + b"\n"
        records = list(parse_arc(arc_file(version, [("http://a/ b", content), ("dns:a", b"")])))
        assert [r[2] for r in records[1:]] == [content, b""]
        assert records[1][1]["url"] == b"http://a/ b" and records[1][1]["date"] == b"20020304050607"
    with pytest.raises(ValueError, match="cut off"):
        list(parse_arc(arc_file(1, [("http://a/", b"abc")])[:-3]))


def test_conversion_keeps_content_and_links_copies(spark, tmp_path):
    tricky = "é\r\n\r\nWARC/1.1\r\n<b>".encode()
    first = [("http://a/5", page(5, tricky)), ("http://a/3", page(3, tricky)), ("http://a/9", page(9, b"")), ("dns:a", b"192.0.2.7")]
    second = [("http://a/4", page(4, tricky)), ("http://a/2", page(2, b"\xff\x00 not text")), ("http://a/8", page(8, b""))]
    (tmp_path / "one.arc").write_bytes(arc_file(1, first))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc_file(2, second)))
    out = fresh_location(spark, "warc")
    convert_archives(spark, str(tmp_path), out, http_header("X-Key").cast("long"))
    rows = read_warc(spark, out).withColumn("key", http_header("X-Key")).collect()
    by_key = {r.key: r for r in rows if r.key}
    assert len(rows) == 9 and sorted(r.type for r in rows if not r.key) == ["resource", "warcinfo", "warcinfo"]
    assert {k: r.type for k, r in by_key.items()} == {"2": "response", "3": "response", "4": "revisit", "5": "revisit", "8": "response", "9": "revisit"}
    assert by_key["4"].refers_to == by_key["5"].refers_to == by_key["3"].record_id
    assert by_key["9"].refers_to == by_key["8"].record_id
    assert by_key["3"].payload == tricky and by_key["2"].payload == b"\xff\x00 not text"
    assert by_key["5"].payload == b"" and by_key["5"].payload_digest == digest(tricky)
    assert by_key["3"].date == "2002-03-04T05:06:07Z"


def gzip_members(data: bytes) -> list[bytes]:
    found = []
    while data:
        member = zlib.decompressobj(wbits=31)
        found.append(member.decompress(data))
        assert member.eof
        data = member.unused_data
    return found


def test_each_record_is_a_gzip_member_of_its_own(spark, tmp_path):
    large = b"0123456789abcdef" * (17 << 16)  # over 16 MB
    pages = [page(1, b"a\n\0b"), page(2, b""), page(3, large), page(4, b"z" * 70_000)]
    (tmp_path / "one.arc").write_bytes(arc_file(1, [(f"http://a/{i}", p) for i, p in enumerate(pages)]))
    out = fresh_location(spark, "warc")
    convert_archives(spark, str(tmp_path), out)
    members = [m for f in spark.read.format("binaryFile").load(out).collect() for m in gzip_members(f.content)]
    assert len(members) == 5 and all(m.startswith(b"WARC/1.1") and m.endswith(b"\r\n\r\n") for m in members)
    stored = {r.url: r.payload for r in read_warc(spark, out).filter("type = 'response'").collect()}
    assert stored["http://a/2"] == large and stored["http://a/0"] == b"a\n\0b"


def test_empty_folder_of_archives(spark, tmp_path):
    (tmp_path / "none.arc").write_bytes(b"")
    out = fresh_location(spark, "warc")
    convert_archives(spark, str(tmp_path), out)
    assert read_warc(spark, out).collect() == []


def test_min_bytes_leaves_small_payloads_alone(spark, tmp_path):
    (tmp_path / "one.arc").write_bytes(arc_file(1, [("http://a/1", page(1, b"xy")), ("http://a/2", page(2, b"xy"))]))
    out = fresh_location(spark, "warc")
    convert_archives(spark, str(tmp_path), out, min_revisit_bytes=3)
    assert read_warc(spark, out).filter("type = 'revisit'").count() == 0


def test_damaged_warc_is_refused():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [b for _, b in parse_warc(record * 2)] == [b"abc"] * 2
    with pytest.raises(ValueError):
        list(parse_warc(record[:-5] + record))
