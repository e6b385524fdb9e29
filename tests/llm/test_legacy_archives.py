"""Conversion of small invented ARC files of both versions, and the archive read back."""

from __future__ import annotations

import hashlib

from dimflow.llm import legacy_archives as A


def arc_file(version: int, pages) -> bytes:
    names = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    about = f"{version} 0 tests\n{names}\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20010203040506 text/plain {'200 - - 0 t.arc ' if version == 2 else ''}{len(about)}\n".encode() + about + b"\n"
    for key, payload in pages:
        content = b"HTTP/1.1 200 OK\r\n" + (b"X-Record-Key: %d\r\n" % key if key is not None else b"") + b"\r\n" + payload
        extra = "200 abc - 0 t.arc " if version == 2 else ""
        out += f"http://example.com/a b 10.0.0.1 20010203040506 text/html {extra}{len(content)}\n".encode() + content + b"\n"
    return out


def test_conversion_and_reading(spark, tmp_path):
    long = b"\r\n\r\nWARC/1.0\r\n\n\n" + "é".encode() * 700
    pages = {1: long, 5: long, 3: long, 7: b"short", 8: b"short", 9: b"", 10: b"\xff\x00" * 600}
    some = list(pages.items())
    files = spark.createDataFrame([(arc_file(1, some[:3]), 1), (arc_file(2, some[3:]), 2), (arc_file(2, [(None, long)]), 2), (b"", 3)], "content binary, key int")
    A.convert_to_warc(files, str(tmp_path / "warc"))
    rows = A.referred_keys(A.read_warc(spark, str(tmp_path / "warc"))).collect()
    got = {r.key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows if r.key is not None}
    assert got == {k: (len(p), hashlib.sha1(p).hexdigest(), "revisit" if k in (1, 3) else "response", 5 if k in (1, 3) else None)
                   for k, p in pages.items()}
    assert len(rows) == len(pages) + 1 and len({r.record_id for r in rows}) == len(rows)
    assert {(r.url, r.date) for r in rows} == {("http://example.com/a b", "2001-02-03T04:05:06Z")}


def test_empty_archive(spark, tmp_path):
    A.convert_to_warc(spark.createDataFrame([], "content binary"), str(tmp_path / "warc"))
    assert A.read_warc(spark, str(tmp_path / "warc")).count() == 0
