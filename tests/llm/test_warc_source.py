"""Archives as other tools write and read them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import tracemalloc
import zlib

from playlytics.llm import warc
from playlytics.llm.warc_source import CHUNK_BYTES, RecordReader


def members(data: bytes) -> list[bytes]:
    found = []
    while data:
        member = zlib.decompressobj(31)
        found.append(member.decompress(data))
        assert member.eof
        data = member.unused_data
    return found


def test_each_record_is_a_gzip_member(spark, scratch):
    pages = spark.createDataFrame([(i, "http://a.example/", b"page\r\n\r\n%d" % (i % 7)) for i in range(20)], "page_id long, url string, payload binary")
    warc.write_archives(pages, f"{scratch}/w")
    records = [m for f in os.listdir(f"{scratch}/w") for m in members(open(f"{scratch}/w/{f}", "rb").read())]
    assert len(records) == 20
    for record in records:
        head, _, block = record.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1])
        assert head.startswith(b"WARC/1.1\r\n") and block[size:] == b"\r\n\r\n"


def test_records_from_elsewhere(spark, scratch):
    # A made-up archive with a long record, compressed as one stream and not at all.
    body = b"\r\n\r\n\x00\xff" * 600_000
    archive = b"".join(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (name, len(b), b)
                       for name, b in ((b"long", body), (b"none", b""), (b"short", b"x")))
    os.mkdir(f"{scratch}/w")
    open(f"{scratch}/w/a.warc.gz", "wb").write(gzip.compress(archive))
    open(f"{scratch}/w/b.warc", "wb").write(archive)
    open(f"{scratch}/w/_unfinished.warc", "wb").write(archive[:100])
    rows = warc.read_archives(spark, f"{scratch}/w").collect()
    whole = sorted((r.record_id, r.payload_bytes) for r in rows if r.is_last)
    assert whole == sorted([("<long>", len(body)), ("<none>", 0), ("<short>", 1)] * 2)
    assert sum(len(r.payload) for r in rows) == 2 * (len(body) + 1) and max(len(r.payload) for r in rows) == CHUNK_BYTES
    assert warc.read_archives(spark, f"{scratch}/w/b.warc", with_payload=False).where("payload is null").count() == len(rows) // 2


def test_memory_does_not_grow_with_a_record():
    # A made-up record of 300 MB.
    part, parts, reader = b"0123456789abcdef" * 4096, 4800, RecordReader(True)
    tracemalloc.start()
    list(reader.feed(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % (len(part) * parts)))
    for _ in range(parts):
        for row in reader.feed(part):
            last = row
    assert tracemalloc.get_traced_memory()[1] < 8 * CHUNK_BYTES
    tracemalloc.stop()
    assert last[8] and last[6] == len(part) * parts
    want = hashlib.sha1()
    for _ in range(parts):
        want.update(part)
    assert last[7] == base64.b32encode(want.digest()).decode()


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, payload binary"), f"{scratch}/w")
    assert warc.read_archives(spark, f"{scratch}/w").count() == 0
