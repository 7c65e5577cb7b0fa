"""WARC archives: exact round trips, revisit records, gzip members and offsets."""

from __future__ import annotations

import gzip
import hashlib
import zlib

from pagewatch.llm import warc
from pagewatch.llm.files import open_store

LONG = "é" * 60
PAGES = [
    (5, "http://a.example/", LONG), (3, None, LONG), (9, "http://b.example/\r\n\r\nWARC-Type: x", LONG),
    (1, "http://c.example/", "short"), (2, "", "short"), (4, "http://d.example/", None), (6, "u", ""),
    (7, "u", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 20), (8, "u", "x" * 3_000_000), (8, "u", "y" * 200),
    (10, "u", "y" * 200), (None, "u", "lost"), (11, "u", "\x00\n" * 99 + "\r\n\r\n"),
]
SCHEMA = "page_id long, url string, html string, payload string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)


def test_round_trip_and_revisits(spark):
    folder = warc.archive_pages(table(spark, PAGES).repartition(3))
    got = warc.read_archives(spark, folder).collect()
    known = [(i, (h or "").encode()) for i, _, h in PAGES if i is not None]
    expected = []
    for i, payload in known:
        first = min(j for j, other in known if other == payload)
        refers_to = first if len(payload) >= 100 and first < i else None
        kind = "revisit" if refers_to is not None else "response"
        expected.append((i, len(payload), hashlib.sha256(payload).hexdigest(), kind, refers_to, b"" if refers_to else payload))
    key = lambda r: (r[0], r[2])
    assert sorted([(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in got], key=key) == sorted(expected, key=key)
    urls = {r.id: r.url for r in got}
    assert urls[5] == "http://a.example/" and urls[3] is None and urls[2] == ""
    assert urls[9] == "http://b.example/%0D%0A%0D%0AWARC-Type: x"


def test_every_record_is_a_member_at_its_offset(spark):
    folder = warc.archive_pages(table(spark, PAGES).coalesce(1))
    store, path = open_store(folder)
    seen = 0
    for name in [f for f in warc._listed(spark, folder, "*.warc.gz").toPandas().path]:
        data = store.open_input_stream(open_store(name)[1], compression=None).read()
        index = store.open_input_stream(open_store(name)[1] + ".idx", compression=None).read().decode().splitlines()
        for offset, length in (map(int, line.split("\t")) for line in index):
            stream = zlib.decompressobj(31)
            record = stream.decompress(data[offset : offset + length])
            assert stream.eof and not stream.unused_data and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            seen += 1
        assert gzip.decompress(data).count(b"WARC-Record-ID") == len(index)
    assert seen == len(PAGES) - 1


def test_empty_table(spark):
    folder = warc.archive_pages(table(spark, []))
    assert warc.read_archives(spark, folder, payloads=False).count() == 0
