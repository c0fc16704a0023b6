"""WARC archives: round trip, revisits and damaged files."""

import gzip
import hashlib
import io

import pytest

from docket.llm import warc
from docket.sources.tables import read_table


def expected(pages):
    best = {}
    for r in pages:
        payload = (r.html or "").encode()
        if len(payload) >= 1000:
            best[payload] = max(best.get(payload, r.page_id), r.page_id)
    for r in pages:
        payload = (r.html or "").encode()
        to = best.get(payload, r.page_id)
        yield r.page_id, len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if to == r.page_id else ("revisit", to))


def test_round_trip(spark, odd_tables):
    long = "é" * 500
    made = spark.createDataFrame([(1, "http://a/b c\nd", long), (2, None, long), (3, "http://x", "short"), (4, "http://x", "short"), (5, "", None),
                                  (6, "http://é", "a" * 999), (7, "u", "a" * 999), (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 200)], "page_id long, url string, html string")
    for pages in (made, read_table(spark, odd_tables, "pages"), made.limit(0)):
        found = warc.archives_round_trip(pages)
        assert sorted(map(tuple, found.collect())) == sorted(expected(pages.collect()))


def test_records_can_be_read_by_member_and_in_small_steps(monkeypatch):
    data = warc.record(1, "http://a", b"x" * 5000) + warc.record(2, "http://a", b"x" * 5000, refers_to=1)
    assert gzip.decompress(data).count(b"WARC/1.1") == 2
    monkeypatch.setattr(warc, "READ_BYTES", 7)
    records = list(warc.read_records(io.BytesIO(data)))
    assert [f["warc-type"] for f, _ in records] == ["response", "revisit"]
    assert records[0][1].endswith(b"\r\n\r\n" + b"x" * 5000) and records[1][1].endswith(b"\r\n\r\n")


def test_damage_is_reported():
    text = gzip.decompress(warc.record(1, "http://a", b"payload"))
    for bad in (text.replace(b"payload", b"pAyload"), text[:-9], text[:50], b"HTTP/1.1 200 OK\r\n\r\n"):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(gzip.compress(bad))))


def test_a_file_cut_at_any_byte_is_reported():
    first = warc.record(1, "http://a", b"payload")
    data = first + warc.record(2, None, b"")
    assert len(list(warc.read_records(io.BytesIO(data), len(data)))) == 2
    for end in range(len(data)):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data[:end]), len(data)))
        if end not in (0, len(first)):  # without the file's size, whole records are a whole file
            with pytest.raises(ValueError):
                list(warc.read_records(io.BytesIO(data[:end])))


def test_archives_of_other_writers(spark, scratch):
    """Made-up records as crawlers write them: several types, other digests or none."""
    body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    records = [
        ("warcinfo", "application/warc-fields", b"software: crawler\r\n", {}),
        ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", {}),
        ("response", "application/http; msgtype=response", body, {
            "WARC-Target-URI": "<http://a/>", "WARC-Payload-Digest": "sha256:" + hashlib.sha256(b"hello").hexdigest(),
            "WARC-Block-Digest": "SHA-1:" + hashlib.sha1(body).hexdigest().upper()}),
        ("revisit", "application/http; msgtype=response", b"HTTP/1.1 304 Not Modified\r\n\r\n", {"WARC-Refers-To": "<urn:uuid:2>"}),
    ]
    with open(f"{scratch}/other.warc.gz", "wb") as out:
        for i, (kind, content, block, more) in enumerate(records):
            fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{i}>", "Content-Type": content, "Content-Length": len(block)} | more
            head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
            out.write(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    rows = warc.read_archives(spark.createDataFrame([(f"{scratch}/other.warc.gz",)], "path string")).orderBy("record_id").collect()
    assert [(r.record_type, r.payload_bytes, r.page_id, r.refers_to) for r in rows] == [
        ("warcinfo", 19, None, None), ("request", 0, None, None), ("response", 5, None, None), ("revisit", None, None, None)]
    assert (rows[2].target_uri, rows[2].payload_digest) == ("http://a/", hashlib.sha1(b"hello").hexdigest())
