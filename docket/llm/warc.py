"""Web pages as WARC archives, and a sequential reader for such files.

Every record is a gzip member of its own. A page whose payload of 1000 bytes
or more equals that of a page with a larger id becomes a revisit record, which
refers to that page and repeats no payload. The reader unpacks as it reads,
takes each record's extent from its content length, and checks digests.

A null ``html`` is an empty payload; a page without a ``url`` gets a URI made
of its id.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.tables import map_arrow, stored
from docket.session import run_dir
from docket.sources.files import new_file, open_file

MIN_REVISIT_BYTES = 1000
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:{}"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parts(digest: str | None) -> tuple[str, str] | None:
    """Algorithm and lower-case hex value of a digest, which can be written in
    hex or base32; None if there is none or its algorithm is not known."""
    name, _, value = (digest or "").strip().partition(":")
    name = name.lower().replace("-", "")
    size = hashlib.new(name).digest_size if name in hashlib.algorithms_guaranteed else 0
    if not size:
        return None
    return name, value.lower() if len(value) == 2 * size else base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()


def _differs(data: bytes, digest: str | None) -> bool:
    known = _parts(digest)
    return known is not None and hashlib.new(known[0], data).hexdigest() != known[1]


def record(page_id, url: str | None, payload: bytes, refers_to=None, digest: str | None = None) -> bytes:
    """A response, or a revisit if ``refers_to`` names a page, as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID.format(page_id)}>",
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else _ID.format(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_ID.format(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


class _Unpacked:
    """The bytes of a file of gzip members, unpacked as they are asked for."""

    def __init__(self, source):
        self.source, self.ready, self.packed = source, bytearray(), b""
        self.member, self.size = zlib.decompressobj(31), 0

    def _more(self) -> bool:
        if not self.packed:
            self.packed = self.source.read(READ_BYTES)
            self.size += len(self.packed)
            if not self.packed:
                if self.size and not self.member.eof:
                    raise ValueError("the archive ends within a gzip member")
                return False
        if self.member.eof:
            self.member = zlib.decompressobj(31)
        self.ready += self.member.decompress(self.packed)
        self.packed = self.member.unused_data
        return True

    def until(self, mark: bytes) -> bytes | None:
        """What comes before ``mark``, which is skipped; None at the file's end."""
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self._more():
                if self.ready:
                    raise ValueError("the archive ends within a record's header")
                return None
        found = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return found

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        found = bytes(self.ready[:n])
        del self.ready[:n]
        return found


def read_records(source, size: int | None = None) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record. A block
    that differs from its digest raises ``ValueError``, and so does a file that
    ends within a record or has other than ``size`` bytes, where that is given."""
    stream = _Unpacked(source)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = stream.take(int(fields["content-length"]))
        if stream.take(4) != b"\r\n\r\n":
            raise ValueError(f"{fields['warc-record-id']}: the content length is wrong")
        if _differs(block, fields.get("warc-block-digest")):
            raise ValueError(f"{fields['warc-record-id']}: the block differs from its digest")
        yield fields, block
    if size not in (None, stream.size):
        raise ValueError(f"the archive has {stream.size} bytes instead of {size}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives in ``folder``; returns their paths. The
    archives of a task that is run again have new names, and only those of its
    last run are listed."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("payload", F.sha1(F.col("html")))
    copied = (pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy(F.col("payload").alias("copied"))
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    # The length keeps short payloads, which never revisit, out of the join.
    marked = pages.join(copied, (pages["payload"] == copied["copied"]) & (F.octet_length("html") >= MIN_REVISIT_BYTES), "left")
    marked = marked.select("page_id", "url", "html", F.expr("nullif(refers_to, page_id)").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(0, len(batch), 100) for row in batch.slice(i, 100).to_pylist())
        row = next(rows, None)
        while row:
            path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
            with new_file(path) as out:
                while row and size < ARCHIVE_BYTES:
                    packed = record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"])
                    out.write(packed)
                    size += len(packed)
                    row = next(rows, None)
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size}])

    return stored(map_arrow(marked, run, "path string, bytes long"), "archives")


def _describe(fields: dict[str, str], block: bytes) -> dict:
    def page(uri: str | None) -> int | None:
        found = re.fullmatch(f"<{_ID.format(r'(-?[0-9]+)')}>", uri or "")
        return int(found[1]) if found else None

    kind, digest = fields["warc-type"], _parts(fields.get("warc-payload-digest"))
    http, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    size, sha1 = len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        stated = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
        size, sha1 = int(stated[1]) if stated else None, digest[1] if digest and digest[0] == "sha1" else None
    # Writers disagree on whether the digest of a chunked payload covers the chunks' headers.
    elif not re.search(rb"(?i)\ntransfer-encoding:", http) and "warc-truncated" not in fields and _differs(payload, fields.get("warc-payload-digest")):
        raise ValueError(f"{fields['warc-record-id']}: the payload differs from its digest")
    return {"page_id": page(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": sha1, "record_type": kind,
            "refers_to": page(fields.get("warc-refers-to")), "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields["warc-target-uri"].strip("<>") if "warc-target-uri" in fields else None}


_PAGE = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives listed in ``path``; where there is
    a column ``bytes`` too, files of another size raise an error. For a revisit,
    length and SHA-1 are those of the payload it stands for, as far as the record
    states them. ``page_id`` and ``refers_to`` are null for records of other writers."""
    schema = pa.schema([(c, pa.string() if c in ("payload_digest", "record_type", "record_id", "target_uri") else pa.int64())
                        for c in (*_PAGE, "record_id", "target_uri")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (x for batch in batches for x in batch.to_pylist()):
            with open_file(archive["path"]) as source:
                rows = []
                for fields, block in read_records(source, archive.get("bytes")):
                    rows.append(_describe(fields, block))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select("path", *(c for c in archives.columns if c == "bytes"))
    return map_arrow(files.repartition(max(1, archives.count())), run,
                     ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema))


def archives_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the session's shared folder and list
    their records from the files."""
    return read_archives(write_archives(pages, run_dir(pages.sparkSession, "warc"))).select(*_PAGE)
