"""Web pages as WARC archives, and archives as tables.

A record of any size is a run of rows, one per chunk, under its record id and a
chunk number. Each row carries the length and digest of the payload up to its
end, so the last row of a record vouches for the whole, and neither writer nor
reader ever holds more than one chunk of a payload besides the row it came in.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.files import new_file, open_file
from pricelens.llm.storage import stored
from pricelens.session import new_work_dir
from pricelens.sources.tables import read_table

CHUNK_BYTES = 1 << 20

CHUNKS = ("record_id string, record_type string, refers_to string, chunk long, last boolean, "
          "payload_bytes long, payload_digest string, data binary")


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def record_head(record_id: str, uri: str | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """The header of a record and the HTTP header of its response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in uri or "") or f"urn:page:{record_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if refers_to else size)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page to gzipped archives; returns ``(path, records)``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it. Shorter payloads are
    all responses. A null page is an empty payload. Page ids name the records,
    so they should be unique; rows without one are left out.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    whole = pages.filter(F.col(page_id).isNotNull()).select(
        F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), body.alias("html"), F.sha1(body).alias("sha1"))
    long = F.octet_length("html") >= least_bytes
    first = stored(whole.filter(long).groupBy("sha1").agg(F.min("id").alias("first")).withColumnRenamed("sha1", "known"))
    records = whole.join(first, long & (F.col("sha1") == F.col("known")), "left").select(
        F.col("id").cast("string").alias("id"), "url", "html", "sha1",
        F.when(F.col("first") != F.col("id"), F.col("first").cast("string")).alias("refers_to"))

    def write(batches):
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        n = 0
        with new_file(folder, ".warc.gz") as (out, path):
            while batch is not None:
                for k in range(batch.num_rows):
                    record_id, uri, page, sha1, refers_to = (c[k] for c in batch.columns)
                    payload = memoryview(page.as_buffer())
                    digest = base32_digest(bytes.fromhex(sha1.as_py()))
                    packed = zlib.compressobj(5, wbits=31)
                    out.write(packed.compress(record_head(record_id.as_py(), uri.as_py(), len(payload), digest, refers_to.as_py())))
                    if refers_to.as_py() is None:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            out.write(packed.compress(payload[at:at + CHUNK_BYTES]))
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                    n += 1
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return stored(records.mapInArrow(write, "path string, records long"))


class _Unpacked:
    """The bytes of a file of gzip members, read in pieces."""

    def __init__(self, stream):
        self.stream, self.ready, self.packed = stream, bytearray(), b""
        self.member = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
        self.packed = self.packed or self.stream.read(CHUNK_BYTES // 4)
        if not self.packed:
            return False
        self.ready += self.member.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.member.unconsumed_tail
        return True

    def head(self) -> dict[str, str] | None:
        """The next block of header lines, or None at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return None
        lines = self.take(end + 4).decode("utf-8").split("\r\n")
        return dict(line.split(": ", 1) for line in lines[1:] if line)

    def take(self, n: int) -> bytes:
        while len(self.ready) < n and self._more():
            pass
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of archives (``path`` rows) as a table of chunks.

    Every record has at least one row; ``last`` marks its last. Its length and
    digest are computed from the bytes read. A revisit has one row, with the
    length and digest of the payload that it refers to, and no data.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as stream:
                    yield from _chunk_batches(_chunks(_Unpacked(stream)), with_data)

    files = archives.count()
    return archives.select("path").repartition(max(files, 1), "path").mapInArrow(read, CHUNKS)


def _chunks(source: _Unpacked):
    while (head := source.head()) is not None:
        name = head["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
        size = int(source.head()["Content-Length"])
        if head["WARC-Type"] == "revisit":
            refers_to = head["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">")
            yield name, "revisit", refers_to, 0, True, size, head["WARC-Payload-Digest"].removeprefix("sha1:"), None
        else:
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = source.take(min(CHUNK_BYTES, size - done))
                if not data and done < size:
                    raise ValueError(f"record {name} ends after {done} of {size} bytes")
                digest.update(data)
                done += len(data)
                yield name, "response", None, chunk, done == size, done, base32_digest(digest.copy().digest()), data
                chunk += 1
                if done == size:
                    break
        source.take(4)


def _chunk_batches(rows, with_data: bool):
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
    held, size = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], t) for n, t in enumerate(types)], names)

    for row in rows:
        held.append(row if with_data else (*row[:-1], None))
        size += 200 + len(held[-1][-1] or b"")
        if size >= 4 * CHUNK_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored page to an archive and list the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, new_work_dir(spark, "archives"))
    kind = pages.schema["page_id"].dataType
    return read_archives(archives, with_data=False).filter("last").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
