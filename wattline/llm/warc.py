"""Web archives: writing pages as WARC 1.1 records and reading them back.

Each record is a gzip member of its own. The reader goes through a file once:
it decompresses a member piece by piece, takes the header up to the blank
line, then as many bytes as Content-Length says, and checks the digests.

Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
largest id is stored as a response and the others as revisits that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm import files

#: The smallest payload that a revisit record stands for.
REVISIT_BYTES = 1000

#: Compressed size beyond which a task starts another file.
FILE_BYTES = 1 << 30

_CHUNK = 1 << 20
_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit if ``refers_to`` is a page's id."""
    revisit = refers_to is not None
    block = _HEAD.format(len(payload)).encode() + (b"" if revisit else payload)
    target = re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url or "") or "about:blank"
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no fetch time
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        header["Page-ID"] = page_id
    if revisit:
        header |= {"WARC-Profile": _IDENTICAL, "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


class _Members:
    """The decompressed bytes of a file's gzip members, one member at a time."""

    def __init__(self, source: pa.NativeFile):
        self._source, self._data = source, b""

    def start(self) -> bool:
        """Goes to the next member; false at the end of the file."""
        self._data = self._data or self._source.read(_CHUNK)
        self._unzip, self._ready = zlib.decompressobj(31), bytearray()
        return bool(self._data)

    def _more(self) -> None:
        if self._unzip.eof:
            raise ValueError("a record ends before its length")
        self._data = self._data or self._source.read(_CHUNK)
        if not self._data:
            raise ValueError("the file ends within a record")
        self._ready += self._unzip.decompress(self._data, _CHUNK)
        self._data = self._unzip.unconsumed_tail or self._unzip.unused_data

    def until(self, mark: bytes) -> bytes:
        while (at := self._ready.find(mark)) < 0:
            self._more()
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self._ready) < size:
            self._more()
        taken = bytes(self._ready[:size])
        del self._ready[:size]
        return taken

    def finish(self) -> None:
        """Reads up to the member's end, so that its checksum is verified."""
        while not self._unzip.eof:
            self._more()


def read_records(source: pa.NativeFile) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields (names in lower case) and payload of each record, in order."""
    members = _Members(source)
    fields = lambda head: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:] if x)}
    while members.start():
        head = members.until(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        warc = fields(head)
        block = members.take(int(warc["content-length"]))
        if members.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its length")
        members.finish()
        if _digest(block) != warc["warc-block-digest"]:
            raise ValueError(f"block digest differs in {warc['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        if warc["warc-type"] == "response" and _digest(payload) != warc["warc-payload-digest"]:
            raise ValueError(f"payload digest differs in {warc['warc-record-id']}")
        yield warc, fields(http), payload


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to`` to ``pages`` (page_id, url, html): the page that holds the same payload, for revisits.

    Rows that repeat the largest id of their payload are all responses, and a
    null id refers to the largest one, if there is any.
    """
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = keyed.withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    light = keyed.filter(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest")
    held = light.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = light.join(held, "digest").filter("refers_to is not null and not page_id <=> refers_to").distinct()
    # By page as well as payload, so that the copies of one page don't meet in one task.
    return keyed.join(revisits.withColumnRenamed("digest", "d").withColumnRenamed("page_id", "p"),
                      (F.col("digest") == F.col("d")) & F.col("page_id").eqNullSafe(F.col("p")), "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) under ``folder``; returns the files (path, records)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, path, out, count = [], "", None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                    count = 0
                out.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py()))
                count += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    rows.append((path, count))
                    out = None
        if out is not None:
            out.close()
            rows.append((path, count))
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in rows], pa.schema([("path", pa.string()), ("records", pa.int64())]))

    with_revisits(pages).mapInArrow(write, "path string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_archives(written: DataFrame, with_html: bool = True) -> DataFrame:
    """Every record of the files in ``written`` (path), one task a file.

    Returns page_id, url, payload_bytes, payload_digest (hex), record_type,
    refers_to and, if asked for, html, which is null for revisits.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())] + [("html", pa.string())] * with_html)
    number = lambda x: None if x is None else int(x)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for warc, http, payload in read_records(files.read(path)):
                    kind = warc["warc-type"]
                    row = {"page_id": number(warc.get("page-id")), "url": warc["warc-target-uri"], "payload_bytes": int(http["content-length"]),
                           "payload_digest": base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex(),
                           "record_type": kind, "refers_to": number(warc.get("refers-to-page-id"))}
                    if with_html:
                        row["html"] = payload.decode() if kind == "response" else None
                        size += len(payload)
                    rows.append(row)
                    if len(rows) >= 10_000 or size >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return written.select("path").repartition(max(1, written.count())).mapInArrow(read, columns + ", html string" * with_html)
