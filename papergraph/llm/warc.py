"""WARC archives of web pages: one gzip member per record, written and read record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table
from papergraph.runtime import fresh_work_path

ARCHIVE_BYTES = 64 << 20
CHUNK = 1 << 20
SALTS = 16
#: Longest HTTP header; content without an end of the header by then counts as payload.
HTTP_HEADER = 1 << 20
PAGE_URN = "urn:x-page:"
RECORD = "record_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, digest_ok boolean"


def first_of_each_payload(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``payload`` and ``refers_to``: the smallest page id with the same payload, if that is another page.

    Payloads under ``least_bytes`` refer to none, nor do pages without an id, and none refers to them. Rows of a payload that very many pages share are
    spread over salts, so that no task gets them all.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    salt = F.pmod(F.xxhash64("page_id"), F.lit(SALTS))
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), salt.alias("salt"))
    firsts = (
        own.filter(F.octet_length("payload") >= least_bytes)
        .groupBy("sha1").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).filter("n > 1")
        .select("sha1", "first_page", F.expr(f"explode(sequence(0L, {SALTS - 1}L))").alias("salt"))
    )
    refers = F.when(F.col("first_page") != F.col("page_id"), F.col("first_page"))
    return own.join(firsts, ["sha1", "salt"], "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header only, and names the record it repeats.

    Records are named after their page, and after nothing but chance if the page has no id.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = uuid.uuid4().urn if page_id is None else f"{PAGE_URN}{page_id}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or name)
    body = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``.warc.gz`` files of bounded size to a shared folder and lists them in ``folder/manifest``.

    ``pages`` has ``page_id``, ``url``, ``payload`` and ``refers_to``. Each task attempt writes
    files of its own; only those of attempts that succeeded are in the manifest, so a lost
    executor leaves no repeated records behind.
    """
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(archives)
        store.create_dir(base, recursive=True)
        out, size, done = None, 0, []
        for row in (r for b in batches for r in b.to_pylist()):
            if out is None:
                name = f"{uuid.uuid4().hex}.warc.gz"
                out, size, done = store.open_output_stream(f"{base}/{name}", compression=None), 0, [*done, name]
            gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = gzip.compress(record_bytes(**row, date=date)) + gzip.flush()
            out.write(member)
            size += len(member)
            if size >= ARCHIVE_BYTES:
                out.close()
                out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{archives}/{n}" for n in done]}, pa.schema([("path", pa.string())]))

    rows = pages.select("page_id", "url", "payload", "refers_to")
    rows.mapInArrow(write, "path string").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


class Unzipped:
    """The records of an archive as a byte stream that never holds more than a chunk and a line."""

    def __init__(self, source) -> None:
        self.source, self.zip, self.data, self.packed = source, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        if self.zip.eof:
            self.packed, self.zip = self.zip.unused_data + self.packed, zlib.decompressobj(31)
        self.packed = self.packed or self.source.read(CHUNK)
        if not self.packed:
            return False
        self.data += self.zip.decompress(self.packed, CHUNK)
        self.packed = self.zip.unconsumed_tail
        return True

    def head(self) -> dict[str, str] | None:
        """The next header block; None at the end of the archive."""
        while (end := self.data.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.data:
                    raise ValueError("the archive ends within a header")
                return None
        lines, self.data = self.data[:end].decode(errors="replace").split("\r\n"), self.data[end + 4 :]
        return {"": lines[0]} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.data and not self._more():
                raise ValueError("the archive ends within a record")
            piece, self.data = self.data[:size], self.data[size:]
            size -= len(piece)
            yield piece


def digest_matches(stated: str | None, payload: dict[str, bytes]) -> bool | None:
    """Whether a digest such as ``sha1:...``, in base32 or hex, is the payload's; null if there is none to compare."""
    name, _, value = (stated or "").partition(":")
    own = payload.get(name.lower())
    if own is None:
        return None
    return value.upper().rstrip("=") in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def records(source) -> Iterator[dict]:
    """Reads an archive front to back, checking each record's length and payload digest.

    Records of all types come out. The payload is what follows the HTTP header, or the whole
    content where that is no HTTP message. A revisit has none; its size is the one its HTTP
    header states, if any. ``digest_ok`` is null without a SHA-1, SHA-256 or MD5 digest.
    """
    stream = Unzipped(source)
    while (head := stream.head()) is not None:
        if not head[""].startswith("WARC/"):
            raise ValueError(f"no WARC record where one should begin: {head['']!r:.80}")
        digests = {n: hashlib.new(n, usedforsecurity=False) for n in ("sha1", "sha256", "md5") if f"{n}:" in head.get("warc-payload-digest", "").lower()}
        start, size = b"", 0
        in_header = head.get("content-type", "").lower().startswith("application/http")
        for piece in stream.body(int(head["content-length"])):
            if in_header:
                start += piece
                end = start.find(b"\r\n\r\n")
                if end < 0 and len(start) < HTTP_HEADER:
                    continue
                in_header, piece, start = False, start[end + 4 if end >= 0 else 0 :], start[: max(end, 0)]
            for digest in digests.values():
                digest.update(piece)
            size += len(piece)
        if b"".join(stream.body(4)) != b"\r\n\r\n":
            raise ValueError("a record is longer than its header says")
        revisit = head["warc-type"] == "revisit"
        if revisit:
            stated = re.search(rb"(?im)^content-length:\s*([0-9]+)\s*$", start)
            size = int(stated[1]) if stated else None
        refers, digest = head.get("warc-refers-to"), head.get("warc-payload-digest")
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "url": head.get("warc-target-uri"),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": head["warc-type"],
            "refers_to": refers and refers.strip("<>"),
            "digest_ok": None if revisit else digest_matches(digest, {n: d.digest() for n, d in digests.items()}),
        }


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the listed gzipped archives, whoever wrote them.

    A broken or cut-off archive raises an error.
    """
    types = {"payload_bytes": pa.int64(), "digest_ok": pa.bool_()}
    schema = pa.schema([(c.split()[0], types.get(c.split()[0], pa.string())) for c in RECORD.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as source:
                rows = []
                for row in records(source):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path").repartition(tasks).mapInArrow(read, RECORD)


def pages_of(records: DataFrame) -> DataFrame:
    """Records of archived pages with the pages' own ids; ``page_id`` is null for pages without one."""
    page = lambda name: F.when(F.startswith(name, F.lit(PAGE_URN)), F.substring(name, len(PAGE_URN) + 1, 20).cast("long"))
    return records.select(
        page(F.col("record_id")).alias("page_id"), "url", "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"), "digest_ok",
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, repeated payloads as revisits, and reads the archives back."""
    pages = first_of_each_payload(read_table(spark, tables_dir, "pages"))
    return pages_of(read_archives(write_archives(pages, fresh_work_path(spark, "warc"))))
