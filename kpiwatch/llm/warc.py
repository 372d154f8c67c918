"""Web archives: write pages as WARC files and read them back record by record.

Every record is a gzip member of its own. Tasks write the files and list them in a
manifest, which Spark commits, so files of failed or repeated attempts are never
read. The reader goes through a file once from front to back, inflates it in small
steps, cuts records by their stated length and verifies their digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.session import cut_lineage

ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 16
BATCH_BYTES = 1 << 24
BATCH_ROWS = 4_096
ID_PREFIX = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, bytes long"
RECORDS = {"record_id": pa.string(), "record_type": pa.string(), "uri": pa.string(),
           "refers_to": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
           "intact": pa.bool_(), "payload": pa.binary()}


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None,
           captured: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names one."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{ID_PREFIX}{quote(record_id)}>", "WARC-Date": captured}
    if uri is not None:
        # Line breaks and other control characters would end the header field.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda m: quote(m[0]), uri)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID_PREFIX}{quote(refers_to)}>", "WARC-Profile": REVISIT}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}",
               "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    member = zlib.compressobj(wbits=31)
    return (member.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")
            + member.flush())


def _writer(folder: str, captured: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, records, size = None, "", 0, 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records,
                                                "bytes": size}])

        for batch in batches:
            for row in zip(*batch.columns):
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                member = record(record_id or "", uri, payload, refers_to, captured)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size > ARCHIVE_BYTES:
                    yield listed()
                    out = None
        if out:
            yield listed()

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", least: int = 0,
                   captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row into WARC files under ``folder``; returns the list of files.

    Of rows with equal payloads of at least ``least`` bytes, that with the largest id
    is stored in full and the others as revisits of it. Shorter payloads are always
    stored in full. Text is stored as UTF-8 and a null payload as an empty one. Rows
    that repeat the largest id are stored in full too; a null id is stored as an empty
    one. An empty table writes no file. Other columns are not stored. ``folder`` is a
    path or URI that all executors reach.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    # Only the content's hash is shuffled. Few copies are then sent to every task, and many joined.
    content = F.when(F.octet_length(payload) >= least, F.sha2(payload, 256))
    copied = cut_lineage(
        pages.select(content.alias("content"), F.col(id_col).alias("owner")).where("content IS NOT NULL")
        .groupBy("content").agg(F.max("owner").alias("owner"), F.count("*").alias("rows"))
        .where("rows > 1").drop("rows"), "warc-copies")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                        payload.alias("payload"), content.alias("content"))
    refers_to = F.when(~F.col("owner").eqNullSafe(F.col("id")), F.col("owner").cast("string"))
    return cut_lineage(
        rows.join(copied, "content", "left")
        .select(F.col("id").cast("string"), F.col("uri").cast("string"), "payload",
                refers_to.alias("refers_to"))
        .mapInArrow(_writer(folder, captured), MANIFEST), "warc-manifest")


class ArchiveReader:
    """Reads a WARC file from front to back, holding one record at a time."""

    def __init__(self, stream):
        self.stream = stream
        self.inflate = zlib.decompressobj(31)
        self.between_members = True
        self.packed = b""
        self.plain = bytearray()

    def _more(self) -> bool:
        """Inflate the next bytes, going on to the next gzip member; false at the end of the file."""
        if self.inflate.eof:
            self.packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            self.between_members = True
        self.packed = self.packed or self.stream.read(READ_BYTES)
        if not self.packed:
            if self.between_members:
                return False
            raise ValueError("the archive ends inside a record")
        self.between_members = False
        self.plain += self.inflate.decompress(self.packed, READ_BYTES)
        self.packed = self.inflate.unconsumed_tail
        return True

    def _until(self, mark: bytes) -> bytes | None:
        """The bytes up to ``mark``, which is skipped; null at the end of the file."""
        start = 0
        while (end := self.plain.find(mark, start)) < 0:
            start = max(0, len(self.plain) - len(mark))
            if not self._more():
                if self.plain.strip():
                    raise ValueError("the archive ends inside a record")
                return None
        found = bytes(self.plain[:end])
        del self.plain[:end + len(mark)]
        return found

    def _exactly(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self._more():
                raise ValueError("the archive ends inside a record")
        found = bytes(self.plain[:size])
        del self.plain[:size]
        return found

    def __iter__(self) -> Iterator[dict]:
        while (head := self._until(b"\r\n\r\n")) is not None:
            version, *lines = head.decode("utf-8", "replace").lstrip().split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"not an archive record: {version[:40]!r}")
            fields = {name.strip().lower(): value.strip()
                      for name, _, value in (line.partition(":") for line in lines)}
            block = self._exactly(int(fields["content-length"]))
            if self._exactly(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than it states")
            yield _row(fields, block)


def _row(fields: dict[str, str], block: bytes) -> dict:
    """A record's columns; a revisit states the size and digest of the payload that it repeats."""
    kind, payload, size = fields.get("warc-type"), block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    intact = fields.get("warc-block-digest", "") in ("", f"sha1:{digest(block)}")
    if kind == "revisit":
        length, payload = int(size[1]) if size else None, None
    else:
        length, found = len(payload), digest(payload)
        intact, stated = intact and stated in ("", found), found

    def name(field: str) -> str | None:
        return unquote(fields.get(field, "").strip("<>").removeprefix(ID_PREFIX)) or None

    return {"record_id": name("warc-record-id"), "record_type": kind,
            "uri": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to"),
            "payload_digest": stated or None, "payload_bytes": length, "intact": intact, "payload": payload}


def _reader(columns: list[str]):
    schema = pa.schema([(name, RECORDS[name]) for name in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _file_system(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for row in ArchiveReader(stream):
                        rows.append(row)
                        size += len(row["payload"] or b"") if "payload" in columns else 0
                        if len(rows) == BATCH_ROWS or size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(files: DataFrame, payload: bool = True) -> DataFrame:
    """A row per record of the WARC files whose ``path`` is listed in ``files``, a task per file.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, also for
    revisits, whose own ``payload`` is null. ``intact`` is false where a stated digest
    differs from the content. A file that is cut off or no archive raises an
    error. Without ``payload`` that column is left out.
    """
    columns = [c for c in RECORDS if payload or c != "payload"]
    kinds = {pa.string(): "string", pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}
    return (files.select("path").repartition(max(1, files.count()))
            .mapInArrow(_reader(columns), ", ".join(f"{c} {kinds[RECORDS[c]]}" for c in columns)))
