"""Web archives in ZIP packages: a writer, and a reader that fetches records by byte range.

A package stores ``archive/data.warc.gz`` uncompressed by ZIP (each record is its own gzip member) and
an index of record offsets in ``indexes/index.cdxj``. The reader parses the central directory, with its
ZIP64 parts, finds where the stored members begin, reads the index, and fetches spans of records in
parallel. Nothing is unpacked to disk, and no task holds more than one span and one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from clinicohort.config import ship_package
from clinicohort.llm.common import kept

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Spans are read back by one task each, up to this many tasks.
MAX_TASKS = 20_000
RECORD_FIELDS = (
    "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit of ``refers_to`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    clean = "".join(c for c in uri if c.isprintable()).strip()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        *([f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to else []),
        f"WARC-Target-URI: {clean}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, date: str, package_bytes: int = 256 << 20) -> DataFrame:
    """Write rows ``(record_id, uri, payload, refers_to)`` as packages under ``folder``; return their paths.

    Each task starts a new package at ``package_bytes``. Names are unique to the attempt, and only packages
    of finished tasks are returned, so a retried task leaves no doubled records.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        store, base = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        while row is not None:
            name, offset, index = f"{uuid.uuid4().hex}.wacz", 0, []
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as member:
                    while row is not None and offset < package_bytes:
                        data = gzip.compress(record(row.record_id, row.uri or "", bytes(row.payload or b""), row.refers_to, date), 3, mtime=0)
                        member.write(data)
                        index.append(json.dumps({"id": row.record_id, "offset": offset, "length": len(data)}))
                        offset += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return kept(pages.mapInPandas(write, "path string, records long"))


def directory(file) -> dict[str, tuple[int, int, int]]:
    """``name -> (data offset, stored size, method)`` of the members of an open ZIP file."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", record, 40)
    listing, at, found = file.read_at(length, start), 0, {}
    while listing[at : at + 4] == b"PK\1\2":
        method, packed, plain, name_size, extra_size, note_size = struct.unpack_from("<10xH8xIIHHH", listing, at)
        offset = struct.unpack_from("<I", listing, at + 42)[0]
        name = listing[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra, wide = listing[at + 46 + name_size : at + 46 + name_size + extra_size], b""
        while len(extra) >= 4:
            kind, room = struct.unpack_from("<HH", extra)
            wide = extra[4 : 4 + room] if kind == 1 else wide
            extra = extra[4 + room :]
        # The ZIP64 field holds, in this order, only the values that are at their 32-bit limit.
        values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
        plain, packed, offset = (next(values) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
        local = file.read_at(30, offset)
        found[name] = (offset + 30 + sum(struct.unpack_from("<HH", local, 26)), packed, method)
        at += 46 + name_size + extra_size + note_size
    return found


class Span(io.RawIOBase):
    """A byte range of an open file as a readable stream."""

    def __init__(self, file, start: int, length: int):
        self.file, self.at, self.end = file, start, start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read_at(min(len(buffer), self.end - self.at), self.at) if self.at < self.end else b""
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


def spans(file, span_bytes: int) -> Iterator[tuple[str, int, int]]:
    """``(member, start, length)`` of runs of whole records; a member without an index is one run."""
    members = directory(file)
    indexed = [n for n in members if n.startswith("indexes/") and n.endswith(".cdxj")]
    archives = [n for n in members if n.startswith("archive/") and n.endswith((".warc.gz", ".warc"))]
    for name in archives:
        start, size, method = members[name]
        if method:
            raise ValueError(f"{name} is compressed by ZIP; only stored archives can be read by range")
        offsets = []
        for index_start, index_size, index_method in (members[n] for n in indexed):
            lines = io.BufferedReader(Span(file, index_start, index_size), 1 << 16)
            if index_method:
                lines = io.BytesIO(zlib.decompress(lines.read(), -15))
            for line in lines:
                entry = json.loads(line[line.index(b"{") :])
                # Entries name their archive by file name, which may be left out if there is just one.
                if entry.get("filename", name if len(archives) == 1 else "").rpartition("/")[2] == name.rpartition("/")[2]:
                    offsets.append(int(entry["offset"]))
        cuts = [0]
        for offset in sorted(offsets):
            if offset - cuts[-1] >= span_bytes:
                cuts.append(offset)
        for a, b in zip(cuts, [*cuts[1:], size]):
            yield name, start + a, b - a


def records(stream) -> Iterator[tuple]:
    """Response and revisit records of a WARC stream, in the order of ``RECORD_FIELDS``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        kind = headers.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [v.partition(b":")[2] for v in http.split(b"\r\n") if v.lower().startswith(b"content-length:")]
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind == "response":
            found = payload_digest(payload)
            if digest and digest != found:
                raise ValueError(f"payload of {headers.get('warc-record-id')} does not match its digest")
            digest = found
        yield (
            headers.get("warc-record-id", "").strip("<>"),
            kind,
            headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            headers.get("warc-target-uri"),
            digest,
            len(payload) if kind == "response" else int(sizes[0]) if sizes else None,
            payload if kind == "response" else None,
        )


def read_packages(spark: SparkSession, paths: DataFrame, span_bytes: int = 8 << 20, with_payload: bool = True) -> DataFrame:
    """Records of the packages named in column ``path``; revisits have a null payload.

    Paths are local or of any store that Arrow opens. The index of each package is read in one task, and
    record spans of about ``span_bytes`` are then dealt out evenly. No paths give an empty table.
    """
    ship_package(spark)
    fields = RECORD_FIELDS if with_payload else RECORD_FIELDS.removesuffix(", payload binary")
    names = [f.split()[0] for f in fields.split(", ")]

    def opened(path: str):
        store, inner = arrow_fs.FileSystem.from_uri(path)
        return store.open_input_file(inner)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            with opened(path) as file:
                found = [(path, *s) for s in spans(file, span_bytes)]
            yield pd.DataFrame(found, columns=["path", "member", "start", "length"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for span in (s for batch in batches for s in batch.itertuples(index=False)):
            with opened(span.path) as file:
                stream = io.BufferedReader(Span(file, span.start, span.length), 1 << 18)
                if span.member.endswith(".gz"):
                    stream = gzip.GzipFile(fileobj=stream)
                part, size = [], 0
                for row in records(stream):
                    part.append(row[: len(names)])
                    size += len(row[-1] or b"")
                    if size > span_bytes or len(part) >= 2_000:
                        yield pd.DataFrame(part, columns=names)
                        part, size = [], 0
                yield pd.DataFrame(part, columns=names)

    located = kept(paths.select("path").mapInPandas(locate, "path string, member string, start long, length long"))
    # A stated number keeps adaptive execution from merging tasks by the small size of the span list.
    return located.repartition(min(max(located.count(), 1), MAX_TASKS)).mapInPandas(fetch, fields)
