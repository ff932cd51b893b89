"""Web archives compressed record by record with a dictionary of their own.

Each archive begins with a skippable frame that holds a Zstandard dictionary built
from the archive's first records; every record after it is a frame by itself, so
a reader can start at any record. Pages with equal content are stored once: one
record has the content, the others refer to it.

Tasks write archives of bounded size straight to shared storage under names of
their own. A job's list of archives names only those of tasks that succeeded, so a
task that runs twice leaves no second copy of a record.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.tables import stored

#: Content of fewer bytes is always stored in full.
SHARED_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_FRAME = 0x184D2A5D
#: Characters that stay as they are in an address; all others are percent-encoded.
PRINTABLE = "".join(map(chr, range(33, 127)))
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, size: int, digest: str, html: bytes | None, refers_to: int | None, date: str) -> bytes:
    revisit = html is None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode() + (html or b"")
    target = quote(url or "", safe=PRINTABLE)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {_SAME}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A trained dictionary, or None where the records are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8, level=3)
    except zstandard.ZstdError:
        return None


class _Archive:
    """One archive file in writing: the first records wait until the dictionary is built."""

    def __init__(self, folder: str):
        system, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        system.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.waiting, self.bytes, self.records, self.packer = [], 0, 0, None

    def add(self, record: bytes) -> None:
        self.bytes += len(record)
        self.records += 1
        if self.packer:
            self.out.write(self.packer.compress(record))
            return
        self.waiting.append(record)
        if self.bytes >= SAMPLE_BYTES:
            self.begin()

    def begin(self) -> None:
        dictionary = build_dictionary(self.waiting)
        if dictionary:
            data = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
            self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary) if dictionary else zstandard.ZstdCompressor(level=3)
        for record in self.waiting:
            self.out.write(self.packer.compress(record))
        self.waiting = []

    def close(self) -> tuple[str, int]:
        if not self.packer:
            self.begin()
        self.out.close()
        return self.name, self.records


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of `pages(page_id, url, html)` and list the archives: `archive, records`.

    Of pages with equal content of at least 1000 bytes the one with the largest
    `page_id` keeps it and the others refer to it. A null `html` counts as empty.
    `folder` must be reachable by all executors; `date` is the records' date.
    """
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
            .withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha1(F.encode("html", "UTF-8"))}))
    keepers = (rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
               .where("n > 1 and keeper is not null").select(F.col("digest").alias("same"), "keeper"))
    refers = F.when((F.col("size") >= SHARED_BYTES) & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "size", "digest", "html", "keeper"))):
                archive = archive or _Archive(folder)
                page_id, url, size, digest, html, keeper = (x.as_py() for x in row)
                archive.add(_record(page_id, url, size, digest, None if html is None else html.encode(), keeper, date))
                if archive.bytes >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.record_batch({"archive": [a for a, _ in done], "records": pa.array([n for _, n in done], pa.int64())})

    ready = (rows.join(keepers, F.col("digest") == F.col("same"), "left").withColumn("refers", refers)
             .select("page_id", "url", "size", "digest", F.when(F.col("refers").isNull(), F.col("html")).alias("html"), F.col("refers").alias("keeper")))
    return stored(ready.mapInArrow(write, "archive string, records long"), "archives")


def read_records(folder: str, name: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of one archive in order: record headers, HTTP headers and payload."""
    system, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    with system.open_input_file(f"{path}/{name}") as source:
        magic, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
        dictionary = None
        if magic == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(source.read(size)))
        else:
            source.seek(0)
        unpacker = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
        stream = unpacker.stream_reader(source, read_across_frames=True, read_size=1 << 20)
        buffer = b""

        def until(end: bytes) -> bytes:
            nonlocal buffer
            while (at := buffer.find(end)) < 0:
                more = stream.read(1 << 16)
                if not more:
                    return b""
                buffer += more
            head, buffer = buffer[:at], buffer[at + len(end):]
            return head

        def fields(head: bytes) -> dict[str, str]:
            return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

        while head := until(b"\r\n\r\n"):
            record = fields(head)
            parts, missing = [buffer], int(record["Content-Length"]) + 4 - len(buffer)
            while missing > 0:
                parts.append(stream.read(max(missing, 1 << 16)))
                if not parts[-1]:
                    raise EOFError(f"{name} ends inside a record")
                missing -= len(parts[-1])
            whole = b"".join(parts)
            block, buffer = whole[: int(record["Content-Length"])], whole[int(record["Content-Length"]) + 4:]
            http, _, payload = block.partition(b"\r\n\r\n")
            yield record, fields(http), payload


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back: `page_id, url, payload_bytes, payload_digest, record_type, refers_to, html`.

    Size and digest are those of the page's full content, for referring records as
    well; their `html` is null. Characters that can't stand in an address are
    percent-encoded in `url`. A record whose content doesn't match its digest is an error.
    """
    def page(urn: str | None) -> int | None:
        number = (urn or "")[len("<urn:page:"):-1]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
        pack = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, held = [], 0
                for record, http, payload in read_records(folder, name):
                    digest = b32decode(record["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    full = record["WARC-Type"] == "response"
                    if full and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: content of {record['WARC-Record-ID']} doesn't match its digest")
                    rows.append((page(record["WARC-Record-ID"]), record["WARC-Target-URI"], int(http["Content-Length"]), digest,
                                 record["WARC-Type"], page(record.get("WARC-Refers-To")), payload.decode() if full else None))
                    held += len(payload)
                    if held > 4 << 20 or len(rows) >= 5000:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    files = max(1, archives.count())
    return archives.select("archive").repartition(files).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
