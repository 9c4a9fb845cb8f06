"""Web pages kept in WARC archives, and archives read back record by record.

An archive is a run of gzip members, one for each record, so a reader can start at
any of them. The reader takes an archive in small pieces: each member is
decompressed as far as needed, the record's header tells how many bytes its block
has, and the digests are computed while the block passes by. However long an
archive is, no more than one payload is in memory.

A page whose payload another page has too is stored as a revisit: a record without
payload that names the page holding it.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.groups import join_groups
from tablewright.session import materialize, work_dir

#: Compressed size at which a writer starts the next archive.
ARCHIVE_BYTES = 256 << 20
PIECE = 1 << 20
_END = b"\r\n\r\n"
_PAGE = "urn:page:"


class Record(NamedTuple):
    """One record; ``intact`` tells whether its digests match, null if it has none."""

    record_id: str | None
    record_type: str | None
    target_uri: str | None
    captured: str | None
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int | None
    intact: bool | None
    payload: bytes | None


RECORD = "record_id string, record_type string, target_uri string, captured string, refers_to string, payload_digest string, payload_bytes long, intact boolean, payload binary"
_RECORD_TYPES = pa.schema([(n, pa.string()) for n in Record._fields[:6]] + [("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def encode_record(page: dict, captured: str) -> bytes:
    """The gzip member of one page: a response, or a revisit if ``refers_to`` is set."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    head = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = b"" if revisit else payload
    uri = lambda url: None if url is None else quote(url, safe=string.punctuation)
    block = hashlib.sha1(head)
    block.update(body)
    header = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PAGE}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": captured,
        "WARC-Target-URI": uri(page["url"]),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<{_PAGE}{page['refers_to']}>" if revisit else None,
        "WARC-Refers-To-Target-URI": uri(page["refers_to_url"]),
        "WARC-Payload-Digest": "sha1:" + _digest(hashlib.sha1(payload)),
        "WARC-Block-Digest": "sha1:" + _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(head) + len(body),
    })
    packer = zlib.compressobj(wbits=31)
    return b"".join([packer.compress(header), packer.compress(head), packer.compress(body), packer.compress(_END), packer.flush()])


class _Member:
    """The decompressed bytes of one gzip member, taken from ``stream`` as they are needed."""

    def __init__(self, stream: BinaryIO, rest: bytes):
        self.stream, self.rest, self.ready = stream, rest, b""
        self.unpacker = zlib.decompressobj(wbits=31)

    def _more(self) -> bytes:
        """The next decompressed bytes; none at the end of the member."""
        while not self.unpacker.eof:
            packed = self.rest or self.stream.read(PIECE)
            if not packed:
                raise ValueError("the archive ends within a record")
            data = self.unpacker.decompress(packed, PIECE)
            self.rest = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            if data:
                return data
        return b""

    def header(self) -> bytes:
        """The bytes up to the next blank line."""
        data, start = self.ready, 0
        while (end := data.find(_END, start)) < 0:
            start = max(0, len(data) - 3)
            more = self._more()
            if not more:
                raise ValueError("a record without a whole header")
            data += more
        self.ready = data[end + 4 :]
        return data[:end]

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            data = self.ready or self._more()
            if not data:
                raise ValueError("a record shorter than its header tells")
            self.ready = data[size:]
            data = data[:size]
            size -= len(data)
            yield data

    def close(self) -> bytes:
        """Check that the record ends here; returns the compressed bytes read beyond it."""
        tail = self.ready
        while more := self._more():
            tail += more
            if len(tail) > 4:
                break
        if tail != _END:
            raise ValueError("a record longer than its header tells")
        return self.rest


def read_records(stream: BinaryIO, payloads: bool = True) -> Iterator[Record]:
    """The records of one archive in their order; ``ValueError`` where one is broken off or misframed."""
    rest = b""
    while rest := rest or stream.read(PIECE):
        member = _Member(stream, rest)
        fields = _fields(member.header())
        size, kind = int(fields["content-length"]), fields.get("warc-type")
        block, payload, kept, length = hashlib.sha1(), hashlib.sha1(), [], None
        if fields.get("content-type", "").startswith("application/http") and size:
            head = member.header()
            block.update(head + _END)
            size -= len(head) + 4
            length = _fields(head).get("content-length")
        for piece in member.take(size):
            block.update(piece)
            payload.update(piece)
            if payloads:
                kept.append(piece)
        rest = member.close()
        told = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        whole = kind != "revisit"
        checks = [(fields.get("warc-block-digest"), block)] + [(told, payload)] * whole
        right = [want.rpartition(":")[2] == _digest(have) for want, have in checks if want]
        yield Record(
            fields.get("warc-record-id", "").strip("<>") or None, kind, fields.get("warc-target-uri"), fields.get("warc-date"),
            fields.get("warc-refers-to", "").strip("<>") or None, _digest(payload) if whole else told,
            size if whole else int(length) if length else None, all(right) if right else None, b"".join(kept) if payloads and whole else None)


def write_archives(pages: DataFrame, folder: str, captured: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` to archives in ``folder``; returns ``archive`` and ``records`` of each.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload.
    Of pages with equal payloads the one with the largest id holds it; rows that
    repeat that id hold it too, and an absent id is smaller than any other.
    ``folder`` must be new and shared by all executors; ``captured`` is the time in
    the records, by default now. Only archives that are returned count: a task that
    was lost may leave others behind.
    """
    captured = captured or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("key"))
    last = F.max(F.struct("page_id", "url")).alias("last")
    groups = materialize(rows.groupBy("key").agg(last, F.count("*").alias("copies")).where("copies > 1"))
    other = ~F.col("page_id").eqNullSafe(F.col("group.last.page_id")) & F.col("group").isNotNull()
    records = join_groups(rows, groups, "key", F.col("page_id")).select(
        "page_id", "url", F.col("payload").cast("binary").alias("payload"),
        F.when(other, F.col("group.last.page_id")).alias("refers_to"), F.when(other, F.col("group.last.url")).alias("refers_to_url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        encoded = (encode_record(page, captured) for batch in batches for start in range(0, len(batch), 64) for page in batch.slice(start, 64).to_pylist())
        first = next(encoded, None)
        while first is not None:
            name, count = f"{uuid.uuid4().hex}.warc.gz", 0
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                while first is not None and out.tell() < archive_bytes:
                    out.write(first)
                    count += 1
                    first = next(encoded, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    records.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in the column ``archive``, with that name and the fields of :class:`Record`.

    Each archive is read by one task. A record whose digests don't match is returned
    with ``intact`` false; an archive that breaks off within a record raises an
    error. Without ``payloads`` they are checked, but not returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
            files, path = fs.FileSystem.from_uri(archive)
            with files.open_input_stream(path, compression=None) as stream:
                rows, held = [], 0
                for record in read_records(stream, payloads):
                    rows.append({"archive": archive, **record._asdict()})
                    held += 512 + len(record.payload or b"")
                    if held > 4 * PIECE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("archive", pa.string()), *_RECORD_TYPES])
    return archives.select("archive").repartition(max(archives.count(), 1)).mapInArrow(read, f"archive string, {RECORD}")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and kind of each page's record."""
    archives = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), work_dir(spark, "archives"))
    page = lambda c: F.expr(f"try_cast(substr({c}, {len(_PAGE) + 1}) as long)")
    return read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
