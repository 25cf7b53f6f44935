"""Web archives (WARC) compressed with Zstandard: written, and read back with checks.

An archive starts with a skippable frame that holds the dictionary; after it,
every record is a frame of its own, so a reader needs one record in memory at a
time.  Spark's text writer puts the frames into files of any store it knows.
It ends each line with a separator, for which an empty skippable frame serves:
eight bytes that every Zstandard reader passes over.  An archive ends after a
fixed number of lines, which hold enough records each to fill it; a task with
more to write goes on in another archive with a dictionary of its own.

A page whose payload equals that of another is written as a revisit record
that refers to the page with the smallest id.

Defined cases: a null payload is empty; a null URL leaves the record without a
target; a page with a null id refers to others but is never referred to, unless
all pages with its payload lack an id; rows that repeat both id and payload of
the page that others refer to are responses each, since a revisit cannot refer to
its own id; a record larger than an archive has one to itself; an empty table
gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.tables import saved
from aisle.session import new_output_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC[0], 0).decode("latin-1")

DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 64 << 20
ARCHIVE_LINES = 1 << 10
LEVEL = 3

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's length and digest, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        headers.append(("WARC-Refers-To", _record_id(refers_to)))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    """Headers by lower-case name, and what follows them."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith(first):
        raise ValueError(f"not a {first} header")
    pairs = [line.partition(":") for line in lines[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` of one record; its lengths and digest must be right."""
    headers, rest = _headers(data, "WARC/")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} does not have the length it states")
    http, payload = _headers(rest[:length], "HTTP/")
    size, stated = int(http["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
    kind = headers["warc-type"]
    if kind == "response" and (len(payload) != size or digest(payload) != stated):
        raise ValueError(f"record {headers.get('warc-record-id')} does not hold the payload it states")
    return (
        _page_id(headers["warc-record-id"]),
        headers.get("warc-target-uri"),
        kind,
        _page_id(headers.get("warc-refers-to")),
        size,
        stated,
        payload if kind == "response" else None,
    )


def records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, one frame at a time."""
    view = memoryview(archive)
    at = 0
    dictionary = None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", view, 4)[0]
        content = bytes(view[8 : 8 + size])
        if content[:4] == struct.pack("<I", FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content) if content else None
        at = 8 + size
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while at < len(view):
        magic = struct.unpack_from("<I", view, at)[0]
        if magic in SKIPPABLE_MAGIC:
            at += 8 + struct.unpack_from("<I", view, at + 4)[0]
            continue
        frame = decompressor.decompressobj()
        parts, start = [], at
        while not frame.eof:
            piece = view[at : at + (1 << 16)]
            if not len(piece):
                raise ValueError(f"the frame at byte {start} is cut short")
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield parse(b"".join(parts))


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on a task's first records, or none if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def archive_lines(items: Iterable[bytes], archive_bytes: int = ARCHIVE_BYTES, lines: int = ARCHIVE_LINES) -> Iterator[bytes]:
    """Archives of the records in ``items``, as ``lines`` lines each; the last may have fewer.

    A line holds one or more whole frames.  An archive that is full before its
    last line ends with empty ones.
    """
    waiting = iter(items)
    item = next(waiting, None)
    while True:
        # The first records wait until there are enough to train on.
        first: list[bytes] = []
        size = 0
        while item is not None and size < min(SAMPLE_BYTES, archive_bytes):
            first.append(item)
            size += len(item)
            item = next(waiting, None)
        content = _dictionary(first)
        compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content) if content else None
        )
        line = [struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content]
        written, held, total = 0, len(line[0]), len(line[0])
        first.reverse()
        while first or item is not None:
            if first:
                frame = compressor.compress(first.pop())
            elif total >= archive_bytes or written == lines - 1 and held >= archive_bytes // lines:
                break
            else:
                frame = compressor.compress(item)
                item = next(waiting, None)
            if held >= archive_bytes // lines and written < lines - 1:
                yield b"".join(line)
                written, line, held = written + 1, [], 0
            line.append(frame)
            held += len(frame)
            total += len(frame)
        yield b"".join(line)
        if item is None:
            return
        for _ in range(lines - written - 1):
            yield b""


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Writes ``pages(page_id, url, payload)`` as archives in a new folder.

    An archive has ``archive_bytes`` at most, but for its last records.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("payload", F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha256"))
    shared = saved(
        hashed.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n"),
        "warc-shared-payloads",
    )

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page_id, url, body, original in zip(*batch.columns):
                page, source = page_id.as_py(), original.as_py()
                yield record(page, url.as_py(), body.as_py(), source, source is not None and source != page, date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line in archive_lines(items(batches), archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], ["frame"])

    lines = hashed.join(shared, "sha256", "left").select("page_id", "url", "payload", "original").mapInArrow(frames, "frame binary")
    writer = lines.select(F.col("frame").cast("string").alias("value")).write
    # The writer starts a new file where archive_lines starts a new archive.
    writer.option("lineSep", SEPARATOR).option("maxRecordsPerFile", ARCHIVE_LINES).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, as ``RECORD_SCHEMA``."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                held: list[tuple] = []
                size = 0
                for row in records(archive.as_py()):
                    held.append(row)
                    size += row[4] + 200
                    if size >= SAMPLE_BYTES:
                        yield _rows(held, names, types)
                        held, size = [], 0
                if held:
                    yield _rows(held, names, types)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(decoded, RECORD_SCHEMA)


def _rows(held: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*held), types)], names=names)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of ``pages`` written to archives and read back from them."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    path = new_output_dir(spark, "warc-archives")
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
