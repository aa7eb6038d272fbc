"""Web pages as WARC records in seekable Zstandard archives.

An archive is a row of independent Zstandard frames, each holding whole
records, and ends with the seek table of the seekable Zstandard format.
Ordinary tools decompress it as one WARC file; this module also opens single
frames. The index table maps each page to its archive, frame and offset
within the frame. A page whose payload was archived before, by a smaller page id,
becomes a revisit record without payload that refers to the first one.

Tasks write archives under names of their own and report them in the index.
What a lost or repeated task leaves behind is not in the index and is never
read.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.sources.shared_files import open_storage, qualified

#: Payloads below this many bytes are always stored.
LEAST_REVISITED = 100
FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id bigint, archive string, frame_start bigint, frame_size bigint, offset bigint"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string, missing boolean"
)


def with_revisits(pages: DataFrame, revisits: bool = True) -> DataFrame:
    """page_id, url, payload, digest, missing and ``refers_to``: the smallest page id with the same payload, if not this one's.

    A null html is an empty payload and ``missing``. Without ``revisits`` no page refers to another. Rows that repeat a page id with the same
    html are all stored, and so are pages without an id.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", body.alias("payload"), F.sha2(body, 256).alias("digest"), F.col("html").isNull().alias("missing"))
    if not revisits:
        return keyed.withColumn("refers_to", F.lit(None).cast("long"))
    long = keyed.where(F.octet_length("payload") >= LEAST_REVISITED)
    repeated = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    return keyed.join(repeated, "digest", "left").withColumn("refers_to", later).drop("first")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, missing: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    fields = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if target != url:  # the exact url, as a target can't hold white space
        fields.append(f"X-Source-URL: {json.dumps(url)}")
    if missing:
        fields.append("X-Source-Body: missing")
    if refers_to is not None:
        fields[4:4] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return b"\r\n".join([b"WARC/1.1", *(f.encode("utf-8", "replace") for f in fields), b"", block, b"", b""])


class _Archive:
    """One archive being written: frames of whole records, closed with a seek table."""

    def __init__(self, folder: str, frame_bytes: int):
        self.frame_bytes = frame_bytes
        self.storage, root = open_storage(folder)
        self.storage.create_dir(root, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.path = f"{root}/{self.name}"
        self.stream = self.storage.open_output_stream(self.path, compression=None)
        self.written, self.frames, self.index = 0, [], []
        self.records, self.filled, self.waiting = [], 0, []

    def add(self, page_id: int, record: bytes) -> None:
        self.waiting.append((page_id, self.filled))
        self.records.append(record)
        self.filled += len(record)
        if self.filled >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        if self.records:
            frame = zstandard.ZstdCompressor(level=3, write_content_size=True).compress(b"".join(self.records))
            self.stream.write(frame)
            self.index += [(page, self.name, self.written, len(frame), at) for page, at in self.waiting]
            self.frames.append(struct.pack("<II", len(frame), self.filled))
            self.written += len(frame)
            self.records, self.filled, self.waiting = [], 0, []

    def close(self) -> pa.RecordBatch:
        self.end_frame()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*self.index), types)]
        return pa.RecordBatch.from_arrays(columns, ["page_id", "archive", "frame_start", "frame_size", "offset"])


def write_archives(
    pages: DataFrame, folder: str, date: datetime | None = None, frame_bytes: int = FRAME_BYTES, revisits: bool = True
) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) in ``folder``; return the stored index table.

    With ``frame_bytes=1`` each page has a frame of its own, so that it can be
    read without decompressing any other. Without ``revisits`` every record holds its payload.
    """
    spark = pages.sparkSession
    target = qualified(spark, folder)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to", "missing"))):
                values = [v.as_py() for v in row]
                archive = archive or _Archive(target, frame_bytes)
                archive.add(values[0], _record(*values, stamp))
                if archive.written >= ARCHIVE_BYTES:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    with_revisits(pages, revisits).mapInArrow(run, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def frames(stream, size: int) -> list[tuple[int, int]]:
    """(start, size) of each frame of an open archive, from its seek table."""
    stream.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE or flags:
        raise ValueError("no seek table at the end of the archive")
    stream.seek(size - 9 - 8 * count)
    sizes = struct.unpack(f"<{2 * count}I", stream.read(8 * count))[::2]
    starts = [0]
    for length in sizes:
        starts.append(starts[-1] + length)
    return list(zip(starts, sizes))


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def _page(reference: str) -> int | None:
    page = reference.removeprefix("<urn:page:").removesuffix(">")
    return None if page == "None" else int(page)


def parse_record(data: bytes, at: int) -> tuple[tuple, int]:
    """The record at ``at`` as a row of RECORDS, and the place of the next one."""
    split = data.index(b"\r\n\r\n", at)
    warc = _fields(data[at:split])
    block = data[split + 4 : split + 4 + int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
    first = None
    if warc["WARC-Type"] == "revisit":
        first, payload = _page(warc["WARC-Refers-To"]), None
    elif len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {warc['WARC-Record-ID']}")
    url = json.loads(warc["X-Source-URL"]) if "X-Source-URL" in warc else warc["WARC-Target-URI"]
    row = (_page(warc["WARC-Record-ID"]), url, warc["WARC-Type"], first, payload, size, digest, "X-Source-Body" in warc)
    return row, split + 4 + len(block) + 4


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [column.split()[0] for column in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives that ``index`` names, each archive read frame by frame."""
    source = qualified(index.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(source)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with storage.open_input_file(f"{root}/{name}") as stream:
                for start, size in frames(stream, stream.size()):
                    stream.seek(start)
                    data, at, rows = zstandard.decompress(stream.read(size)), 0, []
                    while at < len(data):
                        row, at = parse_record(data, at)
                        rows.append(row)
                    yield _rows(rows)

    names = index.select("archive").distinct()
    # A list of names is small, but each stands for a large archive: one task for each, up to a limit.
    return names.repartition(max(1, min(names.count(), 10_000))).mapInArrow(run, RECORDS)


def read_pages(wanted: DataFrame, folder: str) -> DataFrame:
    """The records of the index rows ``wanted``, opening only the frames that hold them."""
    source = qualified(wanted.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(source)
        archive, stream, frame, data = None, None, None, b""
        for batch in batches:
            for name, start, size, at in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    if stream:
                        stream.close()
                    archive, stream, frame = name, storage.open_input_file(f"{root}/{name}"), None
                if frame != start:
                    stream.seek(start)
                    frame, data = start, zstandard.decompress(stream.read(size))
                yield _rows([parse_record(data, at)[0]])
        if stream:
            stream.close()

    places = wanted.select("archive", "frame_start", "frame_size", "offset")
    return places.repartition("archive", "frame_start").sortWithinPartitions("archive", "frame_start").mapInArrow(run, RECORDS)


def look_up(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """One row for each distinct page_id of ``wanted``: whether the archives hold it, and its url and html as delivered.

    The archives must be written without revisits. A page id that was archived several times
    gives a row for each; a null page id is never found.
    """
    ids = wanted.select("page_id").distinct()
    records = read_pages(index.join(ids, "page_id", "left_semi"), folder)
    html = F.when(~F.col("missing"), F.col("payload").cast("string")).alias("html")
    pages = records.select("page_id", F.lit(True).alias("found"), "url", html)
    return ids.join(pages, "page_id", "left").select("page_id", F.coalesce("found", F.lit(False)).alias("found"), "url", "html")
