"""Landing raw files into Bronze byte for byte, auditing sizes, and listing what Bronze holds.

A landing request is a manifest row: request_id, source_uri, file_name,
expected_bytes, requested_at, http_status, declared_bytes and the fetched
body. A request succeeds when http_status is 200 and the body is not null
(an empty body succeeds). For each file name the last successful request,
by (requested_at, request_id), decides what Bronze holds.

Landing is distributed: the winner per name is chosen with a grouped
``max_by`` (partial aggregation, so a name requested many times costs one
row per task), then executors write the winners. Each write goes to a hidden
per-attempt file that is renamed over the final name only when complete, so
a failed or retried task never leaves a partial file and a rerun replaces
earlier files of the same name. Failed requests write nothing.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Container, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.numbers import whole_mib
from taxilake.sources.shared_files import open_storage, qualified

#: Names under which files are written before they are whole.
_TEMPORARY = re.compile(r"\.[0-9a-f]{32}\.landing")
COPIED_SCHEMA = "request_id bigint, written_bytes bigint, content_sha256 string"
RECEIPT_SCHEMA = "file_name string, request_id bigint, source_uri string, stored_bytes bigint, content_sha256 string"


def succeeded() -> Column:
    return (F.col("http_status") == 200) & F.col("body").isNotNull()


def size_audit(manifest: DataFrame) -> DataFrame:
    """One receipt per request: expected and written bytes, whole MiB and a status.

    status is 'failed' when the request did not succeed, else 'unknown' when
    no usable expected length exists (null or 0), else 'ok' or 'mismatch'.
    A mismatch still lands the file.
    """
    ok = F.coalesce(succeeded(), F.lit(False))
    expected = F.coalesce(F.col("expected_bytes"), F.col("declared_bytes"))
    written = F.when(ok, F.octet_length("body").cast("long"))
    status = (
        F.when(~F.col("_ok"), F.lit("failed"))
        .when(F.col("expected").isNull() | (F.col("expected") == 0), F.lit("unknown"))
        .when(F.col("expected") == F.col("written_bytes"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return (
        manifest.select(
            "request_id", "file_name", expected.alias("expected"), written.alias("written_bytes"), ok.alias("_ok")
        )
        .withColumn("size_mib", whole_mib("written_bytes"))
        .withColumn("status", status)
        .drop("_ok")
    )


def winning_requests(manifest: DataFrame) -> DataFrame:
    """The last successful request per file name: file_name, request_id, source_uri, body."""
    good = manifest.where(F.coalesce(succeeded() & storable(), F.lit(False)))
    # Chosen without the bodies, which then move once, and only those that win.
    latest = good.groupBy("file_name").agg(F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    return good.join(latest.select("request_id"), "request_id").select("file_name", "request_id", "source_uri", "body")


def storable() -> Column:
    """Whether the file name can name a single file in a folder."""
    name = F.col("file_name")
    return ~(name.isin("", ".", "..") | name.contains("/"))


def _writer(bronze_uri: str):
    """The writer that executors run over their share of the files."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_storage(bronze_uri)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                name = row.file_name
                body = bytes(row.body)
                final = f"{root}/{name}"
                temp = f"{root}/.{uuid.uuid4().hex}.landing"
                with filesystem.open_output_stream(temp, compression=None) as stream:
                    stream.write(body)
                filesystem.move(temp, final)
                digest = hashlib.sha256()
                size = 0
                with filesystem.open_input_stream(final, compression=None) as stream:
                    while chunk := stream.read(1 << 20):
                        digest.update(chunk)
                        size += len(chunk)
                out.append((name, row.request_id, row.source_uri, size, digest.hexdigest()))
            yield pd.DataFrame(out, columns=["file_name", "request_id", "source_uri", "stored_bytes", "content_sha256"])

    return write


def land(spark: SparkSession, manifest: DataFrame, bronze_uri: str, receipts_uri: str) -> DataFrame:
    """Land every winning body under its file name in ``bronze_uri``; return what Bronze holds.

    The write runs once, when the receipts are saved to ``receipts_uri``
    (a Parquet table); the returned DataFrame reads them back, so the side
    effect is never repeated by later actions. ``receipts_uri/requests``
    gets one receipt for every request, failed and superseded ones included; a
    name that no file can have counts as failed. All locations must be on
    storage every executor can reach.
    """
    winners = winning_requests(manifest)
    stored = winners.repartition("file_name").mapInPandas(_writer(qualified(spark, bronze_uri)), RECEIPT_SCHEMA)
    stored.write.mode("overwrite").parquet(f"{receipts_uri}/files")
    failed = F.when(storable(), F.col("status")).otherwise(F.lit("failed"))
    size_audit(manifest).withColumn("status", failed).write.mode("overwrite").parquet(f"{receipts_uri}/requests")
    return spark.read.schema(RECEIPT_SCHEMA).parquet(f"{receipts_uri}/files")


#: Rows or bytes that a task holds at once while it lists or copies files.
LISTED_ROWS, COPIED_BYTES = 10_000, 8 << 20


def list_files(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    """Files stored under ``folder`` as (path, length), path being ``layer/<relative path>``.

    Executors list each subfolder in a task of its own, and rows stay there. Left out are only
    files that landing and storage keep for themselves: landings under way,
    success markers and the checksums of other files.
    """
    source = qualified(spark, folder)

    def folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSelector, FileType

        for _ in batches:
            storage, root = open_storage(source)
            found = storage.get_file_info(FileSelector(root, allow_not_found=True))
            yield pd.DataFrame({"folder": ["", *(f.base_name for f in found if f.type == FileType.Directory)]})

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSelector, FileType

        storage, root = open_storage(source)
        for folder in (name for batch in batches for name in batch["folder"]):
            # The empty name stands for the files directly under the root.
            place = FileSelector(f"{root}/{folder}" if folder else root, allow_not_found=True, recursive=bool(folder))
            found = {f.path[len(root.rstrip("/")) + 1 :]: f.size for f in storage.get_file_info(place) if f.type == FileType.File}
            rows = [(f"{layer}/{path}", size) for path, size in found.items() if not _kept_for_itself(path, found)]
            for start in range(0, len(rows), LISTED_ROWS):
                yield pd.DataFrame(rows[start : start + LISTED_ROWS], columns=["path", "length"])

    top = spark.range(1).repartition(1).mapInPandas(folders, "folder string")
    return top.repartition("folder").mapInPandas(files, "path string, length bigint")


def _kept_for_itself(path: str, stored: Container[str]) -> bool:
    """Whether a file is a landing under way, a success marker or the checksum of another stored file."""
    folder, _, name = path.rpartition("/")
    checked = f"{folder}/{name[1:-4]}" if folder else name[1:-4]
    return bool(_TEMPORARY.fullmatch(name)) or name == "_SUCCESS" or (name.startswith(".") and name.endswith(".crc") and checked in stored)


def _copy(source_uri: str, storage, final: str) -> tuple[int, str] | None:
    """Copy one file in pieces and put it in place when it is whole; None, and no trace, if it can't be read to its end."""
    temporary = f"{final.rpartition('/')[0]}/.{uuid.uuid4().hex}.landing"
    digest, size = hashlib.sha256(), 0
    try:
        origin, path = open_storage(source_uri)
        stream = origin.open_input_stream(path, compression=None)
    except (OSError, ValueError):
        return None
    with stream, storage.open_output_stream(temporary, compression=None) as target:
        while True:
            try:
                piece = stream.read(COPIED_BYTES)
            except OSError:
                size = None
                break
            if not piece:
                break
            target.write(piece)
            digest.update(piece)
            size += len(piece)
    if size is None:
        storage.delete_file(temporary)
        return None
    if storage.get_file_info(temporary).size != size:
        raise OSError(f"{final}: fewer bytes stored than copied")
    storage.move(temporary, final)
    return size, digest.hexdigest()


def copy_files(requests: DataFrame, bronze_uri: str, receipts_uri: str) -> DataFrame:
    """Copy files of any size into Bronze unchanged and return a receipt for every request.

    ``requests`` holds request_id, source_uri, file_name and expected_bytes. Executors copy in pieces of a few megabytes and
    hash them on the way. A file appears under its name when it is whole and replaces an earlier one; of requests for
    one name, the largest request_id copies last. A source that is missing or can't be read, or a name that no file can have, counts as
    failed and stops no other copy.

    Receipts hold request_id, expected, written_bytes, content_sha256 and status ('failed', 'unknown' without
    an expected length, 'ok' or 'mismatch'; a mismatch still lands). They are saved to ``receipts_uri``, and the result reads
    them back, so later actions copy nothing again.
    """
    spark = requests.sparkSession
    bronze = qualified(spark, bronze_uri)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = open_storage(bronze)
        storage.create_dir(root, recursive=True)
        for batch in batches:
            for row in batch.itertuples(index=False):
                done = _copy(row.source_uri, storage, f"{root}/{row.file_name}") if row.possible else None
                size, digest = done or (None, None)
                yield pd.DataFrame({"request_id": [row.request_id], "written_bytes": pd.array([size], "Int64"), "content_sha256": [digest]})

    possible = F.coalesce(storable() & F.col("source_uri").isNotNull(), F.lit(False))
    listed = requests.select("request_id", "source_uri", "file_name", possible.alias("possible"))
    tasks = max(1, min(requests.count(), 10_000))  # a short list, but each row may stand for a very large file
    dealt = listed.repartition(tasks, "file_name").sortWithinPartitions("file_name", "request_id")
    dealt.mapInPandas(run, COPIED_SCHEMA).write.mode("errorifexists").parquet(receipts_uri)
    copied = spark.read.schema(COPIED_SCHEMA).parquet(receipts_uri)
    expected, written = F.col("expected"), F.col("written_bytes")
    status = (
        F.when(written.isNull(), "failed").when(expected.isNull() | (expected == 0), "unknown").when(expected == written, "ok").otherwise("mismatch")
    )
    asked = requests.select("request_id", F.col("expected_bytes").cast("long").alias("expected"))
    return asked.join(copied, "request_id").select("request_id", "expected", "written_bytes", "content_sha256", status.alias("status"))


# Reference SQL (DuckDB, over a view named landing_manifest).
LANDING_SIZE_AUDIT_SQL = (
    "SELECT request_id, file_name, coalesce(expected_bytes, declared_bytes) AS expected, "
    "CASE WHEN http_status = 200 AND body IS NOT NULL THEN CAST(octet_length(body) AS BIGINT) END AS written_bytes, "
    "written_bytes // 1048576 AS size_mib, "
    "CASE WHEN NOT coalesce(http_status = 200 AND body IS NOT NULL, false) THEN 'failed' "
    "WHEN expected IS NULL OR expected = 0 THEN 'unknown' WHEN expected = written_bytes THEN 'ok' "
    "ELSE 'mismatch' END AS status FROM landing_manifest"
)

BRONZE_LANDING_SQL = (
    "SELECT file_name, arg_max(request_id, (requested_at, request_id)) AS request_id, "
    "arg_max(source_uri, (requested_at, request_id)) AS source_uri, "
    "CAST(octet_length(arg_max(body, (requested_at, request_id))) AS BIGINT) AS stored_bytes, "
    "sha256(arg_max(body, (requested_at, request_id))) AS content_sha256 "
    "FROM landing_manifest WHERE http_status = 200 AND body IS NOT NULL GROUP BY file_name"
)

LAYER_INVENTORY_SQL = (
    "SELECT 'bronze/' || file_name AS path, CAST(octet_length(arg_max(body, (requested_at, request_id))) AS BIGINT) "
    "AS length FROM landing_manifest WHERE http_status = 200 AND body IS NOT NULL GROUP BY file_name"
)
