"""Read and write web pages as Zstandard-compressed WARC archives."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, sha2, struct, unhex, when

from coldaisle.llm import warc_format
from coldaisle.llm.frames import materialize, utf8_bytes
from coldaisle.operators.frames import join_skewed
from coldaisle.session import run_concurrently, register_pickle_by_value
from coldaisle.sources import files

ARCHIVE_SUFFIX = ".warc.zst"
BATCH_BYTES = 8 << 20
# The standard WARC-Profile URI for a revisit record with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_head binary,"
    " payload binary, payload_digest string, error string"
)
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_loaded_bytes: int = 256 << 20,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the folder's ``*.warc.zst`` files into one row per record, validating headers, lengths
    and digests.

    The columns are ``archive``, the frame's ``offset``, ``headers`` keyed by lowercase name,
    ``http_head``, ``payload``, its ``payload_bytes`` and base32 SHA-1 ``payload_digest``,
    ``error``, and the header fields ``record_type``, ``record_id``, ``page_id`` and ``url``.
    Revisit records have no payload; see ``resolve_revisits``. With no files, the result is empty.

    In ``strict`` mode, a corrupt record or one larger than ``max_record_bytes`` fails the job.
    Otherwise it is returned as a row with ``error`` set.

    Each archive is read by a single task. Spark loads archives up to ``max_loaded_bytes`` from any
    filesystem. Larger ones are streamed in constant memory and need a filesystem pyarrow supports.
    """
    archive_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    is_small = col("length") <= max_loaded_bytes
    archives = archive_files.filter(is_small).select("path", "content")
    archives = archives.unionByName(
        archive_files.filter(~is_small).select("path"), allowMissingColumns=True
    )
    register_pickle_by_value()
    reader = partial(_read_records, strict=strict, max_record_bytes=max_record_bytes)
    headers = col("headers")
    return archives.mapInArrow(reader, _RECORD_SCHEMA).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "page_id": headers["warc-page-id"].try_cast("long"),
            "url": headers["warc-target-uri"],
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of response and revisit records with the location of each payload.

    A revisit takes ``archive``, ``offset``, ``payload_bytes`` and ``payload_digest`` from the
    response it references, and that response's page id as ``refers_to``. These are null if the
    response is not in ``records``.
    """
    payload_metadata = struct(
        "page_id", "archive", "offset", "payload_bytes", "payload_digest"
    )
    index = materialize(
        records.filter(col("record_type").isin("response", "revisit")).select(
            "page_id",
            "url",
            "record_type",
            "record_id",
            when(col("record_type") == "response", payload_metadata).alias("own"),
            col("headers")["warc-refers-to"].alias("original_id"),
        )
    )
    originals = index.groupBy(col("record_id").alias("original_id")).agg(
        F.min("own").alias("original")
    )
    resolved = coalesce("own", "original")
    return join_skewed(index, originals, ["original_id"], "left").select(
        "page_id",
        *(resolved[name].alias(name) for name in ("payload_bytes", "payload_digest")),
        "record_type",
        when(col("own").isNull(), col("original.page_id")).alias("refers_to"),
        "url",
        *(resolved[name].alias(name) for name in ("archive", "offset")),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the rest as revisits of it. All other pages are responses.

    A null html becomes an empty payload, and a null url becomes ``about:blank``. Payloads are
    never truncated. Duplicate rows produce duplicate records. A page with a null id is a response
    that no revisit references. Empty input produces no archive. Other columns are ignored.

    Each task writes one archive through Spark's file committer, so a lost executor leaves no
    partial file. The text writer appends a line separator to every row, so an empty skippable
    frame is used as the separator.
    """
    payloads = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    content_hashes = materialize(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .select("page_id", "content")
        .distinct()
    )
    first_ids = content_hashes.groupBy("content").agg(
        F.min("page_id").alias("first_id")
    )
    revisits = join_skewed(content_hashes, first_ids, ["content"]).filter(
        "page_id > first_id"
    )
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    register_pickle_by_value()
    (
        payloads.join(materialize(revisits), ["page_id", "content"], "left")
        .mapInArrow(partial(_encode_frames, date=date), "frame binary")
        .select(col("frame").cast("string"))
        .write.option("maxRecordsPerFile", 0)
        .text(
            folder,
            compression="none",
            lineSep=warc_format.EMPTY_SKIPPABLE_FRAME.decode(),
        )
    )
    _rename_part_files(pages.sparkSession, folder)


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    paths = [f"{folder}/{name}" for name in files.list_names(spark, folder)]
    rename_tasks = [
        partial(files.rename, spark, path, path.removesuffix(".txt") + ARCHIVE_SUFFIX)
        for path in paths
        if path.endswith(".txt")
    ]
    run_concurrently(spark, rename_tasks)


def _encode_frames(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    frames = warc_format.compress_archive(
        _format_page_record(date, **page) for page in pages
    )
    for frame_batch in _batch_by_size(frames, len):
        yield pa.record_batch({"frame": frame_batch})


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    first_id: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {content.hex()}').urn}>"

    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{warc_format.base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if first_id is None:
        return warc_format.format_record(headers, http_head + payload)
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(first_id),
    }
    return warc_format.format_record(headers, http_head)


def _read_records(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            with _open_archive(path.as_py(), content) as stream:
                for record in warc_format.read_archive(stream, max_record_bytes):
                    if strict and record.error:
                        raise ValueError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    yield {"archive": path.as_py(), **vars(record)}

    for row_batch in _batch_by_size(
        iter_rows(), lambda row: len(row["payload"] or b"")
    ):
        yield pa.RecordBatch.from_pylist(row_batch, _RECORD_ARROW_SCHEMA)


def _open_archive(path: str, content: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, fs_path = FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), ":/@")
    )
    return io.BufferedReader(filesystem.open_input_file(fs_path), BATCH_BYTES)


def _batch_by_size(items: Iterator, size_fn) -> Iterator[list]:
    """Yield consecutive batches of about ``BATCH_BYTES``, counting each item as at least 1 kB."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += max(size_fn(item), 1024)
        if batch_bytes >= BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
