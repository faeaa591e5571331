"""Distributed reading and writing of web pages as ``.warc.zst`` archives."""

import base64
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import batch_by_size, sanitize_text
from tillhouse.llm.warc_format import (
    CorruptArchiveError,
    FrameReader,
    compress_archive,
    compute_digest,
    format_record,
    format_header_block,
    parse_record,
)
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.partitioning import repartition_work_items
from tillhouse.session import ship_with_tasks
from tillhouse.storage.direct import ArrowFolder, resolve_folder
from tillhouse.storage.scratch import materialize

ship_with_tasks(__name__)

RECORD_COLUMNS = (
    "archive string, offset bigint, record_type string, record_id string, target_uri string, refers_to string,"
    " headers map<string, string>, payload binary, payload_bytes bigint, payload_digest string, error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def page_id_of(record_id: str) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`, or null if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:.*:(-?\d+)>$", 1).try_cast("bigint")


def _build_record(page: dict, captured: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{captured}:{page['id']}>",
        "WARC-Date": captured,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            f"<urn:page:{captured}:{page['original']}>" if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    return format_record(
        headers, http_headers if is_revisit else http_headers + page["payload"]
    )


def _write_partition(
    folder: ArrowFolder,
    captured: str,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(page, captured) for batch in batches for page in batch.to_pylist()
    )
    for file_index, file_records in enumerate(
        batch_by_size(records, len, archive_bytes)
    ):
        content = b"".join(compress_archive(file_records))
        name = f"pages-{TaskContext.get().partitionId():05d}-{file_index:05d}-{compute_digest(content)[:16]}.warc.zst"
        folder.write(name, content)
        yield pa.record_batch(
            {
                "archive": [name],
                "n_records": [len(file_records)],
                "n_bytes": [len(content)],
            }
        )


def write_archives(
    pages: DataFrame,
    root: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row and return the manifest: ``archive``, ``n_records`` and ``n_bytes`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a
    response record and the rest become revisit records that refer to it. Files roll over after
    ``archive_bytes`` of uncompressed records. They are written atomically and named by content hash, and
    the manifest excludes orphan files left by failed tasks.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Rows tied on the largest id
    and rows with a null id are all written as responses. Other columns are ignored, and empty input
    produces no files.
    """
    payload = sanitize_text(html_col).cast("binary")
    df = pages.select(
        id_col, sanitize_text(url_col), payload, F.length(payload), F.sha1(payload)
    )
    df = df.toDF("id", "url", "payload", "size", "digest")
    duplicates = df.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        duplicates.agg(F.max("id").alias("last"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    df = join_null_safe(df, broadcast_if_small(duplicates), ["digest"], "left")
    original = "IF(id < last, last, NULL) AS original"
    payload = "IF(id < last, NULL, payload) AS payload"
    df = df.selectExpr("id", "url", "size", "digest", original, payload)
    captured = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_partition,
        resolve_folder(pages.sparkSession, root),
        captured,
        archive_bytes,
    )
    return materialize(
        df.mapInArrow(write, "archive string, n_records bigint, n_bytes bigint")
    )


def _record_to_row(content: bytes) -> dict:
    try:
        record = parse_record(content)
    except CorruptArchiveError as error:
        return {"error": str(error)}
    headers = record.headers
    if headers["warc-type"] == "revisit":
        size = re.fullmatch(
            "[0-9]{1,18}", record.http_headers.get("content-length", "")
        )
        digest = re.fullmatch(
            "SHA1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "").upper()
        )
        payload_fields = {
            "payload_bytes": size and int(size[0]),
            "payload_digest": digest and digest[1],
        }
    else:
        data = record.payload
        payload_fields = {
            "payload": data,
            "payload_bytes": len(data),
            "payload_digest": compute_digest(data),
        }
    return payload_fields | {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
    }


def _rows(name: str, stream: BinaryIO) -> Iterator[dict]:
    frames = FrameReader(stream)
    try:
        for content in frames:
            yield _record_to_row(content) | {"archive": name, "offset": frames.offset}
    except CorruptArchiveError as error:
        yield {"archive": name, "offset": frames.offset, "error": str(error)}


def _read_partition(
    folder: ArrowFolder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with folder.open(name) as stream:
            for rows in batch_by_size(
                _rows(name, stream),
                lambda row: len(row.get("payload", b"")) + 1024,
                _BATCH_BYTES,
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession, root: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read the archives in ``manifest``, or all ``.warc.zst`` files under ``root`` if it is omitted.

    Returns one row per record with the ``RECORD_COLUMNS`` schema. Archives are streamed, so they need not
    fit in memory. ``payload_digest`` is the base32 SHA-1. A revisit record has a null payload and reports
    the size and digest that its headers declare for the original.

    An invalid record produces a row with only ``archive``, ``offset`` and ``error`` set. A corrupt frame
    does too, and the rest of that archive is skipped because frame boundaries are lost. Empty files
    produce no rows.
    """
    folder = resolve_folder(spark, root)
    if manifest is None:
        listing = spark.read.load(
            root, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
        )
        manifest = listing.select(
            F.substr("path", F.lit(len(folder.address) + 2)).alias("archive")
        )
    archive_names = manifest.select("archive").where("archive IS NOT NULL").distinct()
    schema = StructType.fromDDL(RECORD_COLUMNS)
    return repartition_work_items(archive_names).mapInArrow(
        partial(_read_partition, folder, to_arrow_schema(schema)), schema
    )
