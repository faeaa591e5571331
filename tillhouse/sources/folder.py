"""Read and write the bronze layer as a directory tree of raw files with date-stamped object keys."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.operators.schemas import to_ddl
from tillhouse.session import ship_with_tasks
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage import files
from tillhouse.storage.direct import resolve_folder
from tillhouse.storage.scratch import materialize

ship_with_tasks(__name__)

log = logging.getLogger(__name__)


def _is_safe_path(key: Column) -> Column:
    """Check that a key is a valid path under the root: no ``..`` and no segment over the file name limit."""
    segments = F.split(key, "/")
    return F.forall(
        segments,
        lambda segment: ~segment.rlike(r"\A\.{0,2}\z|\x00")
        & (F.octet_length(segment) < 256),
    )


def write_files(objects: DataFrame, root: str) -> DataFrame:
    """Write each ``payload`` to its ``object_key`` and return all keys with an ``is_written`` flag.

    Failed or retried tasks never leave a partial file at a key. Keys that are not valid paths
    under ``root`` are skipped, and their count is logged as a warning.
    """
    folder = resolve_folder(objects.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_rows = batch.filter(batch["is_written"])
            for key, payload in zip(
                valid_rows["object_key"].to_pylist(), valid_rows["payload"]
            ):
                folder.write(key, payload.as_py())
            yield batch.drop_columns("payload")

    flagged = objects.select(
        "object_key", _is_safe_path(F.col("object_key")).alias("is_written"), "payload"
    )
    results = materialize(
        repartition_if_small(flagged).mapInArrow(
            write_batches, "object_key string, is_written boolean"
        )
    )
    if skipped_count := results.filter("NOT is_written").count():
        log.warning(
            "%d keys cannot be a path below %s and were not written",
            skipped_count,
            root,
        )
    return results


def fetch_files(requests: DataFrame, root: str) -> DataFrame:
    """Add the ``payload`` for each ``object_key``, or null if the file is missing.

    Executors open files directly by key, avoiding a directory listing. Any read error other than a
    missing file fails the job.
    """
    folder = resolve_folder(requests.sparkSession, root)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_payload(key: str) -> bytes | None:
            try:
                with folder.open(key) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=32):
                payloads = pa.array(
                    [key and read_payload(key) for key in chunk["path"].to_pylist()],
                    pa.binary(),
                )
                yield chunk.drop_columns("path").append_column("payload", payloads)

    key = F.col("object_key")
    paths = requests.withColumn("path", F.when(_is_safe_path(key), key))
    schema = to_ddl({**dict(requests.dtypes), "payload": "binary"})
    return repartition_if_small(paths).mapInArrow(fetch_batches, schema)


def _list_empty_files(spark: SparkSession, globs: Sequence[str]) -> DataFrame:
    """List the zero-byte files that Spark's ``binaryFile`` reader skips, as path, modification time and content."""
    statuses = (status for glob in globs for status in files.glob_status(spark, glob))
    empty_files = [
        status for status in statuses if status.getLen() == 0 and status.isFile()
    ]
    columns = {
        "path": pa.array(
            [status.getPath().toString() for status in empty_files], pa.string()
        ),
        "millis": pa.array(
            [status.getModificationTime() for status in empty_files], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).select(
        "path", F.timestamp_millis("millis"), F.lit(b"")
    )


def list_files(
    spark: SparkSession, root: str, patterns: Mapping[str, str], depth: int = 1
) -> DataFrame:
    """Load files matching each feed folder's glob pattern as bronze objects, up to ``depth`` subfolders deep.

    A file's ``object_id`` is a hash of its key and its modification time.
    """
    root = files.qualify_path(spark, root)
    # Use globs to include branch folders starting with "_", which a plain listing treats as hidden.
    globs = [
        f"{root}/{folder}/{'*/' * n}{pattern}"
        for folder, pattern in patterns.items()
        for n in range(depth + 1)
    ]
    if not (
        matched_globs := [
            glob for glob in globs if files.count_glob_matches(spark, glob)
        ]
    ):
        return files.create_empty_table(spark, SCHEMAS["bronze_objects"])
    raw_files = (
        spark.read.format("binaryFile")
        .load(matched_globs)
        .drop("length")
        .union(_list_empty_files(spark, matched_globs))
    )
    key = F.substr("path", F.lit(len(root) + 2))
    return raw_files.select(
        F.xxhash64(key, "modificationTime").alias("object_id"),
        key.alias("object_key"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content").alias("payload"),
    )


def scan_folder(
    spark: SparkSession,
    root: str,
    feeds: Sequence[Feed] = FEEDS,
    batch_date: date | None = None,
) -> DataFrame:
    """Load the raw files of the given feeds as bronze objects, optionally filtered by batch date."""
    patterns = {
        feed.folder: f"{feed.file_stem}_{batch_date or '*'}.{feed.extension}"
        for feed in feeds
    }
    return list_files(spark, root, patterns)
