"""Validate raw files and quarantine the invalid ones."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import DETAIL, FEEDS, SELLER, Feed
from tillhouse.functions.payloads import detect_file_format, is_feed_format
from tillhouse.plans.catalog import with_object_metadata
from tillhouse.sources.pdfs import read_pdfs
from tillhouse.sources.workbooks import read_workbooks
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, staging

VALIDATION_COLUMNS = ["object_id", "object_key", "modified_at", "status", "message"]


def filter_feed_files(
    objects: DataFrame, feed: Feed, include_unmatched: bool = True
) -> DataFrame:
    """Return the files in a feed's folder, plus those outside all feed folders if ``include_unmatched`` is set."""
    folder_filters = {
        f.name: F.col("object_key").startswith(f"{f.folder}/") for f in FEEDS
    }
    in_feed_folder = folder_filters.pop(feed.name)
    return objects.filter(
        ~reduce(or_, folder_filters.values()) if include_unmatched else in_feed_folder
    )


def decode_and_validate(
    objects: DataFrame, feed: Feed, include_unmatched: bool = True
) -> DataFrame:
    """Decode the files in a feed's folder into parts. Part 0 holds the file's ``status`` and ``message``.

    Validation and decoding share a single pass over the bytes. ``payload`` is retained only for invalid files.
    ``include_unmatched`` adds files outside all feed folders so that they are validated too.
    """
    feed_files = with_object_metadata(
        filter_feed_files(objects, feed, include_unmatched)
    )
    if feed.name == SELLER.name:
        return _with_validation_status(
            read_pdfs(feed_files, keep_payload=True), is_dated=F.lit(True)
        )
    parts = read_workbooks(feed_files, keep_payload=True)
    has_date_header = F.array_contains("names", DETAIL.date_column).eqNullSafe(True)
    return _with_validation_status(
        parts, is_dated=has_date_header | (F.col("part_no") > 0)
    )


def _with_validation_status(parts: DataFrame, is_dated: Column) -> DataFrame:
    error_rules = {
        "bad_key": (
            F.isnull("feed"),
            F.lit("the key names no feed, branch and real date"),
        ),
        "empty": (F.col("size_bytes") == 0, F.lit("the file has no bytes")),
        "wrong_format": (
            ~is_feed_format(F.col("file_format"), F.col("feed")),
            F.format_string(
                "the %s feed does not take files of the format '%s'",
                "feed",
                "file_format",
            ),
        ),
        "damaged": (F.isnotnull("error"), F.col("error")),
        "no_date_column": (
            ~is_dated,
            F.lit(f"the first sheet has no column '{DETAIL.date_column}'"),
        ),
    }
    result_columns = {
        "status": F.coalesce(
            *(F.when(failed, status) for status, (failed, _) in error_rules.items()),
            F.lit("ok"),
        ),
        "message": F.coalesce(
            *(F.when(failed, message) for failed, message in error_rules.values())
        ),
    }
    return parts.withColumns(result_columns).withColumn(
        "payload", F.when(F.col("status") != "ok", F.col("payload"))
    )


def quarantine_files(lake: Lake, checked_files: DataFrame) -> None:
    """Write invalid files to the ``files`` quarantine table with their payload and failure reason."""
    lake.quarantine(
        "files",
        checked_files.filter("status != 'ok'").select(*VALIDATION_COLUMNS, "payload"),
        ["object_id"],
    )


def validate(lake: Lake, objects: DataFrame) -> DataFrame:
    """Validate every raw object, quarantine the invalid ones, then log and return all validation results."""
    feed_results = [
        decode_and_validate(objects, feed, feed is FEEDS[0]).filter("part_no = 0")
        for feed in FEEDS
    ]
    with staging(lake.spark) as stage:
        results = stage(
            reduce(
                DataFrame.union,
                (df.select(*VALIDATION_COLUMNS, "payload") for df in feed_results),
            )
        )
        quarantine_files(lake, results)
        return lake.log("validations", results.select(VALIDATION_COLUMNS))


def decode_by_content(lake: Lake, objects: DataFrame, feed: Feed) -> DataFrame:
    """Return the decoded parts of every payload in a format the feed accepts, regardless of object key.

    Files that fail to decode are excluded from the result and logged with their error.
    """
    candidates = objects.filter(
        detect_file_format("payload").isin(*feed.formats)
    ).select("object_id", "payload")
    parts = materialize(
        read_pdfs(candidates)
        if feed.name == SELLER.name
        else read_workbooks(candidates)
    )
    lake.log(
        "undecodable_files",
        parts.filter(F.isnotnull("error")).select("object_id", "error"),
    )
    return parts.filter(F.isnull("error"))
