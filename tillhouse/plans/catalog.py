"""Catalog, archive and export the objects in the raw bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import parse_dated_key
from tillhouse.functions.payloads import detect_file_format
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.folder import write_files
from tillhouse.storage.lake import Lake


def with_key_parts(df: DataFrame) -> DataFrame:
    """Add ``feed``, ``filial`` and ``batch_date`` parsed from ``object_key``, or nulls if it is not a dated key."""
    return with_columns_computed_once(df, parse_dated_key(F.col("object_key")))


def filter_dated_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``object_key`` is a dated key, and add the parsed key parts."""
    return with_key_parts(df).filter("batch_date IS NOT NULL")


def _with_format(objects: DataFrame) -> DataFrame:
    size = F.length("payload").cast("bigint")
    return objects.withColumns(
        {"file_format": detect_file_format("payload"), "size_bytes": size}
    )


def with_object_metadata(objects: DataFrame) -> DataFrame:
    """Add the metadata available without decoding: the key parts, ``file_format`` and ``size_bytes``."""
    return _with_format(with_key_parts(objects))


def catalog(objects: DataFrame) -> DataFrame:
    """Return metadata for every raw object, numbering the versions of each key by upload time."""
    versions = with_running_totals(
        _with_format(objects).drop("payload"),
        {"version_no": F.lit(1)},
        group=["object_key"],
        order=["modified_at", "object_id"],
        block=F.struct(
            F.to_date("modified_at"), F.hour("modified_at"), F.minute("modified_at")
        ),
    )
    return with_key_parts(versions).select(
        *("object_id", "feed", "filial", "batch_date", "file_format", "size_bytes"),
        F.col("version_no").cast("int"),
        (F.col("version_no") == F.col("version_no_total")).alias("is_current"),
    )


def get_latest_object_ids(objects: DataFrame) -> DataFrame:
    """Return the ``object_id`` of the latest version of each key."""
    latest_version = F.max(F.struct("modified_at", "object_id"))
    return (
        objects.groupBy("object_key")
        .agg(latest_version["object_id"].alias("object_id"))
        .select("object_id")
    )


def archive_objects(lake: Lake, objects: DataFrame) -> DataFrame:
    """Archive every object that has a dated key. Log and return the unrecognized keys."""
    objects_with_parts = with_key_parts(objects)
    lake.archive.add(objects_with_parts.filter(F.isnotnull("batch_date")))
    unrecognized_keys = objects_with_parts.filter(F.isnull("batch_date")).select(
        "object_id", "object_key", "modified_at"
    )
    return lake.log("stray_keys", unrecognized_keys)


def export_folder(objects: DataFrame, root: str) -> DataFrame:
    """Write the latest version of each dated key as a file under ``root``; see :func:`write_files`."""
    latest_ids = broadcast_if_small(get_latest_object_ids(filter_dated_keys(objects)))
    return write_files(objects.join(latest_ids, "object_id", "left_semi"), root)
