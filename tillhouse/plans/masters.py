"""Migrate from a lake that stores one master file per feed and branch, and export files in that layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.keys import (
    branch_from_key,
    parse_dated_key,
    feed_from_master_key,
    master_key,
)
from tillhouse.functions.money import sum_amounts
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.schemas import conform_to_schema, quoted, drop_untyped_columns
from tillhouse.operators.sheets import OVERFLOW_COLUMN
from tillhouse.plans.ingest import RESCUED_CELLS_COLUMN, to_stored_column_name
from tillhouse.sources.folder import list_files
from tillhouse.sources.masters import inspect_masters, read_master_rows, write_masters
from tillhouse.storage import files
from tillhouse.storage.direct import resolve_folder
from tillhouse.storage.gold import METADATA_COLUMNS
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, staging

_IMPORT_LOG_NAME = "master_imports"
_BRANCH_KEY_COLUMNS = ["feed", "filial"]


def _with_versions(objects: DataFrame) -> DataFrame:
    """Add each object's feed and branch (null for non-master keys), and flag the latest per pair as ``is_last``."""
    key = F.col("object_key")
    parsed_keys = objects.select(
        "object_id",
        "object_key",
        "modified_at",
        feed_from_master_key(key).alias("feed"),
    )
    parsed_keys = parsed_keys.withColumn(
        "filial", F.when(F.isnotnull("feed"), branch_from_key(key))
    )
    latest_ids = parsed_keys.groupBy(_BRANCH_KEY_COLUMNS).agg(
        F.max(F.struct("modified_at", "object_id"))["object_id"].alias("last_id")
    )
    return join_null_safe(parsed_keys, latest_ids, _BRANCH_KEY_COLUMNS).withColumn(
        "is_last", F.expr("feed IS NOT NULL AND object_id = last_id")
    )


def import_masters(
    lake: Lake, source: DataFrame | str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Bootstrap gold from each branch's latest master file. ``source`` is a table of objects or a root path.

    If the latest file is unreadable, there is no fallback to an older version, and refreshes skip that
    branch until it has been imported. Subsequent imports add only the days missing from gold. Logs and
    returns every object with its ``status`` and ``message``.
    """
    folder = resolve_folder(lake.spark, source) if isinstance(source, str) else None
    objects = (
        list_files(lake.spark, source, {"*": "*.parquet*"}, depth=2).drop("payload")
        if folder
        else source
    )
    feed_filter = F.isnull("feed") | F.col("feed").isin([feed.name for feed in feeds])
    with staging(lake.spark) as stage_table:
        versions = stage_table(_with_versions(objects).filter(feed_filter))
        latest_masters = objects.join(
            broadcast_if_small(versions.filter("is_last").select("object_id")),
            "object_id",
            "left_semi",
        )
        inspected = stage_table(
            inspect_masters(latest_masters, folder).withColumn("is_last", F.lit(True))
        )
        for feed in feeds:
            rows = read_master_rows(
                latest_masters,
                inspected.filter(
                    feed_from_master_key(F.col("object_key")) == feed.name
                ),
                folder,
            )
            source_columns = [
                F.col(quoted(name)).alias(to_stored_column_name(name))
                for name in rows.columns[1:]
                if name != "filial"
            ]
            history, gold = stage_table(
                rows.select(
                    *source_columns,
                    branch_from_key(F.col("master__key")).alias("filial"),
                )
            ), lake.gold(feed)
            gold.merge(history) if gold.has_history() else gold.load_history(history)

        status_rules = {
            "bad_key": (
                F.isnull("feed"),
                F.lit("the key is not that of a feed's master file"),
            ),
            "superseded": (
                ~F.col("is_last"),
                F.lit("the branch has a later master file"),
            ),
            "unreadable": (F.isnotnull("error"), F.col("error")),
        }
        status = F.coalesce(
            *(F.when(condition, name) for name, (condition, _) in status_rules.items()),
            F.lit("imported"),
        )
        message = F.coalesce(
            *(F.when(condition, reason) for condition, reason in status_rules.values())
        )
        report = versions.join(inspected, ["object_key", "is_last"], "left")
        report = report.select(
            "object_id",
            "object_key",
            *_BRANCH_KEY_COLUMNS,
            status.alias("status"),
            message.alias("message"),
        )
        return lake.log(_IMPORT_LOG_NAME, report)


def get_pending_branches(lake: Lake) -> DataFrame:
    """Return the ``feed`` and ``filial`` of branches with an unreadable master file and no successful import."""
    schema = {"feed": "string", "filial": "string", "status": "string"}
    branch_imports = files.read_table(
        lake.spark, lake.path("audit", _IMPORT_LOG_NAME), schema
    ).groupBy(_BRANCH_KEY_COLUMNS)
    branch_imports = branch_imports.agg(
        F.expr("any(status = 'unreadable') AND NOT any(status = 'imported')").alias(
            "is_waiting"
        )
    )
    return branch_imports.filter("is_waiting").select(_BRANCH_KEY_COLUMNS)


def skip_pending_branches(lake: Lake, objects: DataFrame) -> DataFrame:
    """Skip and log the raw files of :func:`get_pending_branches`, so their existing history is not restarted from scratch."""
    if not files.exists(lake.spark, lake.path("audit", _IMPORT_LOG_NAME)):
        return objects
    objects_with_parts = objects.withColumns(parse_dated_key(F.col("object_key")))
    pending_branches = broadcast_if_small(get_pending_branches(lake))
    lake.log(
        "skipped_files",
        objects_with_parts.join(
            pending_branches, _BRANCH_KEY_COLUMNS, "left_semi"
        ).select(*_BRANCH_KEY_COLUMNS, "object_id", "object_key"),
    )
    return objects_with_parts.join(
        pending_branches, _BRANCH_KEY_COLUMNS, "left_anti"
    ).select(objects.columns)


def export_masters(lake: Lake, feed: Feed, root: str) -> DataFrame:
    """Export each branch's gold data as one Parquet file under ``root``, overwriting any previous export.

    Returns each ``filial`` with ``gold_key``, ``n_rows``, ``n_dates`` and ``amount`` as read back from its
    file. A branch whose name is not a valid folder name is not exported and has nulls in those columns.
    """
    gold, folder = lake.gold(feed).read(), resolve_folder(lake.spark, root)
    gold = conform_to_schema(gold, drop_untyped_columns(dict(gold.dtypes))).drop(
        *METADATA_COLUMNS
    )
    # Export the rescued-cells and overflow columns only if they contain data.
    gold = gold.drop(
        *(
            name
            for name in {RESCUED_CELLS_COLUMN, OVERFLOW_COLUMN} & {*gold.columns}
            if gold.dropna(subset=name).isEmpty()
        )
    )
    is_valid_name = F.col("filial").rlike(r"\A[\p{L}\p{N}_]+\z") & (
        F.octet_length("filial") < 256
    )
    export_rows = gold.filter(is_valid_name).withColumn(
        "master__key", master_key(feed, F.col("filial"))
    )

    written_files = materialize(write_masters(export_rows, folder))
    rows = conform_to_schema(
        read_master_rows(
            written_files, materialize(inspect_masters(written_files, folder)), folder
        ),
        dict(export_rows.dtypes),
    )
    daily_stats = rows.groupBy(
        "filial", F.col("master__key").alias("gold_key"), feed.date_column
    )
    daily_stats = daily_stats.agg(
        F.count("*").alias("n_rows"), sum_amounts(feed.amount).alias("amount")
    ).groupBy("filial", "gold_key")
    branch_stats = daily_stats.agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_dates"),
        sum_amounts("amount").alias("amount"),
    )
    invalid_branches = gold.filter(~is_valid_name).select("filial").distinct()
    return lake.log(
        f"master_exports/{feed.folder}",
        branch_stats.unionByName(invalid_branches, allowMissingColumns=True),
    )
