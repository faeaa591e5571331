"""Extraction audits for missing files, duplicate files, slug collisions and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.payloads import fingerprint
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.sheets import WORKBOOK_KEY_COLUMNS, column_types
from tillhouse.plans.catalog import filter_dated_keys
from tillhouse.plans.requests import explode_run_branches, get_requested_files
from tillhouse.storage.scratch import materialize


def find_missing_files(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each feed, branch and batch date that has fewer non-empty files than started runs."""
    batch_key = ["feed", "filial", "batch_date"]
    uploads = filter_dated_keys(objects.filter(F.length("payload") > 0))
    file_counts = uploads.groupBy(batch_key).agg(
        F.count_distinct("modified_at").alias("n_files")
    )
    return (
        get_requested_files(runs)
        .join(file_counts, batch_key, "left")
        .select(*batch_key, "n_runs", F.zeroifnull("n_files").alias("n_files"))
        .filter("n_files < n_runs")
        .withColumn(
            "status", F.when(F.col("n_files") == 0, "missing").otherwise("partial")
        )
    )


def find_duplicate_files(objects: DataFrame) -> DataFrame:
    """Return each duplicate file paired with the earliest file that has the same content.

    Payloads are read once and compared by SHA-256, so only their digests are shuffled.
    """
    uploads = filter_dated_keys(objects.filter(F.length("payload") > 0))
    digests = materialize(
        uploads.withColumns(fingerprint("payload")).drop(
            "payload", "feed", "batch_date"
        )
    )
    earliest_file = F.min(F.struct("modified_at", "object_id", "object_key", "filial"))
    originals = (
        digests.groupBy("sha256")
        .agg(earliest_file.alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    relation = (
        F.when(F.col("object_key") == F.col("original.object_key"), "same_key")
        .when(F.col("filial") == F.col("original.filial"), "same_branch")
        .otherwise("other_branch")
    )
    return (
        join_null_safe(digests, originals, ["sha256"])
        .select(
            "object_id",
            F.col("original.object_id").alias("original_id"),
            relation.alias("relation"),
            "size_bytes",
        )
        .filter("object_id != original_id")
    )


def find_slug_collisions(runs: DataFrame) -> DataFrame:
    """Return distinct branch names, ignoring case, that share a slug and so overwrite each other's files."""
    branch_names = (
        explode_run_branches(runs)
        .groupBy("filial", F.lower("perfil").alias("branch_name"))
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )
    n_names = F.count("*").over(Window.partitionBy("filial"))
    return (
        branch_names.withColumn("n_names", n_names)
        .filter("n_names > 1")
        .drop("n_names")
    )


def detect_schema_changes(sheet_rows: DataFrame) -> DataFrame:
    """Return columns that were added, removed or changed type between a branch's consecutive workbooks.

    Window partitions stay small: one row per workbook, a few per day regardless of branch size.
    """
    schema = F.map_from_entries(F.collect_list(F.struct("column_name", "column_type")))
    workbooks = filter_dated_keys(
        column_types(sheet_rows).groupBy(WORKBOOK_KEY_COLUMNS).agg(schema.alias("new"))
    )
    branch_window = Window.partitionBy("filial").orderBy(
        "batch_date", "modified_at", "object_key"
    )
    column_name = F.col("column_name")
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .when(
            (old_type != new_type) & (old_type != "void") & (new_type != "void"),
            "retyped",
        )
    )
    return (
        workbooks.withColumn("old", F.lag("new").over(branch_window))
        .withColumn(
            "column_name",
            F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))),
        )
        .withColumns(
            {
                "old_type": F.col("old")[column_name],
                "new_type": F.col("new")[column_name],
            }
        )
        .select(
            *WORKBOOK_KEY_COLUMNS,
            column_name,
            "filial",
            change_type.alias("change"),
            old_type,
            new_type
        )
        .filter(F.isnotnull("change"))
    )
