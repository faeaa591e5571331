"""Queries on refresh runs, captured responses and raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import extractions
from tillhouse.functions.payloads import fingerprint
from tillhouse.plans.capture import capture_reports, summarize_extractions
from tillhouse.plans.catalog import archive_objects, catalog, export_folder
from tillhouse.plans.requests import explode_run_branches, get_requested_files
from tillhouse.plans.validation import validate
from tillhouse.sources.folder import fetch_files
from tillhouse.sources.tables import load
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import new_scratch_path


def branch_list_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's branches with their position, raw name and slug."""
    run_branches = explode_run_branches(load(spark, data_dir, "refresh_runs"))
    return run_branches.select("run_id", "item_no", "perfil", "filial")


def branch_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct branch names that share a slug and would overwrite each other's files."""
    return extractions.find_slug_collisions(load(spark, data_dir, "refresh_runs"))


def lake_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze, silver and gold object keys for each requested feed, branch and batch date."""
    requests = get_requested_files(load(spark, data_dir, "refresh_runs"))
    return requests.select(
        "feed", "filial", "batch_date", "bronze_key", "silver_key", "gold_key"
    )


def seller_report_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first PDF of each extraction into bronze and list the stored reports."""
    lake = Lake.scratch(spark)
    capture_reports(lake, load(spark, data_dir, "captured_responses"))
    reports = lake.captured_reports.read().withColumns(fingerprint("payload"))
    return reports.select(
        "extraction_id", "response_id", "filial", "object_key", "size_bytes", "sha256"
    )


def capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extractions, showing which captured no PDF and which captured a response mislabeled as one."""
    return summarize_extractions(load(spark, data_dir, "captured_responses"))


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every version of every raw file with a dated key, and list the archive."""
    lake = Lake.scratch(spark)
    archive_objects(lake, load(spark, data_dir, "bronze_objects"))
    archived_files = lake.archive.read().withColumns(fingerprint("payload"))
    return archived_files.select(
        "object_key",
        "modified_at",
        "feed",
        "filial",
        "batch_date",
        "size_bytes",
        "sha256",
    )


def bronze_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed, branch, batch date, detected format and version number of every raw object."""
    return catalog(load(spark, data_dir, "bronze_objects"))


def bronze_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze to a directory tree and fetch the files requested by the runs from it."""
    root = new_scratch_path(spark, "bronze")
    export_folder(load(spark, data_dir, "bronze_objects"), root)
    requests = get_requested_files(load(spark, data_dir, "refresh_runs"))
    keys = requests.selectExpr(
        "feed", "filial", "batch_date", "bronze_key AS object_key"
    )
    content = F.when(F.length("payload") > 0, F.col("payload"))
    metadata_columns = {"found": content.isNotNull(), **fingerprint(content)}
    return (
        fetch_files(keys, root)
        .withColumns(metadata_columns)
        .drop("object_key", "payload")
    )


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw file, quarantine the invalid ones and return each file's validation result."""
    results = validate(Lake.scratch(spark), load(spark, data_dir, "bronze_objects"))
    return results.select("object_id", "object_key", "status", "message")


def missing_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feeds, branches and dates for which fewer files landed than runs were started."""
    return extractions.find_missing_files(
        load(spark, data_dir, "refresh_runs"), load(spark, data_dir, "bronze_objects")
    )


def identical_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads caused by a retry, a stale export or two branches sharing a login."""
    return extractions.find_duplicate_files(load(spark, data_dir, "bronze_objects"))
