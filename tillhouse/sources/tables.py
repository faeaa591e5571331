"""Explicit schemas and loaders for the input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import DETAIL, FEEDS, SELLER, Feed
from tillhouse.functions.cells import CELL_SCHEMA
from tillhouse.operators.schemas import to_ddl

_STORED_FILE_COLUMNS = {"object_key": "string", "modified_at": "timestamp_ntz"}
_SNAPSHOT_COLUMNS = {"batch_date": "date", "extracted_at": "timestamp_ntz"}


def _detail_columns(without: str) -> dict[str, str]:
    return {
        name: column_type
        for name, column_type in DETAIL.columns.items()
        if name != without
    }


SCHEMAS = {
    # One row per refresh run, with its comma-separated branch names.
    "refresh_runs": {
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "perfis": "string",
    },
    # HTTP responses captured while fetching seller reports.
    "captured_responses": {
        "response_id": "bigint",
        "extraction_id": "bigint",
        "perfil": "string",
        "received_at": "timestamp_ntz",
        "content_type": "string",
        "payload": "binary",
    },
    # Every stored version of the raw files.
    "bronze_objects": {
        "object_id": "bigint",
        **_STORED_FILE_COLUMNS,
        "payload": "binary",
    },
    # Every stored version of the master files from a legacy data lake.
    "master_files": {
        "object_id": "bigint",
        **_STORED_FILE_COLUMNS,
        "payload": "binary",
    },
    # Reports and workbooks decoded upstream.
    "report_pages": {**_STORED_FILE_COLUMNS, "page_no": "int", "page_text": "string"},
    "sheet_rows": {
        **_STORED_FILE_COLUMNS,
        "sheet_no": "int",
        "row_no": "int",
        "cells": f"array<{CELL_SCHEMA}>",
    },
    # Historical data and unmerged snapshots for each feed.
    "seller_master": dict(SELLER.columns),
    "seller_batches": {**SELLER.columns, **_SNAPSHOT_COLUMNS},
    # The detail history predates a schema change in the export.
    "detail_master": {
        **_detail_columns(without="canal"),
        "c_digo": "bigint",
        "qtd": "bigint",
    },
    "detail_batches": {**_detail_columns(without="observa_o"), **_SNAPSHOT_COLUMNS},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def load_masters(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Load the historical master table for each feed."""
    return {feed: load(spark, data_dir, f"{feed.name}_master") for feed in FEEDS}


def load_batches(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Load the unmerged snapshots for each feed."""
    return {feed: load(spark, data_dir, f"{feed.name}_batches") for feed in FEEDS}
