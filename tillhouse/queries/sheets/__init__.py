"""Queries on workbooks and their schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.extractions import detect_schema_changes
from tillhouse.feeds import DETAIL
from tillhouse.operators.sheets import column_types, map_header_names
from tillhouse.plans.batches import write_merged_sheets
from tillhouse.plans.validation import decode_by_content
from tillhouse.sources.tables import load
from tillhouse.sources.workbooks import sheet_rows, extract_typed_cells
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import new_scratch_path


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed cells from the first sheet of every raw workbook, regardless of object key."""
    return extract_typed_cells(
        decode_by_content(
            Lake.scratch(spark), load(spark, data_dir, "bronze_objects"), DETAIL
        )
    )


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw workbook's schema from its payload to show which columns to declare for a new export."""
    parts = decode_by_content(
        Lake.scratch(spark), load(spark, data_dir, "bronze_objects"), DETAIL
    )
    return column_types(sheet_rows(parts), ["object_id"])


def sheet_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to a column name, resolving blank and duplicate names."""
    return map_header_names(load(spark, data_dir, "sheet_rows"))


def sheet_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each workbook's schema from all its cells."""
    return column_types(load(spark, data_dir, "sheet_rows"))


def sheet_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all workbooks by column name, write them as one table and describe its columns."""
    return write_merged_sheets(
        load(spark, data_dir, "sheet_rows"), new_scratch_path(spark, "united-sheets")
    )


def sheet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between each branch's consecutive workbooks."""
    return detect_schema_changes(load(spark, data_dir, "sheet_rows"))
