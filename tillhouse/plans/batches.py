"""Jobs for already parsed snapshots. A snapshot is the set of rows sharing ``filial`` and ``extracted_at``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.functions.cells import unpack_cells
from tillhouse.functions.dates import parse_date
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.sales import AMOUNT_COLUMNS, has_all_amounts, with_amounts
from tillhouse.operators.schemas import conform_to_schema, drop_untyped_columns
from tillhouse.operators.sheets import (
    OVERFLOW_COLUMN,
    collect_schema,
    union_sheets,
    infer_merged_columns,
)
from tillhouse.operators.snapshots import get_latest_rows
from tillhouse.plans.ingest import to_file_snapshots
from tillhouse.storage import files
from tillhouse.storage.gold import MergeReport, snapshot_from_extraction_time
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, staging
from tillhouse.storage.silver import BATCH_KEYS


def to_versioned_snapshots(batches: DataFrame) -> DataFrame:
    """Convert batches to the input format of the gold merge, versioned by extraction time."""
    return batches.withColumn("snapshot", snapshot_from_extraction_time()).drop(
        "batch_date", "extracted_at"
    )


def store_batches(lake: Lake, feed: Feed, batches: DataFrame) -> None:
    """Write each batch date's latest snapshot to silver, as if every run had overwritten the previous one."""
    lake.silver(feed).overwrite(get_latest_rows(batches, BATCH_KEYS))


def merge_batches(lake: Lake, feed: Feed, batches: DataFrame) -> MergeReport:
    """Merge any number of snapshots into gold. Equivalent to applying them in chronological order."""
    return lake.gold(feed).merge(to_versioned_snapshots(batches))


def backfill(
    lake: Lake, feed: Feed, batches: DataFrame, start_date: date, end_date: date
) -> MergeReport:
    """Merge a range of missed batch dates without overwriting days corrected by newer snapshots."""
    return merge_batches(
        lake, feed, batches.filter(F.col("batch_date").between(start_date, end_date))
    )


def silver_to_gold(
    lake: Lake, feed: Feed, batch_dates: Sequence[date] | None = None
) -> MergeReport:
    """Merge the silver batches for ``batch_dates`` (default: all) into gold. Missing batches are ignored."""
    snapshots = to_file_snapshots(feed, lake.silver(feed).read(batch_dates))
    schema = dict(snapshots.dtypes)
    # Stage the snapshots, because the merge scans them several times and silver has one file per batch.
    with staging(lake.spark) as stage_table:
        return lake.gold(feed).merge(
            conform_to_schema(
                stage_table(conform_to_schema(snapshots, drop_untyped_columns(schema))),
                schema,
            )
        )


def save_replaced_rows(
    lake: Lake, feed: Feed, history: DataFrame, batches: DataFrame
) -> DataFrame:
    """Save the full history rows that the batches will replace to the undo log, with the time they were first re-sent."""
    replaced_days = batches.groupBy(feed.day_key).agg(
        F.min("extracted_at").alias("replaced_at")
    )
    return lake.log(
        f"undo/{feed.folder}",
        join_null_safe(history, broadcast_if_small(replaced_days), feed.day_key),
    )


def write_typed_sales(batches: DataFrame, path: str) -> DataFrame:
    """Write seller snapshots with parsed dates and decimals. Rows that fail to parse are flagged, not dropped."""
    typed_sales = with_amounts(batches, *AMOUNT_COLUMNS).withColumn(
        "sale_date", parse_date("data_venda")
    )
    typed_sales = typed_sales.select(
        *(
            "filial",
            "extracted_at",
            "vendedor",
            "cliente",
            "tipo_venda",
            "numero_venda",
            "sale_date",
            *AMOUNT_COLUMNS,
        ),
        (F.isnotnull("sale_date") & has_all_amounts()).alias("is_valid"),
    )
    return files.create(batches.sparkSession, typed_sales, path)


def write_merged_sheets(sheet_rows: DataFrame, path: str) -> DataFrame:
    """Write all workbooks as one table with an inferred schema, and return the stored table's column statistics."""
    columns = materialize(infer_merged_columns(sheet_rows))
    schema = collect_schema(columns)
    table = files.create(
        sheet_rows.sparkSession, union_sheets(sheet_rows, schema), path
    )
    non_null_counts = F.create_map(
        *(expr for name in schema for expr in (F.lit(name), F.count(name)))
    )
    top_level_counts = table.agg(
        non_null_counts.cast("map<string,bigint>").alias("filled")
    ).select(F.explode("filled"))
    counts = (
        table.select(unpack_cells(OVERFLOW_COLUMN))
        .groupBy("column_name")
        .count()
        .union(top_level_counts)
    )
    n_values = F.zeroifnull("count")
    return columns.join(counts, "column_name", "left").select(
        *columns.columns,
        n_values.alias("n_values"),
        (table.count() - n_values).alias("n_nulls"),
    )
