"""Micro-batch (``foreachBatch``) handlers for the streaming jobs.

Corrections can apply to any past date, so there is no watermark and Spark could never evict
streaming state. State is instead kept in the target tables, which track the version of their
data. This also makes every handler idempotent and independent of processing order.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import SELLER, Feed
from tillhouse.functions.money import TOTAL_TYPE, sum_amounts
from tillhouse.operators.report_parser import DEFAULT_LAYOUT, ReportLayout
from tillhouse.operators.sales import (
    AMOUNT_COLUMNS,
    count_and_amount_aggs,
    with_amounts,
)
from tillhouse.plans.batches import to_versioned_snapshots
from tillhouse.plans.capture import filter_pdf_responses
from tillhouse.plans.ingest import read_delivery
from tillhouse.plans.masters import skip_pending_branches
from tillhouse.plans.validation import quarantine_files
from tillhouse.session import background
from tillhouse.storage.gold import GoldTable
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import staging
from tillhouse.streaming.increments import MicroBatchHandler

_SELLER_DAY_COLUMNS = {"filial": "string", "data_venda": "string", "vendedor": "string"}
_TOTAL_COLUMNS = {
    "n_sales": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS.values(), TOTAL_TYPE),
}


def make_report_ingest_handler(lake: Lake) -> MicroBatchHandler:
    """Create a handler that stores each extraction's earliest captured PDF response in bronze."""
    return lambda responses_df, _: lake.captured_reports.offer(
        filter_pdf_responses(responses_df)
    )


def make_file_merge_handler(
    lake: Lake, feeds: Sequence[Feed], layout: ReportLayout = DEFAULT_LAYOUT
) -> MicroBatchHandler:
    """Create a handler that quarantines invalid raw files for the given feeds and merges the rest into gold."""

    def process_batch(objects_df: DataFrame, _: int) -> None:
        objects_df = skip_pending_branches(lake, objects_df)
        for feed in feeds:
            with staging(lake.spark) as stage, background(lake.spark) as submit:
                delivery = read_delivery(
                    feed,
                    objects_df,
                    stage,
                    layout,
                    lake.gold(feed).schema(),
                    feed is feeds[0],
                )
                submit(quarantine_files, lake, delivery.files)
                lake.gold(feed).merge(delivery.snapshots)

    return process_batch


def _make_partial_snapshot_handler(table: GoldTable) -> MicroBatchHandler:
    """Create a gold merge handler that also passes the query ID, since batch IDs are only unique per checkpoint."""
    fallback_query_id = uuid.uuid4().hex

    def merge_batch(snapshots_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.merge(snapshots_df, batch_id, query_id or fallback_query_id)

    return merge_batch


def make_row_merge_handler(lake: Lake, feed: Feed) -> MicroBatchHandler:
    """Create a handler that merges snapshot rows into gold, even if a snapshot spans several micro-batches."""
    merge_batch = _make_partial_snapshot_handler(lake.gold(feed))
    return lambda batch_df, batch_id: merge_batch(
        to_versioned_snapshots(batch_df), batch_id
    )


def _get_seller_subtotals_table(lake: Lake) -> GoldTable:
    return lake.gold_table(
        "seller_day_totals", _SELLER_DAY_COLUMNS | _TOTAL_COLUMNS, SELLER.date_column
    )


def read_seller_day_totals(lake: Lake) -> DataFrame:
    """Return totals per branch, business day and seller by summing the stored subtotals of each day's latest snapshot."""
    return (
        _get_seller_subtotals_table(lake)
        .read()
        .groupBy(*_SELLER_DAY_COLUMNS, "snapshot.extracted_at")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            *(sum_amounts(name).alias(name) for name in AMOUNT_COLUMNS.values())
        )
    )


def make_seller_day_totals_handler(lake: Lake) -> MicroBatchHandler:
    """Create a handler that aggregates seller snapshots for :func:`read_seller_day_totals`, rewriting only affected days."""
    merge_batch = _make_partial_snapshot_handler(_get_seller_subtotals_table(lake))

    def process_batch(sales_df: DataFrame, batch_id: int) -> None:
        snapshots_df = to_versioned_snapshots(with_amounts(sales_df, *AMOUNT_COLUMNS))
        with staging(lake.spark) as stage:
            merge_batch(
                stage(
                    snapshots_df.groupBy(*_SELLER_DAY_COLUMNS, "snapshot").agg(
                        *count_and_amount_aggs()
                    )
                ),
                batch_id,
            )

    return process_batch
