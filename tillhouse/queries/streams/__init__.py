"""Queries that run a streaming job over an entire table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.quality import compute_gold_totals
from tillhouse.feeds import DETAIL, SELLER, Feed
from tillhouse.functions.payloads import fingerprint
from tillhouse.sources.tables import load
from tillhouse.storage.lake import Lake
from tillhouse.streaming import handlers
from tillhouse.streaming.arrivals import read_hourly_arrivals, start_arrivals_query
from tillhouse.streaming.increments import process_available, replay_table_as_stream


def _stream_to_gold(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark).with_history(
        {feed: load(spark, data_dir, f"{feed.name}_master")}
    )
    objects = replay_table_as_stream(spark, data_dir, "bronze_objects")
    process_available(
        objects,
        handlers.make_file_merge_handler(lake, [feed]),
        lake.checkpoint(f"{feed.name}_files"),
    )
    return lake.gold(feed).read()


def stream_seller_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the seller gold table from a stream of PDF reports arriving in any order."""
    return _stream_to_gold(spark, data_dir, SELLER).select(*SELLER.columns)


def stream_detail_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the detail gold table from workbooks arriving in any order and return its daily totals."""
    return compute_gold_totals(
        DETAIL, _stream_to_gold(spark, data_dir, DETAIL), DETAIL.day_key
    ).drop("extracted_at")


def stream_report_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first PDF of each extraction from a response stream into bronze, without duplicates."""
    lake = Lake.scratch(spark)
    responses = replay_table_as_stream(spark, data_dir, "captured_responses")
    process_available(
        responses,
        handlers.make_report_ingest_handler(lake),
        lake.checkpoint("captured_reports"),
    )
    reports = lake.captured_reports.read().withColumns(fingerprint("payload"))
    return reports.select(
        "extraction_id", "response_id", "received_at", "size_bytes", "sha256"
    )


def stream_seller_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming totals per seller and day, with each new snapshot of a day retracting the previous one."""
    lake = Lake.scratch(spark)
    sales = replay_table_as_stream(spark, data_dir, "seller_batches")
    process_available(
        sales,
        handlers.make_seller_day_totals_handler(lake),
        lake.checkpoint("seller_day_totals"),
    )
    columns = [
        "filial",
        "data_venda",
        "vendedor",
        "n_sales",
        "revenue",
        "seller_commission",
        "extracted_at",
    ]
    return handlers.read_seller_day_totals(lake).select(columns)


def stream_bronze_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming counts of files, bytes, format mismatches and late uploads per feed and hour."""
    lake = Lake.scratch(spark)
    start_arrivals_query(
        lake, replay_table_as_stream(spark, data_dir, "bronze_objects")
    ).awaitTermination()
    return read_hourly_arrivals(lake)
