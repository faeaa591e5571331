"""Queries that build the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import DETAIL, SELLER, Feed
from tillhouse.operators.sales import union_feeds
from tillhouse.operators.snapshots import filter_date_range
from tillhouse.plans.batches import store_batches, write_typed_sales
from tillhouse.plans.ingest import bronze_to_silver
from tillhouse.sources.tables import load, load_batches
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.silver import BATCH_KEYS

MAIN_DETAIL_COLUMNS = (
    "data",
    "n_venda",
    "c_digo",
    "descri_o",
    "qtd",
    "valor_r",
    "pago",
)


def _silver_from_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark)
    bronze_to_silver(lake, feed, load(spark, data_dir, "bronze_objects"))
    return lake.silver(feed).read()


def detail_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid workbook per object key as a silver batch and return the main silver columns."""
    silver = _silver_from_bronze(spark, data_dir, DETAIL)
    return silver.select(*BATCH_KEYS, "object_id", "row_no", *MAIN_DETAIL_COLUMNS)


def seller_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid PDF report per object key as a silver batch of sales and return the silver table."""
    sales = _silver_from_bronze(spark, data_dir, SELLER)
    return sales.select("object_id", "sale_no", *SELLER.columns, "batch_date")


def seller_sales_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seller snapshots with parsed dates and decimal amounts, flagging cast failures."""
    return write_typed_sales(
        load(spark, data_dir, "seller_batches"), new_scratch_path(spark, "typed-sales")
    )


def detail_same_day_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each detail batch to sales on its batch date, as the source export's filter is meant to do."""
    batch_date = F.col("batch_date")
    sales = filter_date_range(
        load(spark, data_dir, "detail_batches"),
        DETAIL.date_column,
        batch_date,
        batch_date,
    )
    return sales.select(
        "filial", "extracted_at", "sale_date", "n_venda", "c_digo", "qtd", "valor_r"
    )


def silver_batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' snapshots as daily silver batches, keeping the latest run, and summarize each batch."""
    lake = Lake.scratch(spark)

    def store_and_summarize(feed: Feed, batches: DataFrame) -> DataFrame:
        store_batches(lake, feed, batches)
        run_counts = batches.groupBy(BATCH_KEYS).agg(
            F.count_distinct("extracted_at").alias("n_runs")
        )
        daily_counts = (
            lake.silver(feed)
            .read()
            .groupBy(*BATCH_KEYS, "extracted_at", feed.date_column)
            .count()
        )
        batch_stats = daily_counts.groupBy(*BATCH_KEYS, "extracted_at").agg(
            F.sum("count").alias("n_rows"), F.count("*").alias("n_dates")
        )
        return run_counts.join(batch_stats, BATCH_KEYS)

    return union_feeds(load_batches(spark, data_dir), store_and_summarize)
