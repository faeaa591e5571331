"""Data quality queries on the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import commissions, quality, reconciliation
from tillhouse.analytics.seller_repair import repair_sellers
from tillhouse.sources.tables import load, load_batches, load_masters


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each branch's detail history."""
    sort_columns = ["data", "n_venda", "c_digo", "descri_o", "qtd", "valor_r"]
    return quality.get_first_rows_per_branch(
        load(spark, data_dir, "detail_master"), sort_columns
    )


def branch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data freshness per branch and feed to detect branches that stopped reporting."""
    return quality.compute_freshness(
        load_masters(spark, data_dir), load_batches(spark, data_dir)
    )


def gold_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from each branch's history, as candidates for a backfill."""
    return quality.find_date_gaps(load_masters(spark, data_dir))


def feed_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spreadsheet revenue against seller report revenue, per branch and day."""
    return reconciliation.compare_days(
        load(spark, data_dir, "detail_master"), load(spark, data_dir, "seller_master")
    )


def feed_sale_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual sales that differ between the two feeds, on days present in both."""
    line_items = load(spark, data_dir, "detail_master")
    sales = load(spark, data_dir, "seller_master")
    return reconciliation.find_mismatched_sales(line_items, sales)


def repeated_sale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale numbers within each branch, since merges do not deduplicate."""
    return quality.find_duplicate_sale_numbers(load(spark, data_dir, "seller_master"))


def date_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days stored in multiple date formats, where matching on the date string has double-counted sales."""
    return quality.find_date_format_collisions(load(spark, data_dir, "detail_master"))


def detail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, lengths and ranges for every detail gold column, per branch."""
    return quality.profile_columns(load(spark, data_dir, "detail_master"))


def commission_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose commission rate deviates from the seller's typical rate by over 0.5 percentage points."""
    return commissions.find_rate_outliers(load(spark, data_dir, "seller_master"))


def seller_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller gold table with an inferred seller for each sale that the parser misattributed."""
    return repair_sellers(load(spark, data_dir, "seller_master"))
