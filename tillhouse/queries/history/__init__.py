"""Queries on the change history of re-sent business days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import commissions, history
from tillhouse.operators.sales import union_feeds
from tillhouse.sources.tables import load, load_batches, load_masters


def _load_seller_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "seller_master"), load(
        spark, data_dir, "seller_batches"
    )


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a merge audit log for each snapshot of both feeds: dates sent and rows before, removed, added and after."""
    batches = load_batches(spark, data_dir)
    return union_feeds(
        load_masters(spark, data_dir),
        lambda feed, master: history.compute_merge_log(feed, master, batches[feed]),
    )


def gold_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 6, 15)
) -> DataFrame:
    """Return seller gold totals by branch and day as of the given timestamp."""
    return history.get_daily_totals_as_of(*_load_seller_tables(spark, data_dir), moment)


def day_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each business day, with its validity period and revenue delta."""
    return history.build_day_versions(*_load_seller_tables(spark, data_dir))


def snapshot_sale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from full snapshots: the sales added, cancelled or amended by each re-send."""
    return history.detect_sale_changes(*_load_seller_tables(spark, data_dir))


def commission_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission to pay or claw back per seller and month after days in gold are re-sent."""
    return commissions.compute_adjustments(*_load_seller_tables(spark, data_dir))


def seller_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each seller's monthly statement of sales and commissions from the refreshed gold table."""
    return commissions.build_monthly_statements(*_load_seller_tables(spark, data_dir))


def double_counting_avoided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue that would be double-counted if intraday snapshots were appended."""
    return history.measure_double_counting(load(spark, data_dir, "seller_batches"))


def late_resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between sale dates and their batches to show how late corrections arrive."""
    return history.compute_resend_lags(load_batches(spark, data_dir))


def silver_overwritten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections overwritten in silver by a later run, which rebuilding gold from silver would lose."""
    return union_feeds(load_batches(spark, data_dir), history.overwritten_days)


def intraday_revenue_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of end-of-day revenue that each branch has reported by the hour of each run."""
    return history.compute_revenue_pace(load(spark, data_dir, "seller_batches"))
