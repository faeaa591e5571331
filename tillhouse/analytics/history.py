"""Change history of gold as days are resent.

Rows are first aggregated to one subtotal per branch, day and snapshot. Window functions then run over
those subtotals, whose count scales with the date range and refresh schedule rather than sales volume.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import SELLER, Feed
from tillhouse.functions.dates import timestamp_ntz_lit, parse_date
from tillhouse.functions.money import difference, ratio, sum_amounts
from tillhouse.functions.text import strip_leading_zeros
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.sales import (
    branch_days,
    count_and_revenue_aggs,
    union_feeds,
    with_amounts,
)
from tillhouse.operators.snapshots import (
    union_all_versions,
    is_latest,
    get_latest_subtotals,
)

DAY_KEY = SELLER.day_key
VERSION_KEY = [*DAY_KEY, "extracted_at"]


def _version_totals(sales: DataFrame) -> DataFrame:
    return (
        with_amounts(sales, "valor_total")
        .groupBy(VERSION_KEY)
        .agg(*count_and_revenue_aggs())
    )


def compute_merge_log(feed: Feed, history: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the row counts that merging each snapshot in order would produce, without running the merges.

    A snapshot replaces exactly the previous version of each day it contains, so the rows removed
    come from a ``lag``, and the gold row count is a running sum of the net changes.
    """
    versions = (
        union_all_versions(history, batches)
        .groupBy(*feed.day_key, "extracted_at")
        .count()
    )
    previous_count = F.lag("count", default=0).over(
        Window.partitionBy(feed.day_key).orderBy("extracted_at")
    )
    row_delta = F.col("rows_added") - F.col("rows_removed")
    return (
        versions.withColumn("previous", previous_count)
        .groupBy("filial", "extracted_at")
        .agg(
            F.count("*").alias("n_dates"),
            F.sum("previous").alias("rows_removed"),
            F.sum("count").alias("rows_added"),
        )
        .withColumn(
            "rows_after",
            F.sum(row_delta).over(Window.partitionBy("filial").orderBy("extracted_at")),
        )
        .withColumn("rows_before", F.col("rows_after") - row_delta)
        .filter(F.isnotnull("extracted_at"))
        .select(
            "filial",
            "extracted_at",
            "rows_before",
            "n_dates",
            "rows_removed",
            "rows_added",
            "rows_after",
        )
    )


def get_daily_totals_as_of(
    history: DataFrame, batches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return daily sale counts and revenue in the seller gold table as of a past local timestamp."""
    batches_as_of = batches.filter(F.col("extracted_at") <= timestamp_ntz_lit(as_of))
    latest_totals = get_latest_subtotals(
        _version_totals(union_all_versions(history, batches_as_of)), DAY_KEY
    )
    return latest_totals.select(*DAY_KEY, "n_sales", "revenue", "extracted_at")


def build_day_versions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return every version of each day with its validity interval (SCD Type 2) and revenue change."""
    version_window = Window.partitionBy(DAY_KEY).orderBy("extracted_at")
    return (
        _version_totals(union_all_versions(history, batches))
        .withColumn("previous", F.lag("revenue").over(version_window))
        .select(
            *DAY_KEY,
            F.row_number().over(version_window).alias("version_no"),
            F.col("extracted_at").alias("valid_from"),
            F.lead("extracted_at").over(version_window).alias("valid_to"),
            "n_sales",
            "revenue",
            difference("revenue", "previous").alias("revenue_change"),
        )
    )


def detect_sale_changes(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the sales added, cancelled or amended by each version of a day.

    Each row is the new side of its own version's diff and the old side of the next version's.
    Both sides are compared in a single aggregation; days with only one version are filtered out first.
    """
    sales = union_all_versions(history, batches)
    version_window = Window.partitionBy(DAY_KEY).orderBy("extracted_at")
    resent_at = F.when(F.row_number().over(version_window) > 1, F.col("extracted_at"))
    comparison_roles = (
        sales.select(VERSION_KEY)
        .distinct()
        .withColumn(
            "roles",
            F.create_map(
                F.lit(True),
                resent_at,
                F.lit(False),
                F.lead("extracted_at").over(version_window),
            ),
        )
        .select(*VERSION_KEY, F.explode("roles").alias("is_new", "compared_at"))
        .filter(F.isnotnull("compared_at"))
    )
    side_conditions = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    amount = F.zeroifnull("valor_total")
    change_type = (
        F.when(F.isnull("old_amount"), "added")
        .when(F.isnull("new_amount"), "cancelled")
        .when(F.expr("old_amount != new_amount OR old_seller != new_seller"), "amended")
    )
    return (
        with_amounts(
            join_null_safe(sales, broadcast_if_small(comparison_roles), VERSION_KEY),
            "valor_total",
        )
        .groupBy(
            *DAY_KEY,
            F.col("compared_at").alias("extracted_at"),
            strip_leading_zeros("numero_venda").alias("sale_number"),
        )
        .agg(
            *(
                F.sum(F.when(condition, amount)).alias(f"{side}_amount")
                for side, condition in side_conditions.items()
            ),
            *(
                F.min(F.when(condition, F.col("vendedor"))).alias(f"{side}_seller")
                for side, condition in side_conditions.items()
            ),
        )
        .select(
            *VERSION_KEY,
            "sale_number",
            change_type.alias("change"),
            "old_amount",
            "new_amount",
            "old_seller",
            "new_seller",
        )
        .filter(F.isnotnull("change"))
    )


def measure_double_counting(batches: DataFrame) -> DataFrame:
    """Compare each branch's row count and revenue when snapshots are appended versus merged."""
    is_latest_version = F.col("is_kept")
    return (
        _version_totals(batches)
        .withColumn("is_kept", is_latest(DAY_KEY))
        .groupBy("filial")
        .agg(
            F.sum("n_sales").alias("appended_rows"),
            sum_amounts("revenue").alias("appended_revenue"),
            F.sum(F.when(is_latest_version, F.col("n_sales"))).alias("kept_rows"),
            sum_amounts(F.when(is_latest_version, F.col("revenue"))).alias(
                "kept_revenue"
            ),
        )
        .withColumn("overcount", difference("appended_revenue", "kept_revenue"))
        .withColumn("overcount_ratio", ratio("overcount", "kept_revenue"))
    )


def compute_resend_lags(batches: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows, snapshots and branches by feed and lag in days between sale date and batch date."""
    return (
        union_feeds(
            batches,
            lambda feed, df: branch_days(feed, df, "batch_date", "extracted_at"),
        )
        .groupBy(
            "feed", F.datediff("batch_date", "sale_date").alias("lag_days"), "filial"
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("extracted_at").alias("n_snapshots"),
        )
        .groupBy("feed", "lag_days")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.count("*").alias("n_branches"),
        )
    )


def overwritten_days(feed: Feed, batches: DataFrame) -> DataFrame:
    """Return days whose latest version is missing from silver because a later run of the batch date omits them.

    Gold contains these days only if it was merged after every run.
    """
    last_run_at = F.max("extracted_at").over(Window.partitionBy("filial", "batch_date"))
    versions = batches.groupBy(*feed.day_key, "batch_date", "extracted_at").agg(
        F.count("*").alias("n_rows")
    )
    latest_versions = get_latest_subtotals(
        versions.withColumn("overwritten_by", last_run_at), feed.day_key
    )
    return latest_versions.filter("extracted_at < overwritten_by").withColumnRenamed(
        feed.date_column, "date_text"
    )


def compute_revenue_pace(batches: DataFrame) -> DataFrame:
    """Compute the share of final daily revenue reported so far, per branch and run hour."""
    final_revenue = F.max_by("revenue", "extracted_at").over(
        Window.partitionBy(DAY_KEY)
    )
    return (
        _version_totals(batches)
        .withColumn("final", final_revenue)
        .filter(parse_date("data_venda") == F.to_date("extracted_at"))
        .groupBy("filial", F.hour("extracted_at").alias("run_hour"))
        .agg(
            F.count("*").alias("n_readings"),
            sum_amounts("revenue").alias("reported_revenue"),
            sum_amounts("final").alias("final_revenue"),
        )
        .withColumn("share", ratio("reported_revenue", "final_revenue"))
    )
