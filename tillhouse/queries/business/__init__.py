"""Queries on revenue, products and customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, forecasts, products, revenue
from tillhouse.sources.tables import load


def branch_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per branch with month-to-date, rolling seven-day and prior-week metrics."""
    return revenue.compute_daily_revenue(load(spark, data_dir, "seller_master"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and average ticket by month, branch and sale type, with subtotals and a grand total."""
    return revenue.rollup(load(spark, data_dir, "seller_master"))


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sellers by revenue for each branch and month."""
    return revenue.rank_top_sellers(load(spark, data_dir, "seller_master"))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the sale amount, per branch and chain-wide."""
    return revenue.compute_ticket_quantiles(load(spark, data_dir, "seller_master"))


def branch_revenue_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 2, 15)
) -> DataFrame:
    """Forecast two weeks of daily revenue per branch, alongside actuals and a constant baseline."""
    return forecasts.forecast_daily_revenue(
        load(spark, data_dir, "seller_master"), first_day
    )


def day_close_nowcast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 7)
) -> DataFrame:
    """Predict each branch's end-of-day revenue from its morning and afternoon snapshots."""
    return forecasts.nowcast_closing_revenue(
        load(spark, data_dir, "seller_batches"), first_day
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each branch's products as A, B or C by their share of branch revenue."""
    return products.classify_products_abc(load(spark, data_dir, "detail_master"))


def seller_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's product group mix and discounts."""
    return products.compute_product_mix(
        load(spark, data_dir, "detail_master"), load(spark, data_dir, "seller_master")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequently sold products across the chain, with approximate line item counts."""
    return products.find_frequent_products(load(spark, data_dir, "detail_master"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products frequently bought together, with their lift."""
    return products.find_frequent_itemsets(load(spark, data_dir, "detail_master"))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and primary seller per named customer and branch."""
    return customers.compute_customer_rfm(load(spark, data_dir, "seller_master"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per branch and month, with totals across both dimensions."""
    return customers.estimate_distinct_customers(load(spark, data_dir, "seller_master"))


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer name variants within each branch, using the most frequent as the canonical name."""
    return customers.cluster_customer_names(load(spark, data_dir, "seller_master"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the chain's customers into four segments by recency, frequency and monetary value."""
    return customers.segment_customers(load(spark, data_dir, "seller_master"))
