"""Revenue metrics for dashboards, computed from the seller gold table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import TOTAL_TYPE, ratio, sum_amounts
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.report_parser import UNKNOWN_SELLER
from tillhouse.operators.sales import (
    count_and_revenue_aggs,
    filter_dated_sales,
    with_amounts,
)
from tillhouse.storage.scratch import materialize

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute zero-filled daily revenue per branch, with month-to-date, rolling 7-day and prior-week figures."""
    day = F.col("sale_date")
    branch_window = Window.partitionBy("filial").orderBy(day)
    # Fill date gaps by exploding each day with sales into itself and the missing days that follow it.
    gap_days = F.coalesce(
        F.datediff(F.lead(day).over(branch_window), day) - 1, F.lit(0)
    )
    has_sales = F.col("offset") == 0
    calendar = (
        filter_dated_sales(sales, "valor_total")
        .groupBy("filial", day)
        .agg(*count_and_revenue_aggs())
        .withColumn("quiet_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "filial",
            F.date_add(day, "offset").alias("sale_date"),
            F.when(has_sales, F.col("n_sales")).otherwise(0).alias("n_sales"),
            F.when(has_sales, F.col("revenue"))
            .otherwise(0)
            .cast(TOTAL_TYPE)
            .alias("revenue"),
        )
    )
    month_window = Window.partitionBy("filial", month_start(day)).orderBy(day)
    return calendar.withColumns(
        {
            "month_to_date": F.sum("revenue").over(month_window).cast(TOTAL_TYPE),
            "last_7_days": F.sum("revenue")
            .over(branch_window.rowsBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "week_before": F.lag("revenue", 7).over(branch_window),
        }
    )


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up revenue and average ticket by month, branch and sale type, with subtotals at each ``depth``.

    Sales are pre-aggregated at the finest grain, so the rollup does not replicate raw rows for each level.
    """
    dimensions = ["sale_month", "filial", "sale_type"]
    return (
        filter_dated_sales(sales, "valor_total")
        .withColumn("sale_type", F.upper("tipo_venda"))
        .groupBy(dimensions)
        .agg(*count_and_revenue_aggs(), F.count("valor_total").alias("n_priced"))
        .rollup(dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_sales").alias("n_sales"),
            sum_amounts("revenue").alias("revenue"),
            F.sum("n_priced").alias("n_priced"),
        )
        .select(
            "depth",
            *dimensions,
            "n_sales",
            "revenue",
            ratio("revenue", "n_priced").alias("average_ticket"),
        )
    )


def rank_top_sellers(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top known sellers by revenue per branch and month, including ties, with their revenue share."""
    month_key = ["filial", "sale_month"]
    seller_revenue = (
        filter_dated_sales(
            sales.filter(F.col("vendedor") != UNKNOWN_SELLER), "valor_total"
        )
        .groupBy(*month_key, "vendedor")
        .agg(sum_amounts("valor_total").alias("revenue"))
    )
    # Compute the total outside the window so that each task shuffles only its local top N.
    rank = F.rank().over(Window.partitionBy(month_key).orderBy(F.desc("revenue")))
    top_sellers = seller_revenue.withColumn("seller_rank", rank).filter(
        F.col("seller_rank") <= top_n
    )
    totals = seller_revenue.groupBy(month_key).agg(
        F.sum("revenue").alias("all_sellers")
    )
    return (
        top_sellers.join(totals, month_key)
        .withColumn("share", ratio("revenue", "all_sellers"))
        .drop("all_sellers")
    )


def compute_ticket_quantiles(
    sales: DataFrame,
    quantiles: Mapping[str, float] = TICKET_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate sale amount quantiles per branch and for the whole chain (null branch).

    The mergeable sketches have a relative rank error of at most ``1 / accuracy``. They store doubles, and up
    to 201 very large amounts can round to the same double, so a second pass picks among those by rank.
    """
    amounts = with_amounts(sales, "valor_total").filter("valor_total IS NOT NULL")
    amounts = amounts.selectExpr(
        "explode(array(filial, NULL)) AS filial", "valor_total AS amount"
    )
    amount_double = F.col("amount").cast("double")
    estimates = amounts.groupBy("filial").agg(
        F.count("*").alias("n_sales"),
        F.percentile_approx(amount_double, list(quantiles.values()), accuracy).alias(
            "all"
        ),
    )
    ranked_candidates = (
        join_null_safe(amounts, broadcast_if_small(materialize(estimates)), ["filial"])
        .select("*", F.posexplode("all").alias("index", "estimate"))
        .filter(amount_double <= F.col("estimate"))
        .groupBy(
            "filial",
            "n_sales",
            "index",
            F.when(amount_double == F.col("estimate"), F.col("amount")).alias("amount"),
        )
        .count()
        .withColumn(
            "rank",
            F.sum("count").over(
                Window.partitionBy("filial", "index").orderBy("amount")
            ),
        )
    )

    def select_quantile(index: int, quantile: float) -> Column:
        amount = F.when(F.col("index") == index, F.col("amount"))
        return F.coalesce(
            F.min(F.when(F.col("rank") >= quantile * F.col("n_sales"), amount)),
            F.max(amount),
        )

    aggs = (
        select_quantile(index, quantile).alias(name)
        for index, (name, quantile) in enumerate(quantiles.items())
    )
    return ranked_candidates.groupBy("filial", "n_sales").agg(*aggs)
