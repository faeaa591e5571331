"""Reconciliation of the detail and seller feeds, which are different exports of the same sales.

The feeds are unioned and aggregated together, which needs one shuffle and no join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import DETAIL, SELLER
from tillhouse.functions.dates import parse_date_prefix, parse_date
from tillhouse.functions.money import TOTAL_TYPE, difference, sum_amounts
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.sales import branch_days

DAY_KEY = ["filial", "sale_date"]
SALE_KEY = [*DAY_KEY, "sale_number"]


def with_line_join_keys(lines: DataFrame) -> DataFrame:
    """Add the cross-feed join keys ``sale_date`` and ``sale_number`` to line items."""
    return with_columns_computed_once(
        lines, {"sale_date": parse_date_prefix("data"), "sale_number": F.col("n_venda")}
    )


def with_sale_join_keys(sales: DataFrame) -> DataFrame:
    """Add the cross-feed join keys ``sale_date`` and ``sale_number`` to seller sales."""
    sale_number = F.col("numero_venda").try_cast("bigint")
    return with_columns_computed_once(
        sales, {"sale_date": parse_date("data_venda"), "sale_number": sale_number}
    )


def _union_feeds(lines: DataFrame, sales: DataFrame) -> DataFrame:
    detail = with_line_join_keys(lines).select(
        *SALE_KEY, F.lit(True).alias("is_detail"), DETAIL.amount.alias("amount")
    )
    seller = with_sale_join_keys(sales).select(*SALE_KEY, F.lit(False), SELLER.amount)
    return detail.union(seller).filter("sale_date IS NOT NULL")


def _feed_predicates() -> dict:
    return {"detail": F.col("is_detail"), "seller": ~F.col("is_detail")}


def compare_days(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Return both feeds' row counts and revenue, with a match status, for each branch and day in either feed."""
    status = (
        F.when(F.col("seller_rows") == 0, "detail_only")
        .when(F.col("detail_rows") == 0, "seller_only")
        .when(F.col("difference") == 0, "equal")
        .otherwise("different")
    )
    return (
        _union_feeds(lines, sales)
        .groupBy(DAY_KEY)
        .agg(
            *(
                F.count_if(predicate).alias(f"{feed_name}_rows")
                for feed_name, predicate in _feed_predicates().items()
            ),
            *(
                sum_amounts(F.when(predicate, F.col("amount"))).alias(
                    f"{feed_name}_amount"
                )
                for feed_name, predicate in _feed_predicates().items()
            ),
        )
        .withColumn("difference", difference("detail_amount", "seller_amount"))
        .withColumn("status", status)
    )


def find_mismatched_sales(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Find sales that differ in amount or are missing from one feed, on days present in both feeds."""
    detail_days = branch_days(DETAIL, lines).select(DAY_KEY)
    seller_days = (
        sales.select(SELLER.day_key)
        .distinct()
        .select("filial", parse_date("data_venda"))
    )
    amount_aggs = (
        F.sum(F.when(predicate, F.zeroifnull("amount")))
        .cast(TOTAL_TYPE)
        .alias(f"{feed_name}_amount")
        for feed_name, predicate in _feed_predicates().items()
    )
    mismatches = (
        _union_feeds(lines, sales)
        .filter(F.isnotnull("sale_number"))
        .groupBy(SALE_KEY)
        .agg(*amount_aggs)
        .filter("detail_amount IS DISTINCT FROM seller_amount")
    )
    status = (
        F.when(F.isnull("seller_amount"), "detail_only")
        .when(F.isnull("detail_amount"), "seller_only")
        .otherwise("different")
    )
    return join_null_safe(
        mismatches, detail_days.intersect(seller_days), DAY_KEY
    ).withColumn("status", status)
