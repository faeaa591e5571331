"""Typed views of the feeds' rows."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.functions.dates import parse_date_prefix, month_start, parse_date
from tillhouse.functions.money import parse_money, sum_amounts
from tillhouse.operators.columns import with_columns_computed_once

# Maps each sale amount column to the alias of its sum.
AMOUNT_COLUMNS = {
    "valor_total": "revenue",
    "comissao_vendedor": "seller_commission",
    "comissao_supervisor": "supervisor_commission",
}


def with_amounts(sales: DataFrame, *amount_columns: str) -> DataFrame:
    """Parse the given amount columns of seller sales as decimals. Unparseable values become null."""
    return (
        with_columns_computed_once(
            sales, {name: parse_money(name) for name in amount_columns}
        )
        if amount_columns
        else sales
    )


def filter_dated_sales(sales: DataFrame, *amount_columns: str) -> DataFrame:
    """Keep seller sales with a valid date, add ``sale_date`` and ``sale_month``, and parse the given amounts."""
    dated_sales = with_columns_computed_once(
        sales, {"sale_date": parse_date("data_venda")}
    ).filter("sale_date IS NOT NULL")
    return with_amounts(dated_sales, *amount_columns).withColumn(
        "sale_month", month_start("sale_date")
    )


def filter_dated_rows(rows: DataFrame, date_column: str) -> DataFrame:
    """Keep rows of either feed whose date string starts with a valid date, and add it as ``sale_date``."""
    return with_columns_computed_once(
        rows, {"sale_date": parse_date_prefix(date_column)}
    ).filter("sale_date IS NOT NULL")


def branch_days(feed: Feed, rows: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_rows`` and ``sale_date`` per branch, date string and ``keys``. Dates are parsed once per group."""
    counts = rows.groupBy(*feed.day_key, *keys).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("sale_date", parse_date_prefix(feed.date_column)).drop(
        feed.date_column
    )


def has_all_amounts() -> Column:
    """Check whether all three amounts of a typed sale were parsed successfully."""
    return (
        F.isnotnull("valor_total")
        & F.isnotnull("comissao_vendedor")
        & F.isnotnull("comissao_supervisor")
    )


def count_and_revenue_aggs() -> list[Column]:
    """Return the ``n_sales`` and ``revenue`` aggregate expressions for typed sales."""
    return [F.count("*").alias("n_sales"), sum_amounts("valor_total").alias("revenue")]


def count_and_amount_aggs() -> list[Column]:
    """Return aggregate expressions for typed sales: ``n_sales``, ``revenue`` and both commissions."""
    return [
        F.count("*").alias("n_sales"),
        *(sum_amounts(column).alias(alias) for column, alias in AMOUNT_COLUMNS.items()),
    ]


def union_feeds(
    tables: Mapping[Feed, DataFrame], transform: Callable[[Feed, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each feed's table and union the results, with the feed name as the first column."""
    feed_dfs = (
        transform(feed, rows).select(F.lit(feed.name).alias("feed"), "*")
        for feed, rows in tables.items()
    )
    return reduce(DataFrame.unionByName, feed_dfs)
