"""Product ranking, product mix and market basket analysis on the detail gold table."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.reconciliation import (
    SALE_KEY,
    with_line_join_keys,
    with_sale_join_keys,
)
from tillhouse.feeds import DETAIL
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import ratio, to_cents, sum_amounts
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.running import with_running_totals
from tillhouse.storage.scratch import materialize

# Products are ranked in logarithmic revenue bands, each about 1.5% wide.
_BANDS_PER_LOG_UNIT = 64


def classify_products_abc(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank revenue-positive products per branch and assign ABC classes by preceding cumulative revenue share."""
    products = (
        lines.filter(F.isnotnull("c_digo"))
        .groupBy("filial", "c_digo")
        .agg(
            F.zeroifnull(F.sum("qtd")).alias("quantity"),
            sum_amounts(DETAIL.amount).alias("revenue"),
        )
        .filter("revenue > 0")
    )
    ranked = with_running_totals(
        materialize(products),
        {"product_rank": F.lit(1), "cumulative": F.col("revenue")},
        group=["filial"],
        order=[F.desc("revenue"), "c_digo"],
        block=F.floor(-F.log("revenue") * _BANDS_PER_LOG_UNIT),
    )
    scaled_preceding_revenue = (F.col("cumulative") - F.col("revenue")) * 100
    total_revenue = F.col("cumulative_total")
    return ranked.select(
        *products.columns,
        F.col("product_rank").cast("int"),
        ratio("cumulative", "cumulative_total").alias("cumulative_share"),
        F.when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_product_mix(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and discount by seller and product group. Unmatched lines get a null seller.

    The seller feed is deduplicated on the sale key first, so duplicate sales cannot fan out the join.
    """
    sellers = (
        with_sale_join_keys(sales)
        .dropna(subset=SALE_KEY)
        .groupBy(SALE_KEY)
        .agg(F.min("vendedor").alias("vendedor"))
    )
    return (
        join_null_safe(
            with_line_join_keys(lines.filter(F.isnotnull("n_venda"))),
            sellers,
            SALE_KEY,
            "left",
        )
        .groupBy("filial", "vendedor", "grupo")
        .agg(
            F.count("*").alias("n_lines"),
            sum_amounts(DETAIL.amount).alias("revenue"),
            sum_amounts(to_cents("desconto_r")).alias("discount"),
        )
    )


def _filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep lines with a product code, a valid date and a positive quantity, which excludes returns."""
    return with_line_join_keys(lines.filter("qtd > 0 AND c_digo IS NOT NULL")).filter(
        F.isnotnull("sale_date")
    )


def find_frequent_products(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products on at least ``min_share`` of each month's chain-wide lines, using a frequent-items sketch.

    Counts are off by at most ``max_error`` times the month's line count, so products up to
    ``2 * max_error`` below ``min_share`` may also be returned. Each task shuffles one sketch per
    month, regardless of catalogue size.
    """
    threshold = min_share - max_error
    # A sketch that tracks k items has a count error below 4/k of its input size.
    top_k = F.call_function(
        "approx_top_k",
        F.col("c_digo"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(math.ceil(4 / max_error)),
    )
    return (
        _filter_purchases(lines)
        .groupBy(month_start("sale_date").alias("sale_month"))
        .agg(F.count("*").alias("month_lines"), top_k.alias("top"))
        .select("sale_month", "month_lines", F.inline("top").alias("c_digo", "n_lines"))
        .filter(F.col("n_lines") >= F.col("month_lines") * threshold)
        .select("sale_month", "c_digo", "month_lines", "n_lines")
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both support thresholds, and compute their lift."""
    purchases = _filter_purchases(lines.filter(F.isnotnull("n_venda")))
    basket_items = materialize(
        purchases.select(*SALE_KEY, F.col("c_digo").alias("item")).distinct()
    )
    total_baskets = basket_items.select(SALE_KEY).distinct().count()
    itemsets = frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(total_baskets * min_support))
    )

    support = F.col("n_baskets") / total_baskets
    item_supports = itemsets.filter("size(items) = 1").select(
        F.explode("items").alias("item"), support.alias("own_share")
    )
    itemset_members = itemsets.filter("size(items) > 1").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("products"),
        F.size("items").alias("set_size"),
        "n_baskets",
        F.explode("items").alias("item"),
    )
    return (
        join_null_safe(itemset_members, item_supports, ["item"])
        .groupBy("products", "set_size", "n_baskets")
        .agg((support / F.product("own_share")).alias("lift"))
    )
