"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000), one itemset size per pass.

Each frequent itemset keeps a projected database: the suffix after its last item in every basket
that contains it, with identical suffixes merged into one weighted row. An itemset is extended only
with items that are frequent in those suffixes, so infrequent candidates are never materialized.

MLlib's FP-growth is not used because it collects all suffixes for an item in one task, and because
a single basket with a few hundred frequent items causes a stack overflow that kills the executor.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.storage.scratch import materialize


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend each itemset with each item in its ``remainder`` suffix."""
    return (
        projected.selectExpr("*", "posexplode(remainder) AS (place, item)")
        .selectExpr(
            "array_append(items, item) AS items",
            "slice(remainder, place + 2, size(remainder)) AS remainder",
            "weight",
        )
        .groupBy("items", "remainder")
        .agg(F.sum("weight").alias("weight"))
    )


def _prune_infrequent_items(projected: DataFrame, min_baskets: int) -> DataFrame:
    """Remove items from each ``remainder`` that would not extend its itemset to a frequent one."""
    extensions = (
        projected.selectExpr("items", "explode(remainder) AS item", "weight")
        .groupBy("items", "item")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= min_baskets)
        .groupBy("items")
        .agg(F.collect_list("item").alias("extensions"))
    )
    extendable = join_null_safe(
        projected.filter("size(remainder) > 0"), extensions, ["items"]
    )
    return extendable.withColumn(
        "remainder", F.array_intersect("remainder", "extensions")
    )


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every itemset found in at least ``min_baskets`` baskets, with ``items`` sorted ascending.

    ``basket_items`` has one row per basket and ``item``; its other columns form the basket key.
    """
    basket_keys = [name for name in basket_items.columns if name != "item"]
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    # Drop infrequent items first, so basket size is bounded by the number of frequent items.
    projected = (
        join_null_safe(
            basket_items, broadcast_if_small(frequent_items), ["item"], "left_semi"
        )
        .groupBy(basket_keys)
        .agg(F.sort_array(F.collect_list("item")).alias("remainder"))
        .selectExpr("slice(remainder, 1, 0) AS items", "remainder", "1L AS weight")
    )
    levels = [materialize(_extend_itemsets(projected))]
    while not levels[-1].filter("size(remainder) > 0").isEmpty():
        levels.append(
            materialize(
                _extend_itemsets(_prune_infrequent_items(levels[-1], min_baskets))
            )
        )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("items")
        .agg(F.sum("weight").alias("n_baskets"))
    )
