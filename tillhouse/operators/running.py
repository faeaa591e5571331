"""Running totals over groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    group: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each named amount.

    ``block`` splits a group into contiguous ranges and must be non-decreasing along ``order``. Rows
    are sorted only within their block; the group-wide sort handles just one subtotal per block.
    Pass ``lit(1)`` as an amount to get row numbers.
    """
    df = df.withColumn("block__no", block)
    keys = [*group, "block__no"]

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("block__no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = df.groupBy(keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}__offset"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )

    running_window = (
        Window.partitionBy(keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"{name}__offset") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        join_null_safe(df, offsets, keys)
        .withColumns(running_totals)
        .drop("block__no", *(f"{name}__offset" for name in amounts))
    )
