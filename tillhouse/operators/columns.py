"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression exactly once per row and place its column last.

    The optimizer inlines a column's expression into every filter, join key and aggregate that uses it,
    which can parse the same text up to a dozen times. It does not inline through a generator, so a
    single-row generator acts as an optimization barrier. This also prevents pruning of unused expressions.
    """
    renames = {f"{name}__computed": name for name in columns}
    computed = df.select("*", F.stack(F.lit(1), *columns.values()).alias(*renames))
    return computed.drop(*columns).withColumnsRenamed(renames)
