"""Replace-by-date semantics on DataFrames.

A branch sends each business day several times, always in full. The latest snapshot containing a
day replaces all rows for that day, so sales missing from it are deleted. Days that are not in the
snapshot are unchanged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.sales import filter_dated_rows
from tillhouse.operators.schemas import conform_to_schema, union_widening, merge_schemas


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_column: str = "extracted_at"
) -> DataFrame:
    """Return all rows of each key's latest version. A null version is treated as the oldest."""
    latest_versions = df.groupBy(*keys).agg(F.max(version_column).alias(version_column))
    return join_null_safe(
        df, broadcast_if_small(latest_versions), [*keys, version_column], "left_semi"
    )


def is_latest(keys: Sequence[str], version_column: str = "extracted_at") -> Column:
    """Check whether a row belongs to its key's latest version.

    This uses a window function and is intended for subtotals, which have few rows per key. For
    unaggregated data use :func:`get_latest_rows`, which avoids shuffling all of a key's rows to one task.
    """
    return F.col(version_column).eqNullSafe(
        F.max(version_column).over(Window.partitionBy(*keys))
    )


def get_latest_subtotals(
    subtotals: DataFrame, keys: Sequence[str], version_column: str = "extracted_at"
) -> DataFrame:
    """Return the subtotals of each key's latest version without rescanning the source rows."""
    return (
        subtotals.withColumn("is_latest", is_latest(keys, version_column))
        .filter("is_latest")
        .drop("is_latest")
    )


def replace_days(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete history rows whose keys appear in the batch, then append the batch, merging the schemas."""
    schema = merge_schemas(dict(history.dtypes), dict(batch.dtypes))
    history = conform_to_schema(history, schema)
    batch = conform_to_schema(batch, schema)
    incoming_keys = broadcast_if_small(batch.select(*keys).distinct())
    return join_null_safe(history, incoming_keys, keys, "left_anti").union(batch)


def union_all_versions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Union history and snapshots. History is the version with a null ``extracted_at``."""
    return union_widening(history, batches)


def filter_date_range(
    df: DataFrame, date_column: str, start_date: Column | date, end_date: Column | date
) -> DataFrame:
    """Keep rows whose business day is in the inclusive range, and add that day as ``sale_date``."""
    return filter_dated_rows(df, date_column).filter(
        F.col("sale_date").between(start_date, end_date)
    )
