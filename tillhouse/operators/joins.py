"""Null-safe and broadcast join helpers for joining rows to per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.partitioning import estimated_bytes
from tillhouse.storage.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Null-safe keys also let adaptive query execution split a skewed key across tasks. Skew handling
    applies only when both sides come directly from a shuffle, and with plain equality a side that
    was just aggregated by the join keys would not be shuffled again.
    """
    right_keys = {key: f"{key}__of_group" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark will broadcast ``df`` automatically, given its file-based size estimate."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within the session's broadcast threshold.

    Spark estimates an aggregate to be as large as its input, and gets the actual size only after it
    has also shuffled the other side of the join. Measuring first avoids that shuffle. Aggregates
    grow with the data, so one above the threshold falls back to a shuffle join.
    """
    if is_auto_broadcastable(df) or _get_broadcast_threshold(df) < 0:
        return df
    df = materialize(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= _get_broadcast_threshold(df) else df
