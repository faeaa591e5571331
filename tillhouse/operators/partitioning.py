"""Repartitioning helpers that increase parallelism for small inputs.

Spark sizes tasks by bytes, which leaves cores idle when the main cost is decoding files, parsing
text or opening many output files. Large inputs already have enough tasks, so Spark's sizing applies.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Below these sizes per core, a scan or a shuffle yields fewer tasks than there are cores.
SMALL_SCAN_BYTES = 16 << 20
SMALL_SHUFFLE_BYTES = 1 << 20
# Above this size per core, a scan has enough tasks that stragglers no longer matter.
LARGE_SCAN_BYTES = 512 << 20
# Target task size, which takes a few seconds to decode.
SHORT_TASK_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _cores_if_below(df: DataFrame, bytes_per_core: int) -> int | None:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores if estimated_bytes(df) < cores * bytes_per_core else None


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to one partition per core. Large inputs are not shuffled."""
    cores = _cores_if_below(df, SMALL_SCAN_BYTES)
    return df.repartition(cores) if cores else df


def repartition_for_short_tasks(df: DataFrame) -> DataFrame:
    """Repartition compute-heavy rows into short tasks, with the same number of tasks per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if size_bytes >= cores * LARGE_SCAN_BYTES:
        return df
    return df.repartition(cores * max(ceil(size_bytes / (cores * SHORT_TASK_BYTES)), 1))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys``. The number of rows per key must be bounded."""
    cores = _cores_if_below(df, SMALL_SHUFFLE_BYTES)
    return df.repartition(cores, *keys) if cores else df.repartition(*keys)


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions are written as one file each and skewed ones are split across tasks."""
    cores = _cores_if_below(df, SMALL_SHUFFLE_BYTES)
    return (
        df.repartition(cores, *partition_cols)
        if cores
        else df.hint("rebalance", *partition_cols)
    )


def estimate_num_tasks(spark: SparkSession, total_work: int, work_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``work_per_task``, with at least one task per core."""
    return max(ceil(total_work / work_per_task), spark.sparkContext.defaultParallelism)


def repartition_work_items(df: DataFrame) -> DataFrame:
    """Repartition rows that represent expensive work items, such as file names, regardless of input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
