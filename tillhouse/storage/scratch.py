"""Scratch storage that survives executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import files

Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as a temporary Parquet table.

    Unlike a checkpoint, a staged table supports column pruning and gives Spark accurate size
    statistics for choosing a join strategy. The staging folder is deleted on exit.
    """
    staging_path = new_scratch_path(spark, "staging")
    try:
        yield lambda df: files.create(spark, df, f"{staging_path}/{uuid.uuid4().hex}")
    finally:
        file_system, path = files.get_fs_and_path(spark, staging_path)
        file_system.delete(path, True)
