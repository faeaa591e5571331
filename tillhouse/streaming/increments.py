"""Helpers for reading tables as streams and processing them in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.schemas import Schema, to_ddl
from tillhouse.sources.tables import SCHEMAS, load, table_path
from tillhouse.storage import files
from tillhouse.storage.scratch import new_scratch_path

MicroBatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_increment: int
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, reading each file once."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_increment
    )
    return reader.parquet(path, recursiveFileLookup=True)


def replay_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay an input table as several micro-batches to backfill a streaming job.

    A table with at least ``n_batches`` files is read in place. Otherwise its rows are first hash-partitioned,
    unchanged, into more files in scratch storage, because Spark cannot split a file across micro-batches.
    """
    path = table_path(data_dir, table_name)
    n_files = files.count_glob_matches(spark, f"{path}/*.parquet")
    if n_files < n_batches:
        source_df = load(spark, data_dir, table_name)
        path = new_scratch_path(spark, "replay")
        partitioned_df = source_df.withColumn(
            "share__no", F.pmod(F.hash(*source_df.columns), n_batches)
        )
        files.append(partitioned_df, path, ["share__no"])
        n_files = files.count_glob_matches(spark, f"{path}/*/*.parquet")
    return read_parquet_stream(
        spark, path, SCHEMAS[table_name], max(1, math.ceil(n_files / n_batches))
    )


def start(
    stream_df: DataFrame,
    handler: MicroBatchHandler,
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from ``checkpoint_path``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query runs indefinitely. Without one it stops after
    processing all available data. After a crash the last micro-batch is replayed with the same batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(handler).start()


def process_available(
    stream_df: DataFrame, handler: MicroBatchHandler, checkpoint_path: str
) -> None:
    """Process all data that has arrived since the checkpoint, blocking until done."""
    start(stream_df, handler, checkpoint_path).awaitTermination()
