"""Tests for distributing file decoding across Spark tasks."""

import random

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import functions as F

from tillhouse.sources.decoding import decode_files


def test_large_row_group_is_decoded_in_small_partitions(spark, tmp_path):
    # Use random bytes as synthetic payloads because they do not compress.
    rng = random.Random(0)
    n_files = 1200
    file_size = 1 << 16
    parquet.write_table(
        pa.table({"payload": [rng.randbytes(file_size) for _ in range(n_files)]}),
        tmp_path / "raw",
    )
    raw_df = spark.read.parquet(str(tmp_path / "raw")).withColumn(
        "object_key", F.lit("key")
    )

    decoded_df = decode_files(
        raw_df, lambda payload: [{"size": len(payload)}], {"size": "int"}
    )

    partition_sizes = [
        row[1]
        for row in decoded_df.groupBy(F.spark_partition_id()).sum("size").collect()
    ]
    assert (
        sum(partition_sizes) == n_files * file_size and max(partition_sizes) < 5 << 20
    )
    assert len(partition_sizes) % spark.sparkContext.defaultParallelism == 0
