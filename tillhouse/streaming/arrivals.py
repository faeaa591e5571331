"""Streaming metrics for files arriving in the raw bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.payloads import is_feed_format
from tillhouse.plans.catalog import with_object_metadata
from tillhouse.session import setting
from tillhouse.storage import files
from tillhouse.storage.lake import Lake
from tillhouse.streaming.increments import start

TABLE_NAME = "hourly_arrivals"
# The state is one row per feed and hour regardless of input volume, so a few state store partitions are enough.
STATE_PARTITIONS = 4
_METRIC_COLUMNS = ("n_files", "size_bytes", "n_wrong_format", "n_late")


def aggregate_hourly_arrivals(objects_df: DataFrame) -> DataFrame:
    """Count files, bytes, format mismatches and late uploads per feed and hour, for batch or streaming input."""
    return (
        with_object_metadata(objects_df)
        .filter(F.isnotnull("batch_date"))
        .groupBy("feed", F.window("modified_at", "1 hour"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.count_if(~is_feed_format(F.col("file_format"), F.col("feed"))).alias(
                "n_wrong_format"
            ),
            F.count_if(F.to_date("modified_at") > F.col("batch_date")).alias("n_late"),
        )
        .select("feed", F.col("window.start").alias("hour_start"), *_METRIC_COLUMNS)
    )


def start_arrivals_query(
    lake: Lake, objects_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start the query that updates the hourly metrics. It has no watermark, so late files are always counted."""

    def append_updates(updates_df: DataFrame, _: int) -> None:
        files.append(updates_df, lake.path("audit", TABLE_NAME))

    with setting(
        objects_df.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        return start(
            aggregate_hourly_arrivals(objects_df),
            append_updates,
            lake.checkpoint(TABLE_NAME),
            interval,
            output_mode="update",
        )


def read_hourly_arrivals(lake: Lake) -> DataFrame:
    """Read the latest metrics per feed and hour. They never decrease, so the maximum is the latest even after replays."""
    schema = {
        "feed": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    }
    metrics_df = files.read_table(lake.spark, lake.path("audit", TABLE_NAME), schema)
    return metrics_df.groupBy("feed", "hour_start").agg(
        *(F.max(name).alias(name) for name in _METRIC_COLUMNS)
    )
