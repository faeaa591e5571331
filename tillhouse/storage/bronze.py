"""Bronze layer: unmodified raw payloads, partitioned by feed, branch and batch date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.branches import branch_folder
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.partitioning import rebalance_for_write
from tillhouse.storage import files
from tillhouse.storage.scratch import staging

LOCATION_COLUMNS = {"feed": "string", "filial": "string", "batch_date": "date"}
PARTITION_COLUMNS = ["feed", "branch", "batch_date"]


def _cluster_by_partition(df: DataFrame) -> DataFrame:
    return rebalance_for_write(
        df.withColumn("branch", branch_folder("filial")), PARTITION_COLUMNS
    )


@dataclass(frozen=True)
class RawFileArchive:
    """Append-only archive of every raw file version, readable by any job that accepts raw objects."""

    spark: SparkSession
    path: str

    DOCUMENT = ["object_key", "modified_at"]
    SCHEMA = {
        "object_id": "bigint",
        "object_key": "string",
        "modified_at": "timestamp_ntz",
        "payload": "binary",
        **LOCATION_COLUMNS,
    }

    def read(self, batch_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the given batch dates (all by default). Filtering on ``branch`` also prunes partitions."""
        partition_glob = (
            None
            if batch_dates is None
            else f"feed=*/branch=*/{files.partition_glob('batch_date', batch_dates)}"
        )
        return files.read_table(
            self.spark, self.path, self.SCHEMA | {"branch": "string"}, partition_glob
        )

    def new_ids(self, objects_df: DataFrame) -> DataFrame:
        """Return the highest ``object_id`` of each unarchived document. Only the input's batch dates are scanned."""
        documents_df = objects_df.groupBy(self.DOCUMENT).agg(
            F.max("object_id").alias("object_id")
        )
        if files.exists(self.spark, self.path):
            stored_df = self.read(
                objects_df.agg(F.collect_set("batch_date")).first()[0]
            )
            documents_df = documents_df.join(
                stored_df.select(self.DOCUMENT), self.DOCUMENT, "left_anti"
            )
        return documents_df.select("object_id")

    def add(self, objects_df: DataFrame) -> None:
        """Append new documents. Deduplication uses only keys, to avoid shuffling payloads before the write."""
        new_df = objects_df.join(
            broadcast_if_small(self.new_ids(objects_df)), "object_id", "left_semi"
        )
        files.append(
            _cluster_by_partition(new_df.select(*self.SCHEMA)),
            self.path,
            PARTITION_COLUMNS,
        )


@dataclass(frozen=True)
class CapturedReports:
    """Table holding the earliest PDF response for each extraction."""

    spark: SparkSession
    path: str

    SCHEMA = {
        "extraction_id": "bigint",
        "response_id": "bigint",
        "received_at": "timestamp_ntz",
        "object_key": "string",
        "payload": "binary",
        **LOCATION_COLUMNS,
    }

    def read(self) -> DataFrame:
        return files.read_table(self.spark, self.path, self.SCHEMA).filter(
            F.isnotnull("extraction_id")
        )

    def as_objects(self) -> DataFrame:
        """Return the stored reports as raw objects, for use as input to a refresh."""
        column_mapping = {"response_id": "object_id", "received_at": "modified_at"}
        return (
            self.read()
            .withColumnsRenamed(column_mapping)
            .select("object_id", "object_key", "modified_at", "payload")
        )

    def offer(self, reports_df: DataFrame) -> None:
        """Upsert the earliest report for each extraction, unless the stored one is at least as early.

        A late-arriving report can replace one stored under a different batch date. Only partitions
        that gain or lose a report are rewritten.
        """
        arrival_order = F.struct("received_at", "response_id")
        earliest_df = reports_df.groupBy("extraction_id").agg(
            F.min_by(F.struct(*self.SCHEMA), arrival_order).alias("report")
        )
        stored_df = self.read()
        stored_metadata_df = stored_df.select(
            "extraction_id",
            arrival_order.alias("rival_arrival"),
            F.struct(*LOCATION_COLUMNS).alias("rival"),
        )
        with staging(self.spark) as stage:
            upserts_df = stage(
                earliest_df.select("report.*")
                .join(stored_metadata_df, "extraction_id", "left")
                .filter(F.isnull("rival") | (arrival_order < F.col("rival_arrival")))
            )
            old_partitions_df = (
                upserts_df.filter(F.isnotnull("rival")).select("rival.*").distinct()
            )
            affected_partitions_df = (
                upserts_df.select(*LOCATION_COLUMNS).union(old_partitions_df).distinct()
            )
            partition_rows_df = join_null_safe(
                stored_df, affected_partitions_df, LOCATION_COLUMNS, "left_semi"
            )
            unchanged_df = partition_rows_df.join(
                upserts_df.select("extraction_id"), "extraction_id", "left_anti"
            )
            # Dynamic overwrite skips partitions with no rows, so add a null placeholder to any that lost a report.
            output_df = (
                upserts_df.select(*self.SCHEMA)
                .unionByName(unchanged_df)
                .unionByName(old_partitions_df, allowMissingColumns=True)
            )
            files.overwrite_partitions(
                _cluster_by_partition(output_df), self.path, PARTITION_COLUMNS
            )
