"""Silver layer: one batch per branch and batch date, containing that day's latest extraction."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.functions.branches import branch_folder
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.partitioning import rebalance_for_write
from tillhouse.operators.schemas import (
    Schema,
    conform_to_schema,
    coalesce_variants_sql,
    quoted,
    drop_untyped_columns,
)
from tillhouse.session import setting
from tillhouse.storage import files
from tillhouse.storage.direct import ArrowFolder
from tillhouse.storage.notes import commit_state, read_latest_state
from tillhouse.storage.scratch import materialize
from tillhouse.storage.single_files import read_folders, write_by_key

BATCH_KEYS = ["filial", "batch_date"]
PARTITION_COLUMNS = ["branch", "batch_date"]
# A cleared batch is stored as one tombstone row: ``extracted_at`` is null and ``cleared_at`` is the extraction time.
BOOKKEEPING = {
    "filial": "string",
    "batch_date": "date",
    "extracted_at": "timestamp_ntz",
    "object_id": "bigint",
    "cleared_at": "timestamp_ntz",
    "branch": "string",
}
BATCH_FILE = "batch.snappy.parquet"

_KEY_COLUMN = "batch__key"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def _type_variant_columns(name: str, types: Sequence[str]) -> dict[str, str]:
    """Map a column's physical names to types. Each new type gets its own column, to avoid rewriting batches."""
    return {
        f"{name}__{column_type}" if i else name: column_type
        for i, column_type in enumerate(types)
    }


def _latest_version() -> Column:
    return F.max(F.struct(F.coalesce("extracted_at", "cleared_at"), "object_id"))


def _batch_folder() -> Column:
    """Build a batch's partition path relative to the table root, matching Spark's directory naming."""
    segments = {
        name: F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in PARTITION_COLUMNS
    }
    return F.concat_ws(
        "/",
        *(
            F.coalesce(segment, F.lit(files.partition_folder(name, None)))
            for name, segment in segments.items()
        ),
    )


@dataclass(frozen=True)
class SilverTable:
    """A feed's batches stored as Snappy Parquet, partitioned by branch and batch date.

    There are many small batches. On a mounted file system, Hadoop's per-file overhead dominates the write time,
    so tasks read and write each batch directly by path. Other storage backends use Spark's writer.
    """

    spark: SparkSession
    path: str
    feed: Feed

    def column_types(self) -> dict[str, list[str]]:
        """Return each column's type history, in first-seen order."""
        declared_schema = {
            **self.feed.columns,
            **BOOKKEEPING,
            self.feed.position_column: "int",
        }
        return {name: [dtype] for name, dtype in declared_schema.items()} | (
            read_latest_state(self.spark, self.path) or {}
        )

    def read(self, batch_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the batches for the given dates (default: all), casting each column to its widest recorded type."""
        return self._batches(batch_dates).drop("branch")

    def read_batch(self, branch: str, batch_date: date) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it does not exist."""
        return (
            self._batches([batch_date])
            .filter(F.col("branch") == branch_folder(F.lit(branch)))
            .drop("branch")
        )

    def overwrite(self, df: DataFrame, cleared_df: DataFrame | None = None) -> None:
        """Overwrite the batches present in ``df`` and write tombstones for those listed in ``cleared_df``.

        An incoming batch is skipped if the stored version is newer, by ``extracted_at`` and then ``object_id``.
        """
        types, write_schema = self.column_types(), drop_untyped_columns(
            BOOKKEEPING | dict(df.dtypes)
        )
        types |= {name: [] for name in df.columns if name not in types}
        df, physical_names = conform_to_schema(df, write_schema), []
        for name, column_type in write_schema.items():
            types[name] = list(dict.fromkeys([*types.get(name, ()), column_type]))
            physical_names.append(
                list(_type_variant_columns(name, types[name]))[
                    types[name].index(column_type)
                ]
            )
        if cleared_df is not None:
            tombstones_df = cleared_df.select(
                *BATCH_KEYS, "object_id", F.col("extracted_at").alias("cleared_at")
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        df, folder = (
            df.withColumn("branch", branch_folder("filial")),
            self._mounted_folder(),
        )
        has_other_files = False
        if files.exists(self.spark, self.path):
            existing_df = materialize(self._held_batches(df, folder))
            stale_keys_df = (
                existing_df.filter("stored > offered").select(BATCH_KEYS).dropna()
            )
            df = join_null_safe(
                df, broadcast_if_small(stale_keys_df), BATCH_KEYS, "left_anti"
            )
            has_other_files = not existing_df.filter("has_other_files").isEmpty()
        df = df.toDF(*physical_names)
        commit_state(self.spark, self.path, types)
        # A direct write would add a file alongside existing Spark part files instead of replacing them.
        if folder is None or has_other_files:
            files.overwrite_partitions(
                rebalance_for_write(df, PARTITION_COLUMNS), self.path, PARTITION_COLUMNS
            )
        else:
            keyed_df = df.withColumn(
                _KEY_COLUMN, F.concat(_batch_folder(), F.lit(f"/{BATCH_FILE}"))
            )
            write_by_key(keyed_df, folder, _KEY_COLUMN).count()
            self.spark.catalog.refreshByPath(self.path)

    def _mounted_folder(self) -> ArrowFolder | None:
        uri = files.qualify_path(self.spark, self.path)
        return ArrowFolder(uri) if uri.startswith("file:") else None

    def _stored(self, schema: Schema, batch_dates: Sequence[date] | None) -> DataFrame:
        path_glob = (
            None
            if batch_dates is None
            else f"branch=*/{files.partition_glob('batch_date', batch_dates)}"
        )
        # Cap listing parallelism; otherwise Spark launches one task per directory.
        with setting(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism,
        ):
            return files.read_table(self.spark, self.path, schema, path_glob)

    def _batches(self, batch_dates: Sequence[date] | None) -> DataFrame:
        columns = {
            name: _type_variant_columns(name, types)
            for name, types in self.column_types().items()
        }
        df = self._stored(
            dict(
                variant for variants in columns.values() for variant in variants.items()
            ),
            batch_dates,
        )
        df = df.selectExpr(
            *(
                f"{coalesce_variants_sql(variants)} AS {quoted(name)}"
                for name, variants in columns.items()
            )
        )
        return df.filter(F.isnotnull("extracted_at")).drop("cleared_at")

    def _held_batches(self, df: DataFrame, folder: ArrowFolder | None) -> DataFrame:
        """Return the incoming version, stored version and ``has_other_files`` for batches in ``df`` that already exist."""
        incoming_df = df.groupBy(*BATCH_KEYS, "branch").agg(
            _latest_version().alias("offered")
        )
        if folder is None:
            stored_df = self._stored(
                BOOKKEEPING, df.agg(F.collect_set("batch_date")).first()[0]
            )
            versions_df = stored_df.groupBy(BATCH_KEYS).agg(
                _latest_version().alias("stored"), F.lit(True).alias("has_other_files")
            )
            return incoming_df.join(versions_df, BATCH_KEYS)
        columns = {
            name: BOOKKEEPING[name]
            for name in ("extracted_at", "cleared_at", "object_id")
        }
        stored_df = read_folders(
            incoming_df.select(*BATCH_KEYS, _batch_folder().alias(_KEY_COLUMN)),
            folder,
            _KEY_COLUMN,
            columns,
        )
        has_other_files = F.bool_or(F.col("file_name") != BATCH_FILE).alias(
            "has_other_files"
        )
        return join_null_safe(
            incoming_df,
            stored_df.groupBy(BATCH_KEYS).agg(
                _latest_version().alias("stored"), has_other_files
            ),
            BATCH_KEYS,
        )
