"""Data lake layout and table accessors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feed
from tillhouse.operators.schemas import Schema
from tillhouse.session import background
from tillhouse.storage import files
from tillhouse.storage.bronze import RawFileArchive, CapturedReports
from tillhouse.storage.gold import GoldTable
from tillhouse.storage.replaced import ReplacedRowsArchive
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.silver import SilverTable


@dataclass(frozen=True)
class Lake:
    """A data lake rooted at any Hadoop-compatible path, such as ``s3a://bucket/sales``.

    ``layer_roots`` overrides the root of individual layers, as in ``{"gold": "s3a://gold-bucket"}``.
    ``match_by_day`` and ``branch_groups`` apply to the gold tables; see :class:`GoldTable`. With
    ``keep_replaced``, merges archive the versions they replace to support rollback.
    """

    spark: SparkSession
    root: str
    layer_roots: Mapping[str, str] = field(default_factory=dict)
    match_by_day: bool = False
    branch_groups: int = 4
    keep_replaced: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> "Lake":
        """Create an empty lake in the session's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "lake"), **settings)

    def path(self, layer: str, name: str) -> str:
        """Return the path of a table in ``bronze``, ``silver``, ``gold``, ``quarantine`` or ``audit``."""
        return self.layer_roots.get(layer, f"{self.root}/{layer}") + f"/{name}"

    @property
    def archive(self) -> RawFileArchive:
        return RawFileArchive(self.spark, self.path("bronze", "archive"))

    @property
    def captured_reports(self) -> CapturedReports:
        return CapturedReports(self.spark, self.path("bronze", "captured_reports"))

    def silver(self, feed: Feed) -> SilverTable:
        return SilverTable(self.spark, self.path("silver", feed.folder), feed)

    def gold(self, feed: Feed) -> GoldTable:
        return self.gold_table(feed.folder, feed.columns, feed.date_column)

    def gold_table(self, name: str, columns: Schema, date_column: str) -> GoldTable:
        path = self.path("gold", name)
        log_path = self.path("audit", f"merges/{name}")
        replaced_archive = (
            ReplacedRowsArchive(self.spark, self.path("audit", f"replaced/{name}"))
            if self.keep_replaced
            else None
        )
        return GoldTable(
            self.spark,
            path,
            log_path,
            columns,
            date_column,
            self.match_by_day,
            self.branch_groups,
            replaced_archive,
        )

    def with_history(self, history_by_feed: Mapping[Feed, DataFrame]) -> "Lake":
        """Initialize the gold tables of the given feeds from historical data."""
        with background(self.spark) as submit:
            for feed, history_df in history_by_feed.items():
                submit(self.gold(feed).load_history, history_df)
        return self

    def checkpoint(self, stream_name: str) -> str:
        return self.path("checkpoints", stream_name)

    def quarantine(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows to a quarantine table, skipping keys already present, and return the full table."""
        path = self.path("quarantine", name)
        files.append_new_rows(df, path, keys)
        return files.read_table(self.spark, path, dict(df.dtypes))

    def quarantined(self, name: str) -> DataFrame:
        """Read a quarantine table, such as ``files`` or ``report_lines``."""
        return self.spark.read.parquet(self.path("quarantine", name))

    def log(self, name: str, report_df: DataFrame) -> DataFrame:
        """Append a run's report to an audit log and return it. Report size scales with the data."""
        return files.append_run_log(self.spark, report_df, self.path("audit", name))

    def logged(self, name: str) -> DataFrame:
        """Read an audit log. Its ``run`` column sorts chronologically."""
        return self.spark.read.parquet(self.path("audit", name))
