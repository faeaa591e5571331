"""Checkpoint the decoded files of a failed refresh so that the next refresh can skip decoding them.

Checkpoints are stored in shared scratch space. Each is restored at most once, and only if the input files and
settings are identical. If the checkpoint is missing or does not match, the files are decoded as usual.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.operators.report_parser import ReportLayout
from tillhouse.operators.schemas import conform_to_schema, drop_untyped_columns
from tillhouse.plans.ingest import Delivery, read_delivery
from tillhouse.plans.validation import VALIDATION_COLUMNS, filter_feed_files
from tillhouse.storage import files
from tillhouse.storage.lake import Lake
from tillhouse.storage.notes import commit_state, read_latest_state
from tillhouse.storage.scratch import Stage, new_scratch_path
from tillhouse.storage.silver import BATCH_KEYS

log = logging.getLogger(__name__)

_DIGEST_COLUMN = "file__digest"


class ResumableDecoder:
    """Decodes one feed's files during a refresh, resuming from a checkpoint when possible."""

    def __init__(
        self,
        lake: Lake,
        feed: Feed,
        objects: DataFrame,
        layout: ReportLayout,
        include_unmatched: bool,
    ):
        self._lake = lake
        self._feed = feed
        self._layout = layout
        self._with_strays = include_unmatched
        self._objects = objects.withColumn(
            _DIGEST_COLUMN,
            F.xxhash64("object_id", "object_key", "modified_at", "payload"),
        )
        self._notes = lake.path("audit", f"stopped_refreshes/{feed.folder}")
        self._decoded: Delivery | None = None

    def delivery(self, stage: Stage) -> Delivery:
        """Return the feed's decoded files from a checkpoint, falling back to :func:`read_delivery`."""
        try:
            if restored := self._take_over():
                return restored
        except Exception:
            log.warning(
                "what a stopped refresh decoded for %s is unreadable",
                self._feed.name,
                exc_info=True,
            )
        known_types = self._lake.silver(self._feed).column_types()
        self._decoded = read_delivery(
            self._feed,
            self._objects,
            stage,
            self._layout,
            known_types,
            self._with_strays,
        )
        return self._decoded

    def hand_over(self) -> None:
        """Checkpoint the decoded files. Errors are only logged, to avoid masking the original refresh failure."""
        if self._decoded is None:
            return
        spark = self._lake.spark
        try:
            checked_files = self._decoded.files.select(
                *VALIDATION_COLUMNS, "feed", *BATCH_KEYS, "payload", _DIGEST_COLUMN
            )
            checkpoint_dir = new_scratch_path(spark, "decoded")
            tables = {}
            for name, df in {
                "files": checked_files,
                "rows": self._decoded.rows,
            }.items():
                schema, path = dict(df.dtypes), f"{checkpoint_dir}/{name}"
                written_df = files.create(
                    spark, conform_to_schema(df, drop_untyped_columns(schema)), path
                )
                tables[name] = {
                    "path": path,
                    "schema": schema,
                    "n_rows": written_df.count(),
                }
            commit_state(
                spark,
                self._notes,
                {"input": self._describe(checked_files), "tables": tables},
            )
        except Exception:
            log.warning(
                "could not keep the decoded files of %s", self._feed.name, exc_info=True
            )

    def _take_over(self) -> Delivery | None:
        spark = self._lake.spark
        if not (checkpoint := read_latest_state(spark, self._notes)):
            return None
        commit_state(spark, self._notes, {})
        if checkpoint["input"] != self._describe(
            filter_feed_files(self._objects, self._feed, self._with_strays)
        ):
            return None
        tables = {}
        for name, metadata in checkpoint["tables"].items():
            df = files.read_required_table(
                spark, metadata["path"], drop_untyped_columns(metadata["schema"])
            )
            if df.count() != metadata["n_rows"]:
                return None
            tables[name] = conform_to_schema(df, metadata["schema"])
        return Delivery(self._feed, **tables)

    def _describe(self, raw_files: DataFrame) -> dict:
        """Return a fingerprint of all input files and settings that the decoded rows depend on."""
        n_files, digest = raw_files.agg(
            F.count("*"), F.sum(F.col(_DIGEST_COLUMN).cast("decimal(38,0)"))
        ).first()
        feed = self._feed
        return {
            "n_files": n_files,
            "digest": str(digest),
            "layout": repr(self._layout),
            "feed": repr(
                (feed.name, dict(feed.columns), feed.date_column, feed.position_column)
            ),
            "known_columns": sorted(self._lake.silver(feed).column_types()),
        }
