"""Refresh pipeline: load raw files through silver into gold for all selected branches in one run."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.branches import branch_folder
from tillhouse.functions.keys import key_prefixes
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.report_parser import DEFAULT_LAYOUT, ReportLayout
from tillhouse.operators.sales import union_feeds
from tillhouse.plans.catalog import filter_dated_keys
from tillhouse.plans.ingest import write_silver
from tillhouse.plans.masters import skip_pending_branches
from tillhouse.plans.requests import parse_branch_list
from tillhouse.plans.resume import ResumableDecoder
from tillhouse.session import background
from tillhouse.storage.gold import MergeReport
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import staging

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails. Fix the cause and rerun the refresh to complete it."""

    def __init__(self, stage: str):
        super().__init__(f"the refresh stopped at the stage '{stage}'")
        self.stage = stage


@dataclass(frozen=True)
class RefreshReport:
    """The files read by a refresh and its merge results, keyed by feed."""

    files: Mapping[Feed, DataFrame]
    merges: Mapping[Feed, MergeReport]


@contextmanager
def _stage(name: str) -> Iterator[None]:
    log.info("starting the stage '%s'", name)
    try:
        yield
    except Exception as error:
        raise StageFailedError(name) from error


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since a chain of thousands would overflow the planner's stack."""
    middle = len(conditions) // 2
    return (
        _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
        if middle
        else conditions[0]
    )


def filter_objects(
    objects: DataFrame,
    branches: str | DataFrame | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Filter raw objects by branch and batch date. Passing None disables that filter.

    ``branches`` is either a comma-separated list of names (empty means the head branch) or a
    DataFrame with a ``filial`` column. The date and the names are pushed down to the scan, as
    partition filters for the archive and as object key filters otherwise.
    """
    if branches is None and batch_date is None:
        return objects
    key = F.col("object_key")
    is_archive = {"branch", "batch_date"} <= set(objects.columns)
    if batch_date is not None:
        objects = objects.filter(
            F.col("batch_date") == batch_date
            if is_archive
            else key.contains(f"_{batch_date}.")
        )
    if isinstance(branches, str):
        branches = parse_branch_list(objects.sparkSession, branches)
        slugs = [row.filial for row in branches.collect()]
        if is_archive:
            objects = objects.filter(
                F.col("branch").isin([branch_folder(F.lit(slug)) for slug in slugs])
            )
        else:
            objects = objects.filter(
                _balanced_or(
                    [
                        key.startswith(prefix)
                        for slug in slugs
                        for prefix in key_prefixes(slug)
                    ]
                )
            )
    filtered_objects = filter_dated_keys(objects)
    if batch_date is not None:
        filtered_objects = filtered_objects.filter(F.col("batch_date") == batch_date)
    if branches is not None:
        filtered_objects = join_null_safe(
            filtered_objects, branches.select("filial"), ["filial"], "left_semi"
        )
    return filtered_objects.select(objects.columns)


def refresh(
    lake: Lake,
    objects: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    branches: str | DataFrame | None = None,
    batch_date: date | None = None,
    layout: ReportLayout = DEFAULT_LAYOUT,
) -> RefreshReport:
    """Write each feed to silver, then merge each feed's files into gold.

    ``branches`` and ``batch_date`` filter the input files as in :func:`filter_objects`.

    Every valid version of a key is merged into gold, not just the one stored in silver, because a
    morning file can correct an earlier day that the evening file no longer contains. The first stage
    that fails raises :class:`StageFailedError`. Every stage is idempotent, and a restart on the same
    files reuses their decoded rows.
    """
    objects = skip_pending_branches(lake, filter_objects(objects, branches, batch_date))
    decoders = {
        feed: ResumableDecoder(lake, feed, objects, layout, feed is feeds[0])
        for feed in feeds
    }
    files, merges = {}, {}
    with staging(lake.spark) as stage_table, background(lake.spark) as submit:
        # Decoding does not modify any lake table, so the feeds can be decoded concurrently.
        delivery_futures = {
            feed: submit(decoder.delivery, stage_table)
            for feed, decoder in decoders.items()
        }
        try:
            for feed in feeds:
                with _stage(f"{feed.name} silver"):
                    files[feed] = write_silver(lake, delivery_futures[feed].result())
            for feed in feeds:
                with _stage(f"{feed.name} gold"):
                    merges[feed] = lake.gold(feed).merge(
                        delivery_futures[feed].result().snapshots
                    )
        except StageFailedError:
            for decoder in decoders.values():
                decoder.hand_over()
            raise
    return RefreshReport(files, merges)


def summarize_branch_outcomes(
    lake: Lake, report: RefreshReport, branches: DataFrame
) -> DataFrame:
    """Return the latest refresh's status, file count and row counts for each feed and requested ``filial``."""

    def summarize_feed(feed: Feed, files: DataFrame) -> DataFrame:
        valid_file_counts = files.groupBy("filial").agg(
            F.count_if(F.col("status") == "ok").alias("n_files")
        )
        changed_days = (
            report.merges[feed].days.filter("action != 'kept'").groupBy("filial")
        )
        change_counts = changed_days.agg(
            F.sum("rows_before").alias("rows_removed"),
            F.sum("rows_after").alias("rows_added"),
        )
        gold_counts = (
            lake.gold(feed)
            .read()
            .groupBy("filial")
            .agg(F.count("*").alias("rows_after"))
        )
        status = (
            F.when(F.isnull("n_files"), "missing")
            .when(F.col("n_files") > 0, "merged")
            .otherwise("unusable")
        )
        return (
            branches.select("filial")
            .distinct()
            .join(valid_file_counts, "filial", "left")
            .join(change_counts, "filial", "left")
            .join(gold_counts, "filial", "left")
            .withColumn("status", status)
            .fillna(0)
            .withColumn(
                "rows_before",
                F.col("rows_after") - F.col("rows_added") + F.col("rows_removed"),
            )
            .select(
                "filial",
                "status",
                "n_files",
                "rows_before",
                "rows_removed",
                "rows_added",
                "rows_after",
            )
        )

    return union_feeds(report.files, summarize_feed)
