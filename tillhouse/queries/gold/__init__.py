"""Queries that merge into the gold layer."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.quality import compute_gold_totals
from tillhouse.analytics.values import value_counts
from tillhouse.feeds import DETAIL, FEEDS, SELLER, Feed
from tillhouse.functions.branches import DEFAULT_BRANCH
from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.sales import union_feeds
from tillhouse.operators.snapshots import get_latest_rows, replace_days
from tillhouse.plans.batches import (
    backfill,
    merge_batches,
    save_replaced_rows,
    silver_to_gold,
    store_batches,
)
from tillhouse.plans.capture import capture_reports
from tillhouse.plans.masters import export_masters, import_masters
from tillhouse.plans.refresh import summarize_branch_outcomes, refresh
from tillhouse.plans.requests import explode_run_branches
from tillhouse.queries.silver import MAIN_DETAIL_COLUMNS
from tillhouse.sources.tables import load, load_batches, load_masters
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import new_scratch_path


def _build_merged_gold(
    spark: SparkSession, data_dir: str, feed: Feed, match_by_day: bool = False
) -> DataFrame:
    lake = Lake.scratch(spark, match_by_day=match_by_day)
    lake.gold(feed).load_history(load(spark, data_dir, f"{feed.name}_master"))
    merge_batches(lake, feed, load(spark, data_dir, f"{feed.name}_batches"))
    return lake.gold(feed).read()


def detail_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail gold table after merging batches that add a column and widen types."""
    return _build_merged_gold(spark, data_dir, DETAIL).select(*DETAIL.columns)


def seller_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller gold table after merging the batches. Each re-sent date replaces its earlier version."""
    return _build_merged_gold(spark, data_dir, SELLER).select(*SELLER.columns)


def detail_gold_merge_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily detail gold totals, merging on calendar day so that a new date format creates no duplicates."""
    gold = _build_merged_gold(spark, data_dir, DETAIL, match_by_day=True)
    return compute_gold_totals(DETAIL, gold, ["filial", "sale_date"]).drop("object_id")


def detail_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview merging only each branch's latest snapshot into the detail gold table, without writing."""
    latest_snapshots = get_latest_rows(
        load(spark, data_dir, "detail_batches"), ["filial"]
    )
    merged = replace_days(
        load(spark, data_dir, "detail_master"), latest_snapshots, DETAIL.day_key
    )
    return merged.select(*DETAIL.columns, "extracted_at")


def seller_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seller gold table from silver, which holds each day's latest run, and return daily totals."""
    lake = Lake.scratch(spark).with_history(
        {SELLER: load(spark, data_dir, "seller_master")}
    )
    store_batches(lake, SELLER, load(spark, data_dir, "seller_batches"))
    silver_to_gold(lake, SELLER)
    return compute_gold_totals(SELLER, lake.gold(SELLER).read(), SELLER.day_key).drop(
        "object_id"
    )


def captured_reports_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seller feed end to end, from web responses through bronze and silver to a new gold table."""
    lake = Lake.scratch(spark)
    capture_reports(lake, load(spark, data_dir, "captured_responses"))
    refresh(lake, lake.captured_reports.as_objects(), feeds=[SELLER])
    return (
        lake.gold(SELLER)
        .read()
        .select(*SELLER.columns, F.col("snapshot.object_id").alias("response_id"))
    )


def gold_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller gold table from snapshots alone and return its rows with their extraction timestamps."""
    lake = Lake.scratch(spark)
    merge_batches(lake, SELLER, load(spark, data_dir, "seller_batches"))
    return lake.gold(SELLER).read().select(*SELLER.columns, "snapshot.extracted_at")


def gold_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 4),
    last: date = date(2024, 3, 6),
) -> DataFrame:
    """Build the seller gold table without a range of batch dates, backfill them and report each day's outcome."""
    lake = Lake.scratch(spark).with_history(
        {SELLER: load(spark, data_dir, "seller_master")}
    )
    batches = load(spark, data_dir, "seller_batches")
    merge_batches(
        lake, SELLER, batches.filter(~F.col("batch_date").between(first, last))
    )
    backfill_days = backfill(lake, SELLER, batches, first, last).days.drop("rows_after")
    gold_counts = (
        lake.gold(SELLER)
        .read()
        .groupBy(SELLER.day_key)
        .agg(F.count("*").alias("rows_after"))
    )
    return backfill_days.join(gold_counts, SELLER.day_key)


def gold_replaced_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the detail history rows that the batches will replace, so that a bad re-send can be rolled back."""
    history = load(spark, data_dir, "detail_master")
    batches = load(spark, data_dir, "detail_batches")
    replaced_rows = save_replaced_rows(Lake.scratch(spark), DETAIL, history, batches)
    return replaced_rows.select(
        "filial",
        "data",
        "n_venda",
        "c_digo",
        "descri_o",
        "qtd",
        "valor_r",
        "replaced_at",
    )


def refresh_all_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both feeds for all branches from their raw files and return gold totals by branch and date."""
    lake = Lake.scratch(spark).with_history(load_masters(spark, data_dir))
    refresh(lake, load(spark, data_dir, "bronze_objects"))

    def compute_daily_totals(feed: Feed, gold: DataFrame) -> DataFrame:
        return compute_gold_totals(feed, gold, feed.day_key).withColumnRenamed(
            feed.date_column, "date_text"
        )

    return union_feeds(
        {feed: lake.gold(feed).read() for feed in FEEDS}, compute_daily_totals
    ).drop("extracted_at")


def refresh_requested_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest batch date for the branches its runs request, and report outcomes per feed and branch."""
    runs = load(spark, data_dir, "refresh_runs").withColumn(
        "batch_date", F.to_date("started_at")
    )
    batch_date = runs.agg(F.max("batch_date")).first()[0]
    branches = (
        explode_run_branches(runs.filter(F.col("batch_date") == batch_date))
        .select("filial")
        .distinct()
    )
    lake = Lake.scratch(spark).with_history(load_masters(spark, data_dir))
    report = refresh(
        lake,
        load(spark, data_dir, "bronze_objects"),
        branches=branches,
        batch_date=batch_date,
    )
    outcomes = summarize_branch_outcomes(lake, report, branches)
    return outcomes.select(
        "feed",
        "filial",
        F.lit(batch_date).cast("date").alias("batch_date"),
        *outcomes.columns[2:],
    )


def refresh_detail_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the default branch's detail feed and return that branch's gold rows."""
    lake = Lake.scratch(spark).with_history(
        {DETAIL: load(spark, data_dir, "detail_master")}
    )
    refresh(
        lake,
        load(spark, data_dir, "bronze_objects"),
        feeds=[DETAIL],
        branches=DEFAULT_BRANCH,
    )
    return (
        lake.gold(DETAIL)
        .read_branch(DEFAULT_BRANCH)
        .select(*MAIN_DETAIL_COLUMNS, "filial")
    )


def gold_branch_read(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (DEFAULT_BRANCH, "01", "São Brisal - 2"),
) -> DataFrame:
    """Read the detail history of each named branch without scanning the other branch groups."""
    gold = (
        Lake.scratch(spark)
        .with_history({DETAIL: load(spark, data_dir, "detail_master")})
        .gold(DETAIL)
    )
    return (
        reduce(DataFrame.union, map(gold.read_branch, names))
        .select(*DETAIL.columns)
        .drop("canal")
    )


def gold_undo_resend(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 5, 12),
    end: datetime = datetime(2024, 3, 7),
) -> DataFrame:
    """Merge, roll back and replay a period's snapshots, then return detail gold with ``restored`` days flagged."""
    lake = Lake.scratch(spark, keep_replaced=True).with_history(
        {DETAIL: load(spark, data_dir, "detail_master")}
    )
    batches = load(spark, data_dir, "detail_batches")
    extracted_at = F.col("extracted_at")
    merge_batches(lake, DETAIL, batches)
    restored_days = (
        lake.gold(DETAIL).undo(start, end).withColumn("restored", F.lit(True))
    )
    merge_batches(
        lake,
        DETAIL,
        batches.filter(
            (extracted_at >= timestamp_ntz_lit(start))
            & (extracted_at < timestamp_ntz_lit(end))
        ),
    )
    gold = join_null_safe(
        lake.gold(DETAIL).read(),
        broadcast_if_small(restored_days),
        DETAIL.day_key,
        "left",
    )
    return gold.select(*DETAIL.columns, F.isnotnull("restored").alias("restored"))


def master_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed gold from another lake's master files and return value counts. An unreadable file yields a row of nulls."""
    lake = Lake.scratch(spark)
    feeds = [feed.undeclared() for feed in FEEDS]
    report = import_masters(lake, load(spark, data_dir, "master_files"), feeds)
    counts = union_feeds(
        {feed: lake.gold(feed).read() for feed in feeds},
        lambda _, gold: value_counts(gold),
    )
    return counts.unionByName(
        report.filter("status = 'unreadable'").select("feed", "filial"),
        allowMissingColumns=True,
    )


def detail_load_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh imported detail history from workbooks with a fully inferred schema and return gold value counts."""
    lake = Lake.scratch(spark)
    feed = DETAIL.undeclared()
    import_masters(lake, load(spark, data_dir, "master_files"), [feed])
    refresh(lake, load(spark, data_dir, "bronze_objects"), [feed])
    return value_counts(lake.gold(feed).read())


def master_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feed's merged history as one file per branch and return each file's control totals."""
    lake = Lake.scratch(spark).with_history(load_masters(spark, data_dir))
    root = new_scratch_path(spark, "masters")

    def merge_and_export(feed: Feed, batches: DataFrame) -> DataFrame:
        merge_batches(lake, feed, batches)
        return export_masters(lake, feed, root)

    return union_feeds(load_batches(spark, data_dir), merge_and_export)
