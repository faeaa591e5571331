"""The command line: ``python -m tillhouse <command> --help`` describes each command."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import queries
from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators.report_parser import DEFAULT_LAYOUT, ReportLayout
from tillhouse.plans.batches import silver_to_gold
from tillhouse.plans.catalog import archive_objects
from tillhouse.plans.ingest import bronze_to_silver
from tillhouse.plans.masters import export_masters, import_masters
from tillhouse.plans.refresh import filter_objects, refresh
from tillhouse.session import get_session
from tillhouse.sources.folder import scan_folder
from tillhouse.sources.tables import SCHEMAS
from tillhouse.storage.lake import Lake
from tillhouse.streaming.handlers import make_file_merge_handler
from tillhouse.streaming.increments import read_parquet_stream, start

Options = argparse.Namespace


def _lake(spark: SparkSession, options: Options) -> Lake:
    settings = {
        name: getattr(options, name)
        for name in ("match_by_day", "branch_groups", "keep_replaced")
    }
    return Lake(spark, options.lake, **settings)


def _select_feeds(options: Options) -> list[Feed]:
    chosen = [feed for feed in FEEDS if options.feed in (None, feed.name)]
    return [feed.undeclared() for feed in chosen] if options.infer_types else chosen


def _layout(options: Options) -> ReportLayout:
    words = {
        "letterhead": options.letterhead,
        "contact_markers": options.contact_markers,
    }
    return replace(
        DEFAULT_LAYOUT,
        **{name: tuple(map(str.upper, given)) for name, given in words.items() if given}
    )


def _scan_raw_files(spark: SparkSession, options: Options) -> DataFrame:
    return filter_objects(
        scan_folder(spark, options.raw, _select_feeds(options), options.date),
        options.branches,
    )


def run_refresh(spark: SparkSession, options: Options) -> None:
    """Take raw files through silver into gold."""
    refresh(
        _lake(spark, options),
        _scan_raw_files(spark, options),
        _select_feeds(options),
        layout=_layout(options),
    )


def run_archive(spark: SparkSession, options: Options) -> None:
    """Add raw files to the append-only archive, before the next run overwrites them."""
    archive_objects(_lake(spark, options), _scan_raw_files(spark, options))


def run_silver(spark: SparkSession, options: Options) -> None:
    """Turn raw files into silver batches."""
    for feed in _select_feeds(options):
        bronze_to_silver(
            _lake(spark, options),
            feed,
            _scan_raw_files(spark, options),
            _layout(options),
        )


def run_gold(spark: SparkSession, options: Options) -> None:
    """Merge the silver batches of a date, or of a range of dates, into gold."""
    n_days = ((options.until or options.date) - options.date).days + 1
    for feed in _select_feeds(options):
        silver_to_gold(
            _lake(spark, options),
            feed,
            [options.date + timedelta(n) for n in range(n_days)],
        )


def run_history(spark: SparkSession, options: Options) -> None:
    """Start gold from a folder of master files, one per feed and branch."""
    report = import_masters(
        _lake(spark, options), options.masters, _select_feeds(options)
    )
    report.filter("status != 'imported'").select(
        "object_key", "status", "message"
    ).show(truncate=False)


def run_publish(spark: SparkSession, options: Options) -> None:
    """Write gold as master files, one per feed and branch, for tools that read those."""
    for feed in _select_feeds(options):
        export_masters(_lake(spark, options), feed, options.masters).show(
            truncate=False
        )


def run_undo(spark: SparkSession, options: Options) -> None:
    """Withdraw the snapshots of a period from gold, which --keep-replaced makes possible."""
    for feed in _select_feeds(options):
        replace(_lake(spark, options), keep_replaced=True).gold(feed).undo(
            options.start, options.end
        ).show()


def run_watch(spark: SparkSession, options: Options) -> None:
    """Keep gold current from a table of raw objects that keeps growing."""
    lake = _lake(spark, options)
    feeds = _select_feeds(options)
    objects = read_parquet_stream(
        spark, options.objects, SCHEMAS["bronze_objects"], options.files_per_increment
    )
    checkpoint = lake.checkpoint("_".join(feed.name for feed in feeds) + "_files")
    start(
        objects,
        make_file_merge_handler(lake, feeds, _layout(options)),
        checkpoint,
        options.every,
    ).awaitTermination()


def run_query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = queries.by_name()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root of the lake")
    lake.add_argument(
        "--feed", choices=[feed.name for feed in FEEDS], help="default: both"
    )
    lake.add_argument(
        "--match-by-day",
        action="store_true",
        help="replace days however their date is spelt",
    )
    lake.add_argument(
        "--branch-groups",
        type=int,
        default=Lake.branch_groups,
        help="partitions a day of new gold",
    )
    lake.add_argument(
        "--keep-replaced",
        action="store_true",
        help="save replaced days, so merges can be undone",
    )
    lake.add_argument(
        "--infer-types", action="store_true", help="type every column by its values"
    )
    layout = argparse.ArgumentParser(add_help=False)
    layout.add_argument(
        "--letterhead", nargs="+", help="words of the reports' letterhead"
    )
    layout.add_argument(
        "--contact-markers", nargs="+", help="what marks a phone number or an address"
    )
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument(
        "--raw", required=True, help="root of the folder tree of raw files"
    )
    raw.add_argument("--branches", help="comma-separated names; default: all")
    raw.add_argument("--date", type=date.fromisoformat, help="batch date; default: all")

    parser = argparse.ArgumentParser(prog="tillhouse")
    commands = parser.add_subparsers(required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("run_"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(run_refresh, lake, raw, layout)
    command(run_archive, lake, raw)
    command(run_silver, lake, raw, layout)
    gold = command(run_gold, lake)
    gold.add_argument(
        "--date", type=date.fromisoformat, required=True, help="batch date"
    )
    gold.add_argument(
        "--until", type=date.fromisoformat, help="last batch date of a range"
    )
    for run in (run_history, run_publish):
        command(run, lake).add_argument(
            "--masters", required=True, help="root of the master files"
        )
    undo = command(run_undo, lake)
    undo.add_argument(
        "--start",
        type=datetime.fromisoformat,
        required=True,
        help="first time of extraction",
    )
    undo.add_argument(
        "--end",
        type=datetime.fromisoformat,
        required=True,
        help="first time that stays",
    )
    watch = command(run_watch, lake, layout)
    watch.add_argument("--objects", required=True, help="Parquet folder of raw objects")
    watch.add_argument("--files-per-increment", type=int, default=1000)
    watch.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    query = command(run_query)
    query.add_argument("name", choices=sorted(queries.by_name()), metavar="name")
    query.add_argument("--tables", required=True, help="folder of input tables")
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; default: show its first rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.run(get_session(), options)


if __name__ == "__main__":
    main()
