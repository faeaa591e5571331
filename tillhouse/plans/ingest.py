"""Bronze to silver: parse raw files for any number of branches and days into rows."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import SELLER, Feed
from tillhouse.functions.cells import (
    cell_type,
    cell_value,
    cell_select_exprs,
    common_type,
    unselected_columns,
    pack_cells,
    column_indices,
)
from tillhouse.functions.page_layout import normalize_column_gaps
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.report_parser import DEFAULT_LAYOUT, ReportLayout, parse_sales
from tillhouse.operators.schemas import conform_to_schema, drop_untyped_columns
from tillhouse.operators.sheets import OVERFLOW_COLUMN, collect_schema
from tillhouse.plans.catalog import get_latest_object_ids
from tillhouse.plans.validation import decode_and_validate, quarantine_files
from tillhouse.session import background
from tillhouse.sources.workbooks import extract_body_rows
from tillhouse.storage import gold, silver
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import Stage, staging

LINEAGE_COLUMNS = ["filial", "batch_date", "extracted_at", "object_id"]
# Holds the raw text of cells that do not match their column's declared type, as a JSON object.
RESCUED_CELLS_COLUMN = "misfit_cells"
# Prefix for source columns whose names collide with a reserved lake column, such as ``filial``.
SOURCE_COLUMN_PREFIX = "sheet__"
_RESERVED_COLUMNS = {
    *gold.METADATA_COLUMNS,
    *silver.BOOKKEEPING,
    RESCUED_CELLS_COLUMN,
    "row_no",
}


@dataclass(frozen=True)
class Delivery:
    """A set of raw files from one feed, with their validation results and the rows of every valid version."""

    feed: Feed
    files: DataFrame
    rows: DataFrame

    @property
    def snapshots(self) -> DataFrame:
        return to_file_snapshots(self.feed, self.rows)


def to_file_snapshots(feed: Feed, rows: DataFrame) -> DataFrame:
    """Convert silver rows to the input format of the gold merge, with one snapshot per file."""
    lineage_columns = ["batch_date", "extracted_at", "object_id", feed.position_column]
    return rows.withColumn("snapshot", gold.snapshot_from_file()).drop(*lineage_columns)


def to_stored_column_name(name: str) -> str:
    """Return the stored name of a source column, adding a prefix if the name is reserved."""
    return SOURCE_COLUMN_PREFIX + name if name in _RESERVED_COLUMNS else name


def _with_file_metadata(parts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join file parts to per-file metadata on ``object_id``."""
    return join_null_safe(parts, broadcast_if_small(metadata), ["object_id"])


def _infer_undeclared_columns(
    parts: DataFrame, headers: DataFrame, declared_columns: Collection[str]
) -> DataFrame:
    """Return each undeclared ``column_name`` with its inferred ``column_type`` and ``n_workbooks``."""
    # Consider only the used column indices, so the blank cells before an isolated value do not become columns.
    undeclared = headers.select(
        "object_id",
        unselected_columns(declared_columns, F.col("names"), F.col("used")).alias(
            "others"
        ),
    )
    columns = _with_file_metadata(parts, undeclared.filter("size(others) > 0")).select(
        "part_no", "body", F.inline("others")
    )
    column_cells = F.transform("body", lambda row: F.get(row, "place"))
    cells = columns.select(
        "name", "part_no", F.posexplode_outer(column_cells).alias("n", "cell")
    )
    return cells.groupBy(F.col("name").alias("column_name")).agg(
        common_type(F.collect_set(cell_type("cell"))).alias("column_type"),
        F.count_if(F.expr("part_no = 0 AND nvl(n, 0) = 0")).alias("n_workbooks"),
    )


def _parse_workbook_rows(
    feed: Feed, parts: DataFrame, headers: DataFrame, known_columns: Collection[str]
) -> DataFrame:
    declared_schema = {
        name: column_type
        for name, column_type in feed.columns.items()
        if name not in LINEAGE_COLUMNS
    }
    known_columns = {
        name.removeprefix(SOURCE_COLUMN_PREFIX)
        for name in known_columns
        if name not in _RESERVED_COLUMNS
    } | {feed.date_column}
    schema = declared_schema | collect_schema(
        _infer_undeclared_columns(parts, headers, declared_schema), known_columns
    )
    stored_schema = {
        to_stored_column_name(name): column_type for name, column_type in schema.items()
    }

    names = F.col("names")
    index_exprs = column_indices(schema, names).alias("places"), unselected_columns(
        schema, names, F.col("used")
    ).alias("others")
    rows = extract_body_rows(
        _with_file_metadata(parts, headers.select("object_id", *index_exprs))
    )
    rows = rows.withColumn(OVERFLOW_COLUMN, pack_cells("others"))
    cells = rows.selectExpr(
        *cell_select_exprs("places", stored_schema),
        *LINEAGE_COLUMNS,
        feed.position_column,
        OVERFLOW_COLUMN
    )
    values = {
        name: F.lit(None) if column_type == "void" else cell_value(name, column_type)
        for name, column_type in stored_schema.items()
    }
    rescued_cells = [
        F.when(F.isnull(values[name]), cell_value(name, "string")).alias(name)
        for name, column_type in declared_schema.items()
        if column_type != "string"
    ]
    if rescued_cells:
        values[RESCUED_CELLS_COLUMN] = F.when(
            F.isnotnull(F.coalesce(*rescued_cells)), F.to_json(F.struct(rescued_cells))
        )
    return cells.withColumns(values)


def _parse_report_rows(feed: Feed, parts: DataFrame, layout: ReportLayout) -> DataFrame:
    pages = parts.select(
        *LINEAGE_COLUMNS,
        "page_no",
        normalize_column_gaps("page_text").alias("page_text")
    )
    columns = dict.fromkeys([*feed.columns, *LINEAGE_COLUMNS, feed.position_column])
    return parse_sales(pages, ["object_id"], layout).select(*columns)


def read_delivery(
    feed: Feed,
    objects: DataFrame,
    stage_table: Stage,
    layout: ReportLayout = DEFAULT_LAYOUT,
    known_columns: Collection[str] = (),
    include_unrecognized: bool = True,
    current_only: bool = False,
) -> Delivery:
    """Decode and validate a feed's files once, and parse the valid ones into rows.

    With ``current_only``, only the latest valid version of each key is parsed. ``known_columns`` are
    the target table's existing columns. The result is usable only while the staging tables created by
    ``stage_table`` exist.
    """
    parts = stage_table(decode_and_validate(objects, feed, include_unrecognized))
    files = parts.filter("part_no = 0")
    valid_files = files.filter("status = 'ok'")
    valid_parts = parts.filter("status = 'ok'").withColumnRenamed(
        "modified_at", "extracted_at"
    )
    if current_only:
        valid_files = valid_files.join(
            get_latest_object_ids(valid_files), "object_id", "left_semi"
        )
    if feed.name == SELLER.name:
        rows = _parse_report_rows(
            feed,
            (
                _with_file_metadata(valid_parts, valid_files.select("object_id"))
                if current_only
                else valid_parts
            ),
            layout,
        )
    else:
        rows = _parse_workbook_rows(
            feed,
            valid_parts,
            stage_table(valid_files.select("object_id", "names", "used")),
            known_columns,
        )
    schema = dict(rows.dtypes)
    return Delivery(
        feed,
        files,
        conform_to_schema(
            stage_table(conform_to_schema(rows, drop_untyped_columns(schema))), schema
        ),
    )


def write_silver(lake: Lake, delivery: Delivery) -> DataFrame:
    """Write each key's latest valid version as its silver batch, and quarantine the invalid files.

    A file with no rows clears its batch, and a file older than the stored batch is ignored. Logs and
    returns the files with their ``status``, ``n_rows`` and ``is_current`` flag.
    """
    files = delivery.files.select(
        "object_id", "object_key", "modified_at", "feed", *silver.BATCH_KEYS, "status"
    )
    latest_ids = get_latest_object_ids(files.filter("status = 'ok'")).withColumn(
        "is_current", F.lit(True)
    )
    row_counts = delivery.rows.groupBy("object_id").agg(F.count("*").alias("n_rows"))
    report = files.join(latest_ids, "object_id", "left").join(
        row_counts, "object_id", "left"
    )
    with background(lake.spark) as submit:
        submit(quarantine_files, lake, delivery.files)
        report = lake.log(
            "files_read", report.fillna({"is_current": False, "n_rows": 0})
        )
        batches = report.filter("is_current")
        rows = join_null_safe(
            delivery.rows, batches.select("object_id"), ["object_id"], "left_semi"
        )
        empty_batches = batches.filter("n_rows = 0").withColumnRenamed(
            "modified_at", "extracted_at"
        )
        lake.silver(delivery.feed).overwrite(rows, empty_batches)
    return report


def bronze_to_silver(
    lake: Lake, feed: Feed, objects: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Ingest a feed's raw files into silver batches. Return the report from :func:`write_silver`."""
    with staging(lake.spark) as stage_table:
        known_columns = lake.silver(feed).column_types()
        return write_silver(
            lake,
            read_delivery(
                feed, objects, stage_table, layout, known_columns, current_only=True
            ),
        )
