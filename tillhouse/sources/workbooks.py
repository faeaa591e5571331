"""Read Excel workbooks from any DataFrame of files with a ``payload`` column."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import CELL_SCHEMA, cell_value, column_names
from tillhouse.functions.payloads import SIGNATURES
from tillhouse.session import ship_with_tasks
from tillhouse.sources.decoding import decode_files
from tillhouse.sources.formats.biff import first_sheet_cells as biff_cells
from tillhouse.sources.formats.ooxml import first_sheet_cells as ooxml_cells

ship_with_tasks(__name__)

# Excel's worksheet size limits.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# Keep parts small because Parquet readers load thousands of them per batch.
ROWS_PER_PART = 64


def _iter_sheet_parts(payload: bytes) -> Iterator[dict]:
    read_cells = biff_cells if payload.startswith(SIGNATURES["biff"]) else ooxml_cells
    grid = defaultdict(dict)
    empty_cell = ("empty", None)
    for row_no, col_no, cell in read_cells(payload):
        grid[row_no][col_no] = cell
    if not grid:
        return
    used_columns = sorted(set().union(*grid.values()))
    height = max(grid) + 1
    width = used_columns[-1] + 1
    if height > MAX_ROWS or width > MAX_COLUMNS:
        raise ValueError("a cell lies outside the sheet")

    def to_dense_row(row: dict, length: int) -> list:
        return [row.get(col_no, empty_cell) for col_no in range(length)]

    header_fields = {"header": to_dense_row(grid[0], width), "used": used_columns}
    for start_row in range(1, max(height, 2), ROWS_PER_PART):
        rows = [
            grid.pop(row_no, {})
            for row_no in range(start_row, min(start_row + ROWS_PER_PART, height))
        ]
        body = [to_dense_row(row, max(row, default=-1) + 1) for row in rows]
        yield {"body": body, **(header_fields if start_row == 1 else {})}


def read_workbooks(files_df: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Decode the first sheet of each BIFF or OOXML file into parts of up to ``ROWS_PER_PART`` rows.

    Every part contains its ``body`` rows. Part 0 also contains the ``header``, the column ``names`` and
    ``used``, the indexes of columns with a header or a value anywhere in the sheet. See
    :func:`decode_files` for the other columns.
    """
    fields = {
        "header": f"array<{CELL_SCHEMA}>",
        "body": f"array<array<{CELL_SCHEMA}>>",
        "used": "array<int>",
    }
    parts_df = decode_files(files_df, _iter_sheet_parts, fields, keep_payload)
    return parts_df.withColumn("names", column_names(F.col("header.cell_text")))


def _rows(parts_df: DataFrame, rows_col: Column, first_row_no: int) -> DataFrame:
    return (
        parts_df.select("*", F.posexplode(rows_col).alias("row_no", "cells"))
        .withColumn(
            "row_no", F.col("part_no") * ROWS_PER_PART + F.col("row_no") + first_row_no
        )
        .drop("part_no", "error", "header", "body", "names", "used")
    )


def extract_body_rows(parts_df: DataFrame) -> DataFrame:
    """Return ``row_no`` and ``cells`` for every row below the header, through the last non-empty row."""
    return _rows(parts_df, F.col("body"), first_row_no=1)


def sheet_rows(parts_df: DataFrame) -> DataFrame:
    """Return header and body rows in the schema expected by :mod:`tillhouse.operators.sheets`."""
    rows_df = _rows(parts_df, F.concat(F.array("header"), "body"), first_row_no=0)
    return rows_df.filter(F.isnotnull("cells")).withColumn("sheet_no", F.lit(0))


def extract_typed_cells(parts_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its value in the column for its ``kind``. Times are treated as dates."""
    cell = F.col("cell")
    typed_columns = {
        "kind": cell["kind"],
        "text_value": F.when(cell["kind"] == "text", cell["cell_text"]),
        "number_value": cell_value("cell", "double"),
        "boolean_value": cell_value("cell", "boolean"),
        "date_value": cell_value("cell", "timestamp"),
    }
    return (
        sheet_rows(parts_df)
        .select("*", F.posexplode("cells").alias("col_no", "cell"))
        .filter(cell["kind"] != "empty")
        .withColumn(
            "cell",
            cell.withField(
                "kind", F.when(cell["kind"] == "time", "date").otherwise(cell["kind"])
            ),
        )
        .withColumns(typed_columns)
        .drop("sheet_no", "cells", "cell")
    )
