"""Schema inference for spreadsheets.

These operators take sheet rows: ``object_key`` and ``modified_at`` to identify the workbook, plus
``sheet_no``, ``row_no`` and ``cells``. Only the first sheet is used, and its row 0 is the header.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import (
    cell_type,
    cell_value,
    cell_select_exprs,
    column_names,
    common_type,
    unselected_columns,
    pack_cells,
    column_indices,
)
from tillhouse.operators.schemas import Schema

WORKBOOK_KEY_COLUMNS = ["object_key", "modified_at"]
# Maximum number of distinct headers that become top-level columns in a table. Values under the
# remaining headers are stored in a single overflow column, along with their column name and cell type.
MAX_SHEET_COLUMNS = 256
OVERFLOW_COLUMN = "other__cells"


def _get_header_rows(
    sheet_rows: DataFrame, workbook_keys: Sequence[str] = WORKBOOK_KEY_COLUMNS
) -> DataFrame:
    headers = F.col("cells.cell_text")
    return sheet_rows.filter("sheet_no = 0 AND row_no = 0").select(
        *workbook_keys, headers.alias("headers"), column_names(headers).alias("names")
    )


def _get_data_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter("sheet_no = 0 AND row_no > 0")


def map_header_names(
    sheet_rows: DataFrame, workbook_keys: Sequence[str] = WORKBOOK_KEY_COLUMNS
) -> DataFrame:
    """Return one row per header cell, with its text and the derived column name."""
    return (
        _get_header_rows(sheet_rows, workbook_keys)
        .select(
            *workbook_keys,
            F.posexplode(F.arrays_zip("headers", "names")).alias("col_no", "pair"),
        )
        .selectExpr(
            *workbook_keys,
            "col_no",
            "pair.headers AS header",
            "pair.names AS column_name",
        )
    )


def column_types(
    sheet_rows: DataFrame, workbook_keys: Sequence[str] = WORKBOOK_KEY_COLUMNS
) -> DataFrame:
    """Return one row per workbook and column, with the inferred type and the non-null and null counts."""
    data_rows = _get_data_rows(sheet_rows)
    column_stats = (
        data_rows.select(*workbook_keys, F.posexplode("cells").alias("col_no", "cell"))
        .groupBy(*workbook_keys, "col_no", cell_type("cell").alias("type"))
        .count()
        .groupBy(*workbook_keys, "col_no")
        .agg(
            common_type(F.collect_list("type")).alias("column_type"),
            F.sum(F.when(F.isnotnull("type"), F.col("count"))).alias("n_values"),
        )
    )
    row_counts = data_rows.groupBy(*workbook_keys).agg(F.count("*").alias("n_rows"))
    return (
        map_header_names(sheet_rows, workbook_keys)
        .join(column_stats, [*workbook_keys, "col_no"], "left")
        .join(row_counts, list(workbook_keys), "left")
        .select(
            *workbook_keys,
            "col_no",
            "column_name",
            F.coalesce("column_type", F.lit("void")).alias("column_type"),
            F.zeroifnull("n_values").alias("n_values"),
            (F.zeroifnull("n_rows") - F.zeroifnull("n_values")).alias("n_nulls"),
        )
    )


def infer_merged_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per column name, with its common type across workbooks and its workbook count."""
    types = F.array_remove(F.collect_set("column_type"), "void")
    return (
        column_types(sheet_rows)
        .groupBy("column_name")
        .agg(common_type(types).alias("column_type"), F.count("*").alias("n_workbooks"))
    )


def collect_schema(
    columns: DataFrame, known_columns: Collection[str] = ()
) -> dict[str, str]:
    """Collect a schema from :func:`infer_merged_columns`: ``known_columns``, then the most common up to the limit."""
    is_known = F.col("column_name").isin(list(known_columns))
    ranked = columns.sort(is_known.desc(), F.desc("n_workbooks"), "column_name").select(
        "column_name", "column_type"
    )
    candidates = ranked.take(max(MAX_SHEET_COLUMNS, len(known_columns)))
    n_known = sum(name in known_columns for name, _ in candidates)
    return dict(
        sorted(candidates[: n_known + max(MAX_SHEET_COLUMNS - len(known_columns), 0)])
    )


def union_sheets(sheet_rows: DataFrame, schema: Schema) -> DataFrame:
    """Union the data rows of all workbooks that have a header, matching columns by name.

    ``workbook__key`` identifies a row's source workbook, and ``OVERFLOW_COLUMN`` holds its values outside
    the schema. Neither can collide with a column name derived from a header.
    """
    names = F.col("names")
    overflow_columns = unselected_columns(
        schema, names, F.transform(names, lambda _, index: index)
    ).alias("others")
    header_indices = _get_header_rows(sheet_rows).select(
        *WORKBOOK_KEY_COLUMNS,
        column_indices(schema, names).alias("places"),
        overflow_columns,
    )
    rows = (
        _get_data_rows(sheet_rows)
        .join(header_indices, WORKBOOK_KEY_COLUMNS)
        .withColumn(OVERFLOW_COLUMN, pack_cells("others"))
    )
    cells = rows.selectExpr(
        "object_key AS workbook__key",
        *cell_select_exprs("places", schema),
        OVERFLOW_COLUMN,
    )
    return cells.withColumns(
        {name: cell_value(name, column_type) for name, column_type in schema.items()}
    )
