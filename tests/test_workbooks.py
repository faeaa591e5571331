from datetime import datetime
from functools import partial
from struct import pack

import pytest
from pyspark.sql import functions as F

from tests.support.frames import row_multiset, make_df
from tests.support.workbooks import ERROR, biff, ooxml, make_biff_record
from tillhouse.operators.sheets import (
    OVERFLOW_COLUMN,
    collect_schema,
    union_sheets,
    infer_merged_columns,
)
from tillhouse.plans.batches import write_merged_sheets
from tillhouse.sources.workbooks import (
    ROWS_PER_PART,
    extract_body_rows,
    read_workbooks,
    sheet_rows,
    extract_typed_cells,
)

WRITERS = [
    partial(write, from_1904=from_1904)
    for write in (biff, ooxml, partial(ooxml, inline=True))
    for from_1904 in (False, True)
]
EDGE_CASE_SHEET = [
    ["Data", None, " Nº  Venda ", 2024],
    [datetime(2024, 3, 1), -7, 59.9, True, ERROR],
    [],
    [datetime(2024, 3, 10, 2, 30, 59), 2**40, 1e-7, False, "0012", "", 1e22],
    [None] * 27 + ["plain, then wide 😀ação ∑ " * 400 + "<&>\r\n"],
]


def decoded(spark, payloads):
    return read_workbooks(
        make_df(spark, "object_id int, payload binary", enumerate(payloads))
    )


def as_typed_cell(value) -> tuple:
    kinds = {
        str: "text",
        int: "number",
        float: "number",
        bool: "boolean",
        datetime: "date",
        object: "error",
    }
    kind, value = kinds[type(value)], float(value) if type(value) is int else value
    return kind, *(
        value if kind == column else None
        for column in ("text", "number", "boolean", "date")
    )


@pytest.mark.parametrize(
    "sheet",
    [EDGE_CASE_SHEET, EDGE_CASE_SHEET[:1], [[], [], [1]], []],
    ids=["odd", "header", "low", "empty"],
)
def test_cells_round_trip_in_every_format_and_epoch(spark, sheet):
    parts = decoded(spark, [write(sheet, [["second sheet"]]) for write in WRITERS])
    expected = [
        (object_id, row_no, col_no, *as_typed_cell(value))
        for object_id in range(len(WRITERS))
        for row_no, row in enumerate(sheet)
        for col_no, value in enumerate(row)
        if value is not None
    ]
    assert row_multiset(extract_typed_cells(parts)) == row_multiset(expected)
    assert row_multiset(parts.select("error")) == row_multiset([(None,)] * len(WRITERS))


def test_splits_long_sheet_into_parts_without_losing_rows(spark):
    n_rows = 2 * ROWS_PER_PART + 2
    sheet = [[n] if n % 100 else [] for n in range(n_rows)]
    parts = decoded(spark, [biff(sheet), ooxml(sheet)])
    rows = extract_body_rows(parts).select("row_no", F.get("cells", 0)["cell_text"])
    assert parts.count() == 6
    assert row_multiset(rows) == row_multiset(
        [(n, str(n) if n % 100 else None) for n in range(1, n_rows)] * 2
    )


def test_reads_all_cells_of_large_biff_workbook(spark):
    payload = biff([[n + 0.5] * 8 for n in range(60_000)])
    cells = extract_typed_cells(decoded(spark, [payload]))
    assert len(payload) > 8 << 20
    assert cells.selectExpr(
        "count(*)", "count_if(number_value = row_no + 0.5)"
    ).first() == (480_000, 480_000)


def test_reads_packed_numbers_labels_and_formula_results(spark):
    rk_one_and_a_half = 0x3FF80000
    rk_price = 5990 << 2 | 3
    records = [
        make_biff_record(
            0xBD, pack("<HHHiHiH", 0, 0, 0, rk_one_and_a_half, 0, rk_price, 1)
        ),
        make_biff_record(0x204, pack("<HHHHB", 0, 2, 0, 2, 0) + b"ol"),
        make_biff_record(0x06, pack("<HHHd8x", 0, 3, 0, 2.25)),
        make_biff_record(0x06, pack("<HHHBxB3xH8x", 0, 4, 0, 1, 1, 0xFFFF)),
        make_biff_record(0x06, pack("<HHH6xH8x", 0, 5, 0, 0xFFFF))
        + make_biff_record(0x207, pack("<HB", 3, 0) + b"sum"),
    ]
    header = decoded(spark, [biff([], extra_records=b"".join(records))]).first().header
    assert [cell.cell_text for cell in header] == [
        "1.5",
        "59.9",
        "ol",
        "2.25",
        "TRUE",
        "sum",
    ]


@pytest.mark.parametrize("write", [biff, ooxml])
def test_truncated_file_returns_error_and_no_cells(spark, write):
    payload = write(EDGE_CASE_SHEET)
    truncated_lengths = [*range(0, len(payload), 64), len(payload) - 1]
    parts = decoded(spark, [payload[:length] for length in truncated_lengths])
    assert parts.filter("error IS NOT NULL").count() == len(truncated_lengths)
    assert extract_typed_cells(parts).isEmpty()


def test_infers_schema_from_workbook_bytes(spark):
    sheet = [
        ["Data", "Nº Venda", "Descrição", "Qtd.", "Valor (R$)", "Pago?"],
        ["01/03/2024", 101, "Blusa", 2, 59.9, True],
        ["02/03/2024", 102, None, 1, ERROR, False],
    ]
    files = make_df(
        spark, "bronze_objects", [(1, "a.xlsx", datetime(2024, 3, 2), biff(sheet))]
    )
    rows = sheet_rows(read_workbooks(files))
    table = union_sheets(rows, collect_schema(infer_merged_columns(rows))).drop(
        "workbook__key", OVERFLOW_COLUMN
    )

    assert table.schema.simpleString() == (
        "struct<data:string,descri_o:string,n_venda:bigint,pago:boolean,qtd:bigint,valor_r:double>"
    )
    assert row_multiset(table) == row_multiset(
        [
            ("01/03/2024", "Blusa", 101, True, 2, 59.9),
            ("02/03/2024", None, 102, False, 1, None),
        ]
    )


def test_overflow_columns_preserve_values(spark, tmp_path):
    def make_row(workbook_id: int, row_no: int, cells: list[tuple[str, str]]) -> tuple:
        return str(workbook_id), datetime(2024, 3, 1), 0, row_no, cells

    rows = [
        make_row(n, 0, [("text", f"h{n}x{k}") for k in range(200)]) for n in range(85)
    ]
    rows += [
        make_row(n, 1, [("error", "#N/A"), *[("number", "1")] * 199]) for n in range(85)
    ]
    column_stats = write_merged_sheets(
        make_df(spark, "sheet_rows", rows), str(tmp_path / "united")
    )
    assert row_multiset(column_stats.drop("column_name")) == {
        ("bigint", 1, 1, 84): 85 * 199,
        ("void", 1, 0, 85): 85,
    }
