"""Compare queries that decode raw files against a sequential reference model, using the sample files."""

from collections import namedtuple
from contextlib import suppress

import pytest

from tests.support import model
from tests.support.frames import row_multiset, connect_duckdb, read_rows, running
from tillhouse.queries import sql

GoldRow = namedtuple("GoldRow", "filial day amount object_id values")
QUERIES = [
    "bronze_validation",
    "pdf_report_lines",
    "pdf_page_layout_text",
    "workbook_cells",
    "workbook_column_types",
    "captured_reports_to_gold",
    "detail_bronze_to_silver",
    "seller_bronze_to_silver",
    "refresh_all_branches",
    "refresh_detail_only",
    "refresh_requested_branches",
    "stream_seller_gold_refresh",
    "stream_detail_gold_refresh",
]
COLUMNS = {
    "detail": ("data", "n_venda", "c_digo", "descri_o", "qtd", "valor_r", "pago"),
    "seller": (
        *("vendedor", "cliente", "tipo_venda", "data_venda", "numero_venda"),
        *("valor_total", "comissao_vendedor", "comissao_supervisor"),
    ),
}


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def raw(folder) -> list[dict]:
    return read_rows(folder, "bronze_objects")


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with running(spark, folder, QUERIES) as results:
        yield results


def make_gold_row(
    feed: str, filial: str, object_id: int | None, values: tuple
) -> GoldRow:
    if feed == "seller":
        return GoldRow(
            filial, values[3], model.money(values[5]) or 0, object_id, values
        )
    product_code = None if values[2] is None else str(values[2])
    return GoldRow(
        filial,
        values[0],
        model.round_to_cents(values[5]),
        object_id,
        (*values[:2], product_code, *values[3:]),
    )


def expected_gold_rows(folder: str, feed: str, raw_files: list[dict]) -> list[GoldRow]:
    master_rows = read_rows(folder, f"{feed}_master")
    history = [
        make_gold_row(feed, row["filial"], None, tuple(map(row.get, COLUMNS[feed])))
        for row in master_rows
    ]
    files = model.get_valid_files(raw_files, feed)
    snapshots = [
        [
            make_gold_row(feed, file["filial"], file["object_id"], row)
            for row in file["rows"]
        ]
        for file in files
    ]
    return model.apply_snapshots(history, snapshots, key=lambda row: row[:2])


def day_totals(rows: list[GoldRow]) -> list[tuple]:
    rows_by_branch_day = model.group_by_key(rows, lambda row: row[:2])
    return [
        (*key, len(group), sum(row.amount for row in group), group[0].object_id)
        for key, group in rows_by_branch_day.items()
    ]


def test_validation(result_of, folder, raw):
    expected = [
        (file["object_id"], file["status"]) for file in map(model.read_file, raw)
    ]
    assert row_multiset(
        result_of("bronze_validation").select("object_id", "status")
    ) == row_multiset(expected)


def test_report_lines_and_page_texts(result_of, folder, raw):
    complete_pdfs = [
        file
        for file in raw
        if file["payload"].startswith(b"%PDF")
        and file["payload"].rstrip().endswith(b"%%EOF")
    ]
    pages = {
        (file["object_id"], page_no): page
        for file in complete_pdfs
        for page_no, page in enumerate(model.extract_fixed_width_lines(file["payload"]))
    }

    expected_lines = [
        (*page_key, line_no, line)
        for page_key, page in pages.items()
        for line_no, line in enumerate(page)
    ]
    assert row_multiset(result_of("pdf_report_lines")) == row_multiset(expected_lines)
    page_texts = {
        (row.object_id, row.page_no): row.page_text
        for row in result_of("pdf_page_layout_text").collect()
    }
    assert {page_key: text.split() for page_key, text in page_texts.items()} == {
        page_key: " ".join(page).split() for page_key, page in pages.items()
    }


def test_decoded_sales_reconcile_with_printed_totals(raw):
    """Check the decoder against each report's printed total; missing or misplaced text would cause a mismatch."""
    computed_totals, printed_totals = [], []
    for file in model.get_valid_files(raw, "seller"):
        lines = [
            line
            for page in model.extract_fixed_width_lines(file["payload"])
            for line in page
        ]
        amounts = [
            line.split("R$")[1].strip() for line in lines if line.count("R$") == 3
        ]
        # Skip reports containing an amount with no digits, since their totals cannot be reconciled.
        if "," not in amounts:
            computed_totals.append(sum(map(model.money, amounts)))
            printed_totals.append(
                sum(
                    model.money(line.split(":")[1])
                    for line in lines
                    if line.startswith("Total Geral:")
                )
            )
    assert (
        computed_totals == printed_totals
        and len(computed_totals) == len(model.get_valid_files(raw, "seller")) - 1
    )


def test_workbook_cells(result_of, raw):
    expected = []
    for file in raw:
        with suppress(Exception):
            for (row_no, col_no), (kind, text) in model.read_sheet_cells(
                file["payload"]
            ).items():
                kind = "date" if kind == "time" else kind
                values = map(
                    {kind: model.cell_value(kind, text)}.get,
                    ("text", "number", "boolean", "date"),
                )
                expected.append((file["object_id"], row_no, col_no, kind, *values))
    assert (
        row_multiset(result_of("workbook_cells"))
        == row_multiset(expected)
        != row_multiset([])
    )


def test_workbook_column_types(result_of):
    cells = result_of("workbook_cells").collect()
    expected = []
    for object_id, workbook_cells in model.group_by_key(
        cells, lambda cell: cell.object_id
    ).items():
        n_rows = max(cell.row_no for cell in workbook_cells)
        for col_no in range(max(cell.col_no for cell in workbook_cells) + 1):
            data_cells = [
                cell
                for cell in workbook_cells
                if cell.col_no == col_no and cell.row_no and cell.kind != "error"
            ]
            numeric_type = (
                "double"
                if any((cell.number_value or 0) % 1 for cell in data_cells)
                else "bigint"
            )
            type_by_kinds = {
                (): "void",
                ("number",): numeric_type,
                ("boolean",): "boolean",
                ("date",): "timestamp",
            }
            column_type = type_by_kinds.get(
                tuple({cell.kind for cell in data_cells}), "string"
            )
            expected.append(
                (
                    object_id,
                    col_no,
                    column_type,
                    len(data_cells),
                    n_rows - len(data_cells),
                )
            )
    assert row_multiset(
        result_of("workbook_column_types").drop("column_name")
    ) == row_multiset(expected)


def test_captured_reports_to_gold(result_of, folder):
    responses = {
        row["response_id"]: row for row in read_rows(folder, "captured_responses")
    }
    captured_reports = (
        connect_duckdb(folder)
        .sql(sql.build_statement("seller_report_capture"))
        .select("response_id, object_key")
        .fetchall()
    )
    raw_files = [
        responses[response_id]
        | {
            "object_id": response_id,
            "object_key": key,
            "modified_at": responses[response_id]["received_at"],
        }
        for response_id, key in captured_reports
    ]
    files = model.get_valid_files(raw_files, "seller")
    snapshots = [
        [(*row, file["filial"], file["object_id"]) for row in file["rows"]]
        for file in files
    ]
    expected = model.apply_snapshots([], snapshots, key=lambda row: (row[3], row[8]))
    assert (
        row_multiset(result_of("captured_reports_to_gold"))
        == row_multiset(expected)
        != row_multiset([])
    )


def test_bronze_to_silver_for_both_feeds(result_of, folder, raw):
    def iter_latest_rows(feed: str):
        for file in {
            file["object_key"]: file for file in model.get_valid_files(raw, feed)
        }.values():
            for row_no, row in enumerate(file["rows"], 1):
                yield (file["filial"], file["batch_date"]), (
                    file["object_id"],
                    row_no,
                    *row,
                )

    assert row_multiset(result_of("detail_bronze_to_silver")) == row_multiset(
        batch_key + row for batch_key, row in iter_latest_rows("detail")
    )
    assert row_multiset(result_of("seller_bronze_to_silver")) == row_multiset(
        row + batch_key for batch_key, row in iter_latest_rows("seller")
    )


def test_refresh_all_branches(result_of, folder, raw):
    expected = [
        (feed, *totals)
        for feed in COLUMNS
        for totals in day_totals(expected_gold_rows(folder, feed, raw))
    ]
    assert row_multiset(result_of("refresh_all_branches")) == row_multiset(expected)


def test_refresh_default_branch(result_of, folder, raw):
    expected = [
        (*row.values, row.filial)
        for row in expected_gold_rows(folder, "detail", raw)
        if row.filial == "default"
    ]
    assert row_multiset(result_of("refresh_detail_only")) == row_multiset(expected)


def test_refresh_requested_branches(result_of, folder, raw):
    requests = [
        row[:3]
        for row in connect_duckdb(folder)
        .sql(sql.build_statement("lake_object_keys"))
        .fetchall()
    ]
    last_day = max(day for *_, day in requests)
    expected = []
    files = [
        file for file in map(model.read_file, raw) if file.get("batch_date") == last_day
    ]
    gold_before, gold_after = (
        {feed: expected_gold_rows(folder, feed, input_files) for feed in COLUMNS}
        for input_files in ([], files)
    )
    for feed, branch, day in requests:
        statuses = [
            file["status"]
            for file in files
            if (file["feed"], file["filial"]) == (feed, branch)
        ]
        status = "merged" if "ok" in statuses else "unusable" if statuses else "missing"
        n_before = sum(row.filial == branch for row in gold_before[feed])
        object_ids = [row.object_id for row in gold_after[feed] if row.filial == branch]
        counts = (
            n_before,
            n_before - object_ids.count(None),
            len(object_ids) - object_ids.count(None),
            len(object_ids),
        )
        if day == last_day:
            expected.append((feed, branch, day, status, statuses.count("ok"), *counts))
    assert row_multiset(result_of("refresh_requested_branches")) == row_multiset(
        expected
    )


def test_streaming_refresh_for_both_feeds(result_of, folder, raw):
    expected_sales = [
        (*row.values, row.filial) for row in expected_gold_rows(folder, "seller", raw)
    ]
    assert row_multiset(result_of("stream_seller_gold_refresh")) == row_multiset(
        expected_sales
    )
    assert row_multiset(result_of("stream_detail_gold_refresh")) == row_multiset(
        day_totals(expected_gold_rows(folder, "detail", raw))
    )
