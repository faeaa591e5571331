"""End-to-end tests of the bronze, silver and gold refresh on small, hand-built inputs."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.files import objects, make_report_file, make_workbook_file
from tests.support.frames import (
    row_multiset,
    list_data_files,
    make_df,
    get_executed_plan,
)
from tests.support.pdfs import make_pdf, drawn, make_report_pdf, sale_line
from tests.support.workbooks import ERROR, ooxml
from tillhouse.feeds import DETAIL, SELLER
from tillhouse.functions.cells import unpack_cells
from tillhouse.operators.sheets import OVERFLOW_COLUMN, MAX_SHEET_COLUMNS
from tillhouse.plans.batches import silver_to_gold
from tillhouse.plans.catalog import archive_objects, with_key_parts
from tillhouse.plans.ingest import bronze_to_silver
from tillhouse.plans.refresh import (
    StageFailedError,
    summarize_branch_outcomes,
    filter_objects,
    refresh,
)
from tillhouse.plans.requests import parse_branch_list
from tillhouse.plans.validation import validate
from tillhouse.session import setting
from tillhouse.sources.tables import load
from tillhouse.storage.lake import Lake

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
SHEET = [["Data", "Nº Venda"], ["01/03/2024", 1]]


def test_invalid_files_get_expected_status_and_are_quarantined_once(spark, lake):
    valid_file = make_workbook_file(SHEET)
    # All but the last two files are intentionally invalid.
    cases = [
        ("bad_key", valid_file | {"object_key": valid_file["object_key"] + ".bak"}),
        ("bad_key", valid_file | {"object_key": "elsewhere/a.xlsx"}),
        ("empty", valid_file | {"payload": b""}),
        ("wrong_format", valid_file | {"payload": b"<html>"}),
        ("wrong_format", make_report_file([]) | {"payload": valid_file["payload"]}),
        ("damaged", valid_file | {"payload": valid_file["payload"][:-9]}),
        ("damaged", make_report_file([]) | {"payload": b"%PDF-1.4"}),
        ("no_date_column", make_workbook_file([["Dt. Emissão"], ["Data"]])),
        ("no_date_column", make_workbook_file([])),
        ("ok", make_workbook_file([[" DATA:"]])),
        ("ok", make_report_file([])),
    ]
    bronze_df = objects(spark, *(file for _, file in cases))
    validate(lake, bronze_df)
    results = validate(lake, bronze_df).sort("object_id").collect()

    assert [(row.status, row.message is None) for row in results] == [
        (status, status == "ok") for status, _ in cases
    ]
    quarantined = [
        (row.status, bytes(row.payload)) for row in lake.quarantined("files").collect()
    ]
    assert row_multiset(quarantined) == row_multiset(
        (status, file["payload"]) for status, file in cases[:-2]
    )


def test_random_corruption_does_not_fail_job_or_affect_valid_files(spark, lake):
    rng = random.Random(0)
    uncompressed_report = make_report_file([]) | {
        "payload": make_pdf(drawn(sale_line(1), "Td"))
    }
    valid_files = [
        make_workbook_file(SHEET),
        make_workbook_file(SHEET, write=ooxml),
        uncompressed_report,
    ]

    def corrupt_file(file: dict) -> dict:
        payload = bytearray(file["payload"])
        for offset in rng.sample(range(8, len(payload)), 3):
            payload[offset] = rng.choice([0, 255, *b"-9(<[", rng.randrange(256)])
        return file | {"payload": bytes(payload)}

    results = (
        validate(
            lake, objects(spark, *valid_files, *map(corrupt_file, valid_files * 400))
        )
        .sort("object_id")
        .collect()
    )

    assert [row.status for row in results[:3]] == ["ok"] * 3
    assert len(results) == 1203 and "damaged" in {row.status for row in results}


def test_silver_preserves_all_sheet_columns_rows_and_values(spark, lake):
    sheet = [
        ["Valor (R$)", "Data", "Código", "Filial", "Caixa", "Cells", "Sale Date"],
        [59.9, "01/03/2024", 41145, "other", 3, "a", "b", "no header"],
        [],
        ["grátis", "Total", ERROR],
    ]
    bronze_to_silver(
        lake,
        DETAIL,
        objects(
            spark,
            make_workbook_file(sheet, "01"),
            make_workbook_file(SHEET, "1", write=ooxml),
        ),
    )

    batch_df = lake.silver(DETAIL).read_batch("01", FIRST).sort("row_no")
    assert batch_df.select(
        "row_no", "data", "valor_r", "c_digo", "misfit_cells"
    ).collect() == [
        (1, "01/03/2024", 59.9, "41145", None),
        (2, None, None, None, None),
        (3, "Total", None, None, '{"valor_r":"grátis"}'),
    ]
    first_row = batch_df.select(
        "filial", "sheet__filial", "caixa", "cells", "sheet__sale_date", "unnamed_7"
    ).first()
    assert first_row == ("01", "other", 3, "a", "b", "no header")
    assert all(
        name.endswith(".snappy.parquet")
        for name in list_data_files(lake.silver(DETAIL).path)
    )
    assert lake.silver(DETAIL).read_batch("01", SECOND).isEmpty()


def test_long_sheet_is_loaded_or_rejected_in_full(spark, lake):
    rows = [["01/03/2024", n] for n in range(1, 200)]
    bronze_df = objects(
        spark,
        make_workbook_file([SHEET[0], *rows]),
        make_workbook_file([["Dia", "Nº Venda"], *rows], "undated"),
    )
    bronze_to_silver(lake, DETAIL, bronze_df)
    assert row_multiset(
        lake.silver(DETAIL).read().select("row_no", "n_venda")
    ) == row_multiset((n, n) for n in range(1, 200))


def test_isolated_cell_at_high_column_index_adds_one_column(spark, lake):
    bronze_to_silver(
        lake,
        DETAIL,
        objects(spark, make_workbook_file([*SHEET, [None] * 16_000 + ["stray"]])),
    )
    silver_df = lake.silver(DETAIL).read()
    assert [name for name in silver_df.columns if name.startswith("unnamed")] == [
        "unnamed_16000"
    ]
    assert row_multiset(silver_df.select("unnamed_16000")) == row_multiset(
        [(None,), ("stray",)]
    )


def test_latest_valid_file_version_replaces_batch_even_without_sales(spark, lake):
    morning_files = [
        make_report_file([sale_line(1)], "a", hour=10),
        make_report_file([sale_line(2)], "b", hour=10),
    ]
    truncated_file = make_report_file([], "a", hour=14) | {"payload": b"%PDF"}
    files_df = bronze_to_silver(
        lake, SELLER, objects(spark, *morning_files, truncated_file)
    )
    assert row_multiset(
        files_df.filter("is_current").select("filial", "n_rows")
    ) == row_multiset([("a", 1), ("b", 1)])
    branch_b_files = {
        name
        for name in list_data_files(lake.silver(SELLER).path)
        if name.startswith("branch=b-")
    }

    bronze_to_silver(
        lake,
        SELLER,
        objects(spark, morning_files[0], make_report_file(["ANA"], "a", hour=18)),
    )

    assert row_multiset(
        lake.silver(SELLER).read().select("filial", "numero_venda")
    ) == row_multiset([("b", "2")])
    assert branch_b_files and branch_b_files < list_data_files(lake.silver(SELLER).path)


def test_seller_and_sale_numbering_continue_across_hundreds_of_pages(spark, lake):
    pages = [
        "ANA  CARLA",
        *map(sale_line, range(1, 200)),
        "Total Venda:\nBIA",
        *map(sale_line, range(200, 300)),
    ]
    bronze_to_silver(
        lake,
        SELLER,
        objects(spark, make_report_file([]) | {"payload": make_report_pdf(*pages)}),
    )
    sales_df = lake.silver(SELLER).read().select("sale_no", "numero_venda", "vendedor")
    assert row_multiset(sales_df) == row_multiset(
        (n, str(n), "ANA" if n < 200 else "BIA") for n in range(1, 300)
    )


def test_intraday_snapshots_do_not_duplicate_sales_or_drop_backdated_corrections(
    spark, lake
):
    lines_by_hour = {
        18: [sale_line(1), sale_line(3)],
        10: [sale_line(1), sale_line(9, "20/02/2024")],
        14: [sale_line(1), sale_line(2)],
    }
    bronze_df = objects(
        spark,
        *(
            make_report_file(["ANA", *lines], hour=hour)
            for hour, lines in lines_by_hour.items()
        ),
    )
    refresh(lake, bronze_df, [SELLER])
    files_before = list_data_files(lake.gold(SELLER).path)
    refresh(lake, bronze_df, [SELLER])

    assert row_multiset(
        lake.gold(SELLER).read().select("numero_venda")
    ) == row_multiset(["1", "3", "9"])
    assert list_data_files(lake.gold(SELLER).path) == files_before
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("staging-*"))


def test_refreshes_only_requested_branches_and_date(spark, lake):
    bronze_df = objects(
        spark,
        *(
            make_workbook_file(SHEET, branch)
            for branch in ("default", "loja_a", "unlisted")
        ),
        make_workbook_file([["Data"], ["02/03/2024"]], "loja_a", SECOND),
        make_workbook_file([["no date"]], "b"),
    )
    branch_names = " Loja A,B,,loja-a,Nowhere"
    report = refresh(lake, bronze_df, [DETAIL], branch_names, FIRST)
    assert row_multiset(
        summarize_branch_outcomes(
            lake, report, parse_branch_list(spark, branch_names)
        ).drop("feed")
    ) == row_multiset(
        [
            ("loja_a", "merged", 1, 0, 0, 1, 1),
            ("b", "unusable", 0, 0, 0, 0, 0),
            ("nowhere", "missing", 0, 0, 0, 0, 0),
        ]
    )

    refresh(lake, bronze_df, [DETAIL], " , ")
    assert row_multiset(lake.gold(DETAIL).read().select("filial")) == row_multiset(
        [("default",), ("loja_a",)]
    )


def test_single_branch_refresh_rewrites_only_affected_partitions(spark, lake, samples):
    folder = str(samples / "sf0.001")
    gold = lake.gold(DETAIL)
    gold.load_history(load(spark, folder, "detail_master"))
    files_before = list_data_files(gold.path)

    refresh(lake, load(spark, folder, "bronze_objects"), [DETAIL], "default")

    refreshed_files = (
        gold.read()
        .filter("snapshot IS NOT NULL")
        .select(F.input_file_name())
        .distinct()
        .collect()
    )
    partitions = {Path(name).parts[-3:-1] for (name,) in refreshed_files}
    assert {
        Path(name).parts[:2] for name in files_before ^ list_data_files(gold.path)
    } == partitions
    assert (
        len({group for _, group in partitions}) == 1
        and len(partitions) < len(files_before) / 4
    )


def test_stage_failure_reports_stage_name_and_skips_later_stages(spark, lake):
    lake.gold(DETAIL).load_history(
        make_df(spark, "detail_master", [{"data": "2024-03-01", "filial": "default"}])
    )
    (gold_file,) = Path(lake.gold(DETAIL).path).rglob("*.parquet")
    bronze_df = objects(
        spark, make_workbook_file(SHEET), make_report_file([sale_line(1)])
    )
    original_bytes = gold_file.read_bytes()
    gold_file.write_bytes(b"damaged on purpose")

    with pytest.raises(StageFailedError, match="detail gold"):
        refresh(lake, bronze_df)
    assert (
        lake.silver(SELLER).read().count() == 1 and lake.gold(SELLER).read().isEmpty()
    )

    gold_file.write_bytes(original_bytes)
    refresh(lake, bronze_df)
    assert (lake.gold(DETAIL).read().count(), lake.gold(SELLER).read().count()) == (
        2,
        1,
    )


def test_reading_by_batch_date_prunes_other_partitions(spark, lake):
    third_day = date(2024, 3, 3)
    bronze_to_silver(
        lake,
        DETAIL,
        objects(
            spark,
            *(
                make_workbook_file(SHEET, "_x_", day)
                for day in (FIRST, SECOND, third_day)
            ),
        ),
    )
    (pruned_file,) = Path(lake.silver(DETAIL).path).glob(
        f"*/batch_date={SECOND}/*.parquet"
    )
    pruned_file.write_bytes(b"damaged on purpose")

    assert row_multiset(
        lake.silver(DETAIL).read([FIRST, third_day]).select("filial", "batch_date")
    ) == row_multiset([("_x_", FIRST), ("_x_", third_day)])
    assert lake.logged("files_read").count() == 3


def test_layer_root_can_be_overridden(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        layer_roots={"gold": f"file://{tmp_path}/published"},
    )
    refresh(lake, objects(spark, make_workbook_file(SHEET)), [DETAIL])
    assert (
        list_data_files(tmp_path / "published")
        and not (tmp_path / "lake" / "gold").exists()
    )


def test_stages_can_run_separately(spark, lake):
    bronze_df = objects(
        spark,
        make_workbook_file(SHEET),
        make_workbook_file([*SHEET, ["01/03/2024", 2]], day=SECOND),
    )
    bronze_to_silver(lake, DETAIL, bronze_df)
    missing_day = date(2024, 3, 3)
    assert [
        silver_to_gold(lake, DETAIL, [day]).rows_added
        for day in (SECOND, FIRST, missing_day)
    ] == [2, 0, 0]


def test_refresh_quarantines_files_outside_feed_folders(spark, lake):
    misplaced_file = make_workbook_file(SHEET) | {
        "object_key": "vendas_detalhado/venda_detalhada_2024-03-01.xlsx"
    }
    refresh(lake, objects(spark, misplaced_file), [SELLER])
    assert row_multiset(
        lake.quarantined("files").select("object_key", "status")
    ) == row_multiset([(misplaced_file["object_key"], "bad_key")])


def test_branch_name_exceeding_directory_name_limit_round_trips(spark, lake):
    branch = "é" * 250
    archive_objects(lake, objects(spark, make_workbook_file(SHEET, branch)))
    refresh(lake, lake.archive.read(), [DETAIL], branch)
    for df in (
        lake.archive.read(),
        lake.silver(DETAIL).read(),
        lake.gold(DETAIL).read_branch(branch),
    ):
        assert row_multiset(df.select("filial")) == row_multiset([(branch,)])


def test_late_arriving_file_does_not_overwrite_newer_batch_even_if_cleared(spark, lake):
    evening_files = make_report_file(
        [sale_line(1), sale_line(2)], "a", hour=18
    ), make_report_file([], "b", hour=18)
    bronze_to_silver(lake, SELLER, objects(spark, *evening_files))
    bronze_to_silver(
        lake,
        SELLER,
        objects(
            spark,
            *(make_report_file([sale_line(9)], branch) for branch in "abc"),
            first_id=2,
        ),
    )
    assert row_multiset(
        lake.silver(SELLER).read().select("filial", "numero_venda")
    ) == row_multiset([("a", "1"), ("a", "2"), ("c", "9")])


def test_infers_undeclared_column_types_and_preserves_numeric_history(spark, lake):
    history = [("default", "01/02/2024", 9.5, 7891234567890.0)]
    lake.gold(DETAIL).load_history(
        make_df(spark, "filial string, data string, preco double, ean double", history)
    )
    header = ["Data", "Preco", "EAN", "Entregue", "Entrega", "Hora"]
    noon = datetime(2024, 3, 2, 12)
    sheet = [
        header,
        ["01/03/2024", 12, None, True, noon, datetime(1899, 12, 30, 14, 30)],
    ]
    columns = ["preco", "ean", "entregue", "entrega", "hora"]

    refresh(lake, objects(spark, make_workbook_file(sheet)), [DETAIL])
    expected_row = (12, None, True, noon, "14:30:00")
    assert lake.silver(DETAIL).read().select(columns).collect() == [expected_row]
    assert row_multiset(lake.gold(DETAIL).read().select(columns)) == row_multiset(
        [expected_row, (9.5, 7891234567890.0, None, None, None)]
    )

    schema_drift_file = make_workbook_file(
        [header[:3], ["02/03/2024", 0.5, "n/a"]], day=SECOND
    )
    refresh(lake, objects(spark, schema_drift_file, first_id=1), [DETAIL])
    assert row_multiset(
        lake.silver(DETAIL).read().select("preco", "ean")
    ) == row_multiset([(12.0, None), (0.5, "n/a")])
    assert row_multiset(lake.gold(DETAIL).read().select("ean")) == row_multiset(
        [("7891234567890",), (None,), ("n/a",)]
    )


def test_loads_thousands_of_distinct_headers_across_workbooks(spark, lake):
    sheets = [
        [["Data", *(f"h{n}x{k}" for k in range(200))], ["01/03/2024", *range(200)]]
        for n in range(85)
    ]
    bronze_to_silver(
        lake,
        DETAIL,
        objects(
            spark,
            *(make_workbook_file(sheet, f"b{n}") for n, sheet in enumerate(sheets)),
        ),
    )

    silver_df = lake.silver(DETAIL).read()
    sheet_columns = [name for name in silver_df.columns if name.startswith("h")]
    values = silver_df.unpivot([], sheet_columns, "name", "value").dropna().collect()
    values += (
        silver_df.select(unpack_cells(OVERFLOW_COLUMN))
        .select("column_name", F.expr("int(cell.cell_text)"))
        .collect()
    )
    assert 0 < len(sheet_columns) <= MAX_SHEET_COLUMNS and row_multiset(
        values
    ) == row_multiset((f"h{n}x{k}", k) for n in range(85) for k in range(200))


def test_branch_and_date_filters_are_pushed_down(spark, lake, tmp_path):
    bronze_df = objects(
        spark,
        *(
            make_workbook_file(SHEET, branch, day)
            for branch in ("default", "loja_a")
            for day in (FIRST, SECOND)
        ),
    )
    bronze_df.write.parquet(str(tmp_path / "raw"))
    archive_objects(lake, bronze_df)
    for source_df, pushdown_pattern in (
        (
            spark.read.parquet(str(tmp_path / "raw")),
            r"PushedFilters: .*StringContains.*StringStartsWith",
        ),
        (
            lake.archive.read(),
            r"PartitionFilters: [^\]]*batch_date#\d+ = 2024-03-01[^\]]*branch#\d+ = loja_a-",
        ),
    ):
        with setting(spark, "spark.sql.maxMetadataStringLength", 5_000):
            filtered_df = filter_objects(source_df, "Loja A", FIRST)
            assert re.search(
                pushdown_pattern, get_executed_plan(filtered_df)
            ) and row_multiset(filtered_df.select("object_id")) == row_multiset([(2,)])
    input_files = lake.archive.new_ids(
        with_key_parts(bronze_df).filter(F.col("batch_date") == SECOND)
    ).inputFiles()
    assert len(input_files) == 2 and all(str(SECOND) in name for name in input_files)
