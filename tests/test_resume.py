"""Tests for resuming a refresh after a failure."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.files import objects, make_report_file, make_workbook_file
from tests.support.frames import row_multiset
from tests.support.pdfs import sale_line
from tillhouse.feeds import DETAIL, SELLER
from tillhouse.operators.report_parser import DEFAULT_LAYOUT, UNKNOWN_SELLER
from tillhouse.plans import validation
from tillhouse.plans.refresh import StageFailedError, refresh
from tillhouse.storage.gold import GoldTable
from tillhouse.storage.notes import read_latest_state

REPORT = make_report_file(["ANA", sale_line(1)])


def fail(*_, **__) -> None:
    raise OSError("fails on purpose")


def fail_refresh_at_gold(lake, bronze_df, feeds) -> None:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StageFailedError, match="gold"
    ):
        patch.setattr(GoldTable, "merge", fail)
        refresh(lake, bronze_df, feeds)


def read_gold_sales(lake):
    return row_multiset(lake.gold(SELLER).read().select("vendedor", "numero_venda"))


def test_restart_completes_all_stages_without_decoding_files_again(
    spark, lake, monkeypatch
):
    sheet = [["Data", "Nº Venda", "Unused"], ["01/03/2024", 7]]
    bronze_df = objects(
        spark, make_workbook_file(sheet), REPORT, REPORT | {"payload": b""}
    )
    fail_refresh_at_gold(lake, bronze_df, [DETAIL, SELLER])
    monkeypatch.setattr(validation, "read_pdfs", fail)
    monkeypatch.setattr(validation, "read_workbooks", fail)

    report = refresh(lake, bronze_df)

    assert read_gold_sales(lake) == row_multiset([("ANA", "1")])
    assert row_multiset(
        lake.gold(DETAIL).read().select("n_venda", "unused")
    ) == row_multiset([(7, None)])
    assert row_multiset(
        report.files[SELLER].select("status", "n_rows")
    ) == row_multiset([("ok", 1), ("empty", 0)])
    assert lake.silver(SELLER).read().count() == lake.quarantined("files").count() == 1


def test_restart_detects_changed_file_content(spark, lake):
    fail_refresh_at_gold(lake, objects(spark, REPORT), [SELLER])
    refresh(lake, objects(spark, make_report_file(["ANA", sale_line(2)])), [SELLER])
    assert read_gold_sales(lake) == row_multiset([("ANA", "2")])


def test_restart_detects_changed_report_layout(spark, lake):
    bronze_df = objects(spark, REPORT)
    fail_refresh_at_gold(lake, bronze_df, [SELLER])
    refresh(
        lake, bronze_df, [SELLER], layout=replace(DEFAULT_LAYOUT, captions=("ANA",))
    )
    assert read_gold_sales(lake) == row_multiset([(UNKNOWN_SELLER, "1")])


def test_restart_recovers_when_decoded_rows_are_unreadable(spark, lake):
    bronze_df = objects(spark, REPORT)
    fail_refresh_at_gold(lake, bronze_df, [SELLER])
    state = read_latest_state(
        spark, lake.path("audit", f"stopped_refreshes/{SELLER.folder}")
    )
    for file in Path(state["tables"]["rows"]["path"]).glob("*.parquet"):
        file.write_bytes(b"damaged on purpose")
    refresh(lake, bronze_df, [SELLER])
    assert read_gold_sales(lake) == row_multiset([("ANA", "1")])
