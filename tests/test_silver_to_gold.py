"""Tests for building gold tables from stored silver batches."""

from datetime import date, datetime
from pathlib import Path

from tests.support.frames import row_multiset, make_df
from tillhouse.feeds import SELLER
from tillhouse.plans.batches import silver_to_gold, store_batches
from tillhouse.storage.gold import GoldTable


def test_merge_does_not_rescan_silver(spark, lake, monkeypatch):
    sale = {
        "data_venda": "01/03/2024",
        "batch_date": date(2024, 3, 1),
        "extracted_at": datetime(2024, 3, 1, 10),
    }
    store_batches(
        lake,
        SELLER,
        make_df(
            spark, "seller_batches", [sale | {"filial": branch} for branch in "aab"]
        ),
    )
    original_merge = GoldTable.merge

    def corrupt_silver_then_merge(gold, snapshots):
        for file in Path(lake.silver(SELLER).path).rglob("*.parquet"):
            file.write_bytes(b"damaged on purpose, so that opening it would fail")
        return original_merge(gold, snapshots)

    monkeypatch.setattr(GoldTable, "merge", corrupt_silver_then_merge)
    report = silver_to_gold(lake, SELLER)

    assert row_multiset(lake.gold(SELLER).read().select("filial")) == row_multiset(
        "aab"
    )
    assert row_multiset(report.days.select("filial", "rows_after")) == row_multiset(
        [("a", 2), ("b", 1)]
    )
