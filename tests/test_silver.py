"""Tests for writing and reading many small batches in the silver layer."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.frames import row_multiset, list_data_files, make_df
from tillhouse.feeds import SELLER
from tillhouse.plans.batches import store_batches
from tillhouse.storage import files
from tillhouse.storage.silver import SilverTable

DAY = date(2024, 3, 1)


def store_seller_batch(lake, hour: int, branches, day: date | None = DAY) -> None:
    sale = {
        "batch_date": day,
        "extracted_at": datetime(2024, 3, 1, hour),
        "numero_venda": str(hour),
    }
    store_batches(
        lake,
        SELLER,
        make_df(
            lake.spark,
            "seller_batches",
            [sale | {"filial": branch} for branch in branches],
        ),
    )


def read_silver_rows(lake):
    return row_multiset(lake.silver(SELLER).read().select("filial", "numero_venda"))


def test_tasks_write_batches_in_place_without_rewriting_other_partitions(
    lake, monkeypatch
):
    monkeypatch.setattr(
        files,
        "overwrite_partitions",
        lambda *_: pytest.fail("folders were moved one by one"),
    )
    silver = lake.silver(SELLER)
    store_seller_batch(lake, 10, ["a", "a", "b", "01", "são"])
    (branch_b_file,) = Path(silver.path).glob(f"branch=b-*/batch_date={DAY}/*.parquet")
    stat_before = branch_b_file.stat().st_ino, branch_b_file.stat().st_mtime_ns

    store_seller_batch(lake, 14, ["a", "são", "são"])
    store_seller_batch(lake, 9, ["b"])

    assert read_silver_rows(lake) == row_multiset(
        [("a", "14"), ("b", "10"), ("01", "10"), ("são", "14"), ("são", "14")]
    )
    assert (
        branch_b_file.stat().st_ino,
        branch_b_file.stat().st_mtime_ns,
    ) == stat_before and len(list_data_files(silver.path)) == 4
    assert (
        silver.read_batch("são", DAY).count() == 2
        and silver.read_batch("1", DAY).isEmpty()
    )


def test_batches_from_native_spark_writer_are_overwritten_without_duplicates(
    lake, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(SilverTable, "_mounted_folder", lambda _: None)
        store_seller_batch(lake, 10, "ab")
        store_seller_batch(lake, 9, "bc")
    store_seller_batch(lake, 14, "ad")
    assert read_silver_rows(lake) == row_multiset(
        [("a", "14"), ("b", "10"), ("c", "9"), ("d", "14")]
    )


def test_batch_with_null_branch_or_date_is_stored_and_overwritten(lake):
    for hour in (10, 14):
        store_seller_batch(lake, hour, [None, "a"], day=None)
    assert read_silver_rows(lake) == row_multiset([(None, "14"), ("a", "14")])


def test_corrupt_batch_raises_instead_of_being_treated_as_missing(lake):
    store_seller_batch(lake, 14, "a")
    (file,) = Path(lake.silver(SELLER).path).rglob("*.parquet")
    file.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="Parquet"):
        store_seller_batch(lake, 10, "a")


def test_silver_file_listing_does_not_launch_one_task_per_branch(spark, lake):
    store_seller_batch(lake, 10, map(str, range(100)))
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    silver_df = lake.silver(SELLER).read()

    new_job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    assert (
        sum(
            tracker.getStageInfo(stage_id).numTasks
            for job_id in new_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        < 50
    )
    assert silver_df.count() == 100
