import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import model
from tests.support.frames import (
    row_multiset,
    list_data_files,
    make_df,
    get_executed_plan,
)
from tillhouse.feeds import DETAIL, SELLER
from tillhouse.operators.snapshots import get_latest_rows, replace_days
from tillhouse.plans.batches import to_versioned_snapshots
from tillhouse.session import setting
from tillhouse.storage import files
from tillhouse.storage.lake import Lake

ROW_SCHEMA = "filial string, data_venda string, numero_venda string"
HISTORY = [
    ("a", "01/03/2024", "1"),
    ("a", "02/03/2024", "2"),
    ("a", "02/03/2024", "3"),
    ("a", None, "4"),
    ("b", "02/03/2024", "5"),
]
BATCH = [
    ("a", "02/03/2024", "2", "web"),
    ("a", "03/03/2024", "6", "web"),
    ("a", "03/03/2024", "6", "web"),
    ("a", None, "7", "web"),
]
MERGED = [("a", "01/03/2024", "1", None), ("b", "02/03/2024", "5", None), *BATCH]


def make_snapshot(spark, rows, hour: int, schema: str = ROW_SCHEMA):
    return to_versioned_snapshots(
        make_df(
            spark,
            f"{schema}, extracted_at timestamp_ntz",
            [(*row, datetime(2024, 3, 10, hour)) for row in rows],
        )
    )


def read_gold_rows(gold, *extra_columns: str):
    return row_multiset(
        gold.read().select("filial", "data_venda", "numero_venda", *extra_columns)
    )


@pytest.fixture
def gold(lake):
    return lake.gold(SELLER)


def test_replace_days_replaces_whole_days_in_memory(spark):
    batch = make_df(spark, f"{ROW_SCHEMA}, canal string", BATCH)
    assert row_multiset(
        replace_days(make_df(spark, ROW_SCHEMA, HISTORY), batch, SELLER.day_key)
    ) == row_multiset(MERGED)


def test_merge_replaces_whole_days_and_is_idempotent(spark, gold):
    gold.load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    batch = make_snapshot(spark, BATCH, 10, f"{ROW_SCHEMA}, canal string")

    report = gold.merge(batch)
    assert read_gold_rows(gold, "canal") == row_multiset(MERGED)
    assert (
        report.rows_before,
        report.rows_removed,
        report.rows_added,
        report.rows_after,
    ) == (5, 3, 4, 6)
    assert row_multiset(report.days) == row_multiset(
        [
            ("a", "02/03/2024", "replaced", 2, 1),
            ("a", "03/03/2024", "inserted", 0, 2),
            ("a", None, "replaced", 1, 1),
        ]
    )

    files_before = list_data_files(gold.path)
    assert gold.merge(batch).rows_added == gold.merge(batch.limit(0)).rows_added == 0
    assert list_data_files(gold.path) == files_before


def test_out_of_order_snapshots_match_chronological_merge(spark, gold):
    rng = random.Random(4)
    days = [
        "29/02/2024",
        "01/03/2024",
        "2024-03-01",
        "31/02/2024",
        "01/01/0001",
        "",
        None,
    ]
    history, *snapshots = (
        [(rng.choice(["01", "1", "_"]), rng.choice(days), str(hour)) for _ in range(12)]
        for hour in range(7)
    )
    expected = row_multiset(
        model.apply_snapshots(history, snapshots, key=lambda row: row[:2])
    )

    gold.load_history(make_df(spark, ROW_SCHEMA, history))
    for first, second in ((4, 1), (0, 5), (3, 2)):
        gold.merge(
            make_snapshot(spark, snapshots[first], first).union(
                make_snapshot(spark, snapshots[second], second)
            )
        )

    assert read_gold_rows(gold) == expected
    all_versions = make_df(spark, ROW_SCHEMA, sum(snapshots, history))
    assert (
        row_multiset(get_latest_rows(all_versions, SELLER.day_key, "numero_venda"))
        == expected
    )


def test_merge_rewrites_only_the_affected_partition(spark, gold):
    gold.load_history(
        make_df(
            spark,
            ROW_SCHEMA,
            [
                (branch, day, "1")
                for branch in "abcdef"
                for day in ("02/02/2024", "01/02/2024", None)
            ],
        )
    )
    files_before = list_data_files(gold.path)

    gold.merge(make_snapshot(spark, [("a", "01/02/2024", "2")], 10))

    assert (
        len({Path(name).parent for name in files_before - list_data_files(gold.path)})
        == 1
    )
    assert gold.read().count() == 18


def test_type_widening_applies_to_existing_and_new_rows(spark, gold):
    gold.load_history(
        make_df(
            spark,
            f"{ROW_SCHEMA}, code bigint, qtd bigint",
            [("a", "01/01/2024", "1", 7891234567890, 2)],
        )
    )
    gold.merge(
        make_snapshot(
            spark,
            [("a", "01/02/2024", "2", 7.5, 1.5)],
            10,
            f"{ROW_SCHEMA}, code double, qtd double",
        )
    )
    gold.merge(
        make_snapshot(
            spark,
            [("a", "01/03/2024", "3", "41145-B")],
            11,
            f"{ROW_SCHEMA}, code string",
        )
    )
    assert row_multiset(gold.read().select("code", "qtd")) == row_multiset(
        [("7891234567890", 2.0), ("7.5", 1.5), ("41145-B", None)]
    )


def test_timestamp_keys_in_history_are_matched_as_strings(spark, lake):
    timestamp_rows = [
        ("a", datetime(2024, 3, 1), "1"),
        ("a", datetime(2024, 3, 1, 9), "2"),
    ]
    history = make_df(
        spark,
        ROW_SCHEMA.replace("data_venda string", "data_venda timestamp_ntz"),
        timestamp_rows,
    )
    batch = [("a", "2024-03-01", "3"), ("a", "Total", "4")]
    expected = row_multiset([("a", "2024-03-01 09:00:00", "2"), *batch])

    lake.with_history({SELLER: history}).gold(SELLER).merge(
        make_snapshot(spark, batch, 10)
    )

    assert read_gold_rows(lake.gold(SELLER)) == expected
    assert (
        row_multiset(
            replace_days(history, make_df(spark, ROW_SCHEMA, batch), SELLER.day_key)
        )
        == expected
    )


def test_merge_above_broadcast_threshold_produces_same_rows(spark, gold):
    gold.load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1):
        gold.merge(make_snapshot(spark, BATCH, 10, f"{ROW_SCHEMA}, canal string"))
    assert read_gold_rows(gold, "canal") == row_multiset(MERGED)


def test_missing_table_reads_as_empty_and_can_be_initialized_with_undated_rows(
    spark, gold
):
    assert gold.read().isEmpty() and set(SELLER.columns) < set(gold.read().columns)
    gold.merge(make_snapshot(spark, [], 9))
    gold.merge(make_snapshot(spark, [("a", "Total", "1")], 10))
    gold.merge(make_snapshot(spark, [("a", "01/03/2024", "2"), ("b", None, "3")], 11))
    assert read_gold_rows(gold) == row_multiset(
        [("a", "Total", "1"), ("a", "01/03/2024", "2"), ("b", None, "3")]
    )


@pytest.mark.parametrize(
    "damaged", ["sale_date=2024-03-02/*/*.parquet", "_notes/*.json"]
)
def test_corrupt_table_is_not_treated_as_a_first_run(spark, gold, damaged):
    gold.load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    files_before = list_data_files(gold.path)
    for file in Path(gold.path).glob(damaged):
        file.write_bytes(b"damaged on purpose")

    with setting(spark, "spark.sql.files.ignoreCorruptFiles", True):
        with pytest.raises(Exception, match="FAILED_READ_FILE|Checksum"):
            gold.merge(make_snapshot(spark, [("a", "02/03/2024", "9")], 10))
        with pytest.raises(Exception, match="FAILED_READ_FILE|Checksum"):
            gold.read_branch("a").collect()
    assert list_data_files(gold.path) == files_before


def test_data_files_without_metadata_are_not_treated_as_a_first_run(spark, gold):
    make_df(spark, ROW_SCHEMA, HISTORY).write.parquet(gold.path)
    with pytest.raises(ValueError, match="no note"):
        gold.merge(make_snapshot(spark, HISTORY, 10))


def test_merge_does_not_scan_days_outside_the_batch(spark, gold):
    gold.load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    (other_day_file,) = Path(gold.path).glob("sale_date=2024-03-01/*/*.parquet")
    other_day_file.write_bytes(b"damaged on purpose, so that opening it would fail")
    report = gold.merge(make_snapshot(spark, [("a", "02/03/2024", "9")], 10))
    assert (report.rows_before, report.rows_after) == (5, 4)


def test_backfilling_one_branch_does_not_scan_that_day_in_other_branch_groups(
    spark, tmp_path
):
    gold = Lake(spark, str(tmp_path), branch_groups=64).gold(SELLER)
    gold.load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    (branch_b_file,) = gold.read_branch("b").inputFiles()
    Path(branch_b_file.removeprefix("file://")).write_bytes(
        b"damaged on purpose, so that opening it would fail"
    )
    current_day_rows = [(branch, "10/03/2024", "8") for branch in "ab"]
    report = gold.merge(
        make_snapshot(
            spark, [("a", "02/03/2024", "9"), ("a", None, "9"), *current_day_rows], 10
        )
    )
    assert (report.rows_removed, report.rows_added) == (3, 4)


def test_load_history_uses_declared_types_so_first_merge_does_not_rewrite_other_days(
    spark, lake
):
    gold = lake.gold(DETAIL)
    gold.load_history(
        make_df(
            spark,
            "detail_master",
            [{"filial": "a", "data": "01/03/2024", "c_digo": 7, "qtd": 1}],
        )
    )
    files_before = list_data_files(gold.path)
    row = {
        "filial": "a",
        "data": "02/03/2024",
        "c_digo": "7-B",
        "qtd": 0.5,
        "extracted_at": datetime(2024, 3, 2),
    }
    gold.merge(to_versioned_snapshots(make_df(spark, "detail_batches", [row])))
    assert files_before < list_data_files(gold.path)


def test_interrupted_partition_overwrite_loses_no_rows_and_is_recovered_by_next_merge(
    spark, gold, monkeypatch
):
    def fail_during_overwrite(*_) -> None:
        shutil.rmtree(Path(gold.path) / "sale_date=2024-03-02")
        raise OSError(
            "lost on purpose, between removing old partitions and moving in the new"
        )

    gold.load_history(
        make_df(
            spark,
            ROW_SCHEMA,
            HISTORY + (extra_history := [(b, "02/03/2024", "0") for b in "cdefghij"]),
        )
    )
    backfill_rows = [(branch, "02/03/2024", "1", None) for branch in "klmnopqrstuvwxyz"]
    expected = MERGED + backfill_rows + [(*row, None) for row in extra_history]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(files, "overwrite_partitions", fail_during_overwrite)
        gold.merge(
            make_snapshot(
                spark, BATCH + backfill_rows, 10, f"{ROW_SCHEMA}, canal string"
            )
        )
    assert read_gold_rows(gold, "canal") == row_multiset(expected)

    report = gold.merge(make_snapshot(spark, [("z", "09/03/2024", "8")], 11))

    stored_rows = spark.read.parquet(gold.path).select(
        "filial", "data_venda", "numero_venda"
    )
    assert row_multiset(stored_rows) == row_multiset(
        [("z", "09/03/2024", "8"), *(row[:3] for row in expected)]
    )
    assert report.rows_after == len(expected) + 1


def test_interrupted_history_load_blocks_merges_and_can_be_retried(spark, gold):
    history = make_df(spark, ROW_SCHEMA, HISTORY).checkpoint()
    with pytest.raises(Exception, match="lost"):
        gold.load_history(
            history.withColumn("numero_venda", F.raise_error("lost").cast("string"))
        )
    with pytest.raises(ValueError, match="load it again"):
        gold.merge(make_snapshot(spark, HISTORY, 10))
    gold.load_history(history)
    assert read_gold_rows(gold) == row_multiset(HISTORY)


def test_write_failure_during_merge_leaves_table_unchanged(spark, gold):
    gold.load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    failing_expr = F.when(
        F.col("numero_venda") == "7", F.raise_error("lost")
    ).otherwise("web")
    with pytest.raises(Exception, match="lost"):
        gold.merge(
            make_snapshot(spark, BATCH, 10, f"{ROW_SCHEMA}, canal string")
            .checkpoint()
            .withColumn("canal", failing_expr)
        )
    assert read_gold_rows(gold) == row_multiset(HISTORY)


def test_task_retries_do_not_duplicate_rows(spark, gold):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose, after the rows were handed on")

    history = make_df(spark, ROW_SCHEMA, HISTORY)
    batch = make_snapshot(spark, BATCH, 10, f"{ROW_SCHEMA}, canal string")
    gold.load_history(history.mapInArrow(fail_first_attempt, history.schema))
    report = gold.merge(batch.mapInArrow(fail_first_attempt, batch.schema))

    assert read_gold_rows(gold, "canal") == row_multiset(MERGED)
    assert (report.rows_removed, report.rows_after) == (3, 6)


def test_history_is_loaded_only_once(spark, lake):
    lake.gold(SELLER).load_history(make_df(spark, ROW_SCHEMA, HISTORY))
    with pytest.raises(FileExistsError):
        lake.with_history({SELLER: make_df(spark, ROW_SCHEMA, HISTORY)})


def test_match_by_day_replaces_rows_regardless_of_date_format(spark, tmp_path):
    gold = Lake(spark, str(tmp_path), match_by_day=True).gold(SELLER)
    unchanged_rows = [("a", "02/03/2024", "4"), ("a", "2024-03-02", "5")]
    batch = [("a", "2024-03-01", "6"), ("a", None, "7")]
    gold.load_history(
        make_df(
            spark,
            ROW_SCHEMA,
            [
                ("a", "01/03/2024", "1"),
                ("a", "2024-03-01 09:00:00", "2"),
                ("a", "Total", "3"),
                *unchanged_rows,
            ],
        )
    )
    gold.merge(make_snapshot(spark, batch, 10))
    assert read_gold_rows(gold) == row_multiset(unchanged_rows + batch)


def test_snapshot_increments_are_appended_exactly_once(spark, gold):
    increment_rows = [("a", "01/03/2024", "1")]
    actions = [
        gold.merge(make_snapshot(spark, increment_rows, 10), increment)
        .days.first()
        .action
        for increment in (0, 1, 1)
    ]
    assert actions == ["inserted", "extended", "kept"]
    assert read_gold_rows(gold) == row_multiset(increment_rows * 2)


def test_full_snapshot_supersedes_its_increments(spark, lake):
    gold = lake.gold(SELLER)
    increment_rows = [("a", "01/03/2024", "1")]
    for rows, increment in (
        (increment_rows, 0),
        (increment_rows * 3, None),
        (increment_rows, 1),
    ):
        gold.merge(make_snapshot(spark, rows, 10), increment)
    assert read_gold_rows(gold) == row_multiset(increment_rows * 3)


def test_bad_snapshots_can_be_rolled_back_and_are_ignored_on_replay(spark, tmp_path):
    gold = Lake(spark, str(tmp_path), keep_replaced=True).gold(SELLER)
    gold.load_history(
        make_df(spark, f"{ROW_SCHEMA}, code double", [(*row, 1e7) for row in HISTORY])
    )
    earlier_rows = [("a", "01/03/2024", "good")] * 2
    later_rows = [("b", "02/03/2024", "later")]
    days = [
        ("a", "01/03/2024"),
        ("a", "02/03/2024"),
        ("a", None),
        ("a", "05/03/2024"),
        ("b", "02/03/2024"),
    ]
    bad_snapshot = make_snapshot(
        spark, [(*day, "bad", "x") for day in days], 12, f"{ROW_SCHEMA}, code string"
    )
    for _ in range(2):
        valid_snapshots = make_snapshot(spark, earlier_rows, 10).union(
            make_snapshot(spark, later_rows, 14)
        )
        gold.merge(bad_snapshot.unionByName(valid_snapshots, allowMissingColumns=True))

    rollback_range = datetime(2024, 3, 10, 12), datetime(2024, 3, 10, 14)
    assert row_multiset(gold.undo(*rollback_range)) == row_multiset(days[:4])
    assert (
        gold.merge(bad_snapshot).rows_after == 6
        and gold.undo(*rollback_range).isEmpty()
    )
    restored_rows = [(*row, "10000000") for row in HISTORY[1:4]]
    assert read_gold_rows(gold, "code") == row_multiset(
        restored_rows + [(*row, None) for row in earlier_rows + later_rows]
    )
    assert (
        gold.merge(
            make_snapshot(spark, [("a", "02/03/2024", "newer")], 15)
        ).rows_removed
        == 2
    )


def test_reads_by_day_or_branch_use_partition_pruning(spark, tmp_path):
    gold = Lake(spark, str(tmp_path), branch_groups=64).gold(SELLER)
    gold.load_history(
        make_df(
            spark,
            ROW_SCHEMA,
            [*HISTORY, ("são_1", "01/03/2024", "6"), ("são_01", "01/03/2024", "7")],
        )
    )
    day_df = gold.read().filter(F.col("sale_date") == date(2024, 3, 1))
    assert "PartitionFilters: [isnotnull(sale_date" in get_executed_plan(day_df)

    branch_df = Lake(spark, str(tmp_path)).gold(SELLER).read_branch("SÃO 01")
    assert (
        row_multiset(branch_df.select("numero_venda")) == row_multiset(["7"])
        and len(branch_df.inputFiles()) == 1
    )
    assert "PartitionFilters: [isnotnull(branch_group" in get_executed_plan(branch_df)
    assert gold.read_branch("nowhere").isEmpty()
