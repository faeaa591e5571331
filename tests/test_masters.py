"""Tests for importing and exporting master files."""

import io
import re
from collections import Counter, defaultdict
from datetime import datetime, time
from decimal import Decimal

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.support import model
from tests.support.files import objects, make_workbook_file
from tests.support.frames import row_multiset, make_df, get_executed_plan, read_rows
from tillhouse.feeds import DETAIL, FEEDS, SELLER
from tillhouse.plans.masters import export_masters, import_masters
from tillhouse.plans.refresh import refresh
from tillhouse.queries import gold
from tillhouse.sources.masters import write_masters
from tillhouse.storage.direct import resolve_folder

KINDS = {int: "number", float: "number", bool: "boolean", datetime: "date"}


def write_master_file(root, branch: str, **columns) -> None:
    folder = root / DETAIL.folder / branch.removeprefix("default")
    folder.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.table(columns), folder / DETAIL.master_file)


def read_latest_masters(folder, feed) -> dict[str, list[dict] | None]:
    """Map each branch to the rows of its latest master file, or to None if that file is unreadable."""
    rows_by_branch = {}
    for file in sorted(
        read_rows(folder, "master_files"),
        key=lambda file: (file["modified_at"], file["object_id"]),
    ):
        if key_match := re.fullmatch(
            f"{feed.folder}/(?:([^/]+)/)?{feed.master_file}", file["object_key"]
        ):
            branch = key_match[1] or "default"
            try:
                rows = parquet.read_table(io.BytesIO(file["payload"])).to_pylist()
                rows_by_branch[branch] = [row | {"filial": branch} for row in rows]
            except (pa.ArrowInvalid, OSError):
                rows_by_branch[branch] = None
    return rows_by_branch


def to_text(value) -> str | None:
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)).normalize(), "f")
    if isinstance(value, bool | datetime):
        return str(value).lower().removesuffix(" 00:00:00")
    return None if value is None else str(value)


def expected_value_counts(
    rows: list[dict], all_ingested_rows: list[dict]
) -> list[tuple]:
    column_kinds = defaultdict(set)
    for name, value in (
        item for row in all_ingested_rows for item in row.items() if item[1] is not None
    ):
        column_kinds[name].add(
            "date" if isinstance(value, datetime) else KINDS.get(type(value), "text")
        )
    value_counts = Counter(
        (row["filial"], name, to_text(v))
        for row in rows
        for name, v in row.items()
        if v is not None
    )
    return [
        (
            branch,
            name,
            min(column_kinds[name]) if len(column_kinds[name]) == 1 else "text",
            text,
            n,
        )
        for (branch, name, text), n in value_counts.items()
    ]


def test_import_unifies_master_file_schemas_and_is_idempotent(spark, lake, tmp_path):
    root = tmp_path / "old"
    codes = {
        "default": 7,
        "01": 7891234567890.0,
        "_x_": 1.5,
        "são_2": "7-B",
        "a b+%20": None,
    }
    for branch, code in codes.items():
        dates = (
            pa.array([datetime(2024, 3, 1)], pa.timestamp("ns"))
            if code == 7
            else ["2024-03-01"]
        )
        times = [time(14, 30)] if code == 7 else pa.array([None], pa.float64())
        write_master_file(
            root,
            branch,
            data=dates,
            c_digo=[code],
            hora=times,
            filial=["other"],
            snapshot=[True],
        )
    write_master_file(root, "old/01", data=["stray"])

    for _ in range(2):
        report = import_masters(lake, str(root))

    assert row_multiset(report.select("status")) == row_multiset(
        [("bad_key",), *[("imported",)] * 5]
    )
    assert row_multiset(
        lake.gold(DETAIL)
        .read()
        .select("filial", "data", "c_digo", "hora", "sheet__snapshot")
    ) == row_multiset(
        (branch, "2024-03-01", to_text(code), "14:30:00" if code == 7 else None, True)
        for branch, code in codes.items()
    )
    assert lake.gold(SELLER).read().isEmpty()


def test_refresh_skips_branch_with_unreadable_master_until_import_succeeds(
    spark, lake, tmp_path
):
    root = tmp_path / "old"
    gold_table = lake.gold(DETAIL)
    write_master_file(root, "a", data=["01/02/2024"] * 100)
    # Corrupt the first Parquet page but keep the footer readable.
    (file,) = root.rglob("*.parquet")
    file.write_bytes(b"PAR1" + b"\xff" * 30 + file.read_bytes()[34:])
    raw_files = objects(
        spark,
        *(make_workbook_file([["Data"], ["01/03/2024"]], branch) for branch in "ab"),
    )

    assert import_masters(lake, str(root), [DETAIL]).first().status == "unreadable"
    refresh(lake, raw_files, [DETAIL])
    assert (
        row_multiset(gold_table.read().select("filial")) == row_multiset("b")
        and lake.logged("skipped_files").first().filial == "a"
    )

    write_master_file(root, "a", data=["01/02/2024"])
    import_masters(lake, str(root), [DETAIL])
    refresh(lake, raw_files, [DETAIL])
    assert row_multiset(gold_table.read().select("filial")) == row_multiset("aab")


def test_repeated_export_overwrites_files_and_failed_write_leaves_them_intact(
    spark, lake, tmp_path
):
    sales = [
        {"filial": branch, "valor_total": "R$ 1,50"}
        for branch in ("default", "_é", "_é", "a/b", "", "é" * 128)
    ]
    lake.with_history({SELLER: make_df(spark, "seller_master", sales)})
    root = tmp_path / "out"
    key = f"{SELLER.folder}/_é/{SELLER.master_file}"
    for _ in range(2):
        report = {
            row.filial: row[1:]
            for row in export_masters(lake, SELLER, str(root)).collect()
        }

    assert (
        report["_é"] == (key, 2, 1, Decimal(3))
        and len(list(root.rglob("*.parquet"))) == 2
    )
    assert report["a/b"] == report[""] == report["é" * 128] == (None,) * 4
    unwritable_df = spark.range(1).select(
        F.lit(key).alias("master__key"), F.struct().alias("no_fields")
    )
    with pytest.raises(Exception, match="no child field"):
        write_masters(unwritable_df, resolve_folder(spark, str(root))).collect()
    assert parquet.read_table(root / key).column_names == list(SELLER.columns)


def test_large_branch_is_fully_exported_by_dedicated_task_without_sorting(
    spark, tmp_path
):
    large_branch_size, n_small_branches = 300_000, 100
    key = (
        F.when(F.col("id") < 2 * large_branch_size, F.col("id") % 2)
        .otherwise(F.col("id") % n_small_branches + 2)
        .cast("string")
    )
    df = spark.range(2 * large_branch_size + 3 * n_small_branches).withColumn(
        "master__key", key
    )
    report = write_masters(df, resolve_folder(spark, str(tmp_path)))
    assert [
        "Sort" in writer_plan
        for writer_plan in get_executed_plan(report).split("MapInArrow")[1:]
    ] == [False, True]

    partition_ids = dict(report.select("object_key", F.spark_partition_id()).collect())

    assert [
        list(partition_ids.values()).count(partition_ids[name]) for name in "01"
    ] == [1, 1]
    assert sorted(parquet.read_table(tmp_path / "1")["id"].to_pylist()) == list(
        range(1, 2 * large_branch_size, 2)
    )
    assert Counter(
        parquet.read_metadata(file).num_rows for file in tmp_path.iterdir()
    ) == {large_branch_size: 2, 3: n_small_branches}


def test_importing_sample_masters_preserves_all_values(spark, samples):
    folder, expected = str(samples / "sf0.01"), []
    for feed in FEEDS:
        masters = read_latest_masters(folder, feed)
        rows = [row for branch_rows in masters.values() for row in branch_rows or ()]
        expected += [(feed.name, *count) for count in expected_value_counts(rows, rows)]
        expected += [
            (feed.name, branch, *[None] * 4)
            for branch, branch_rows in masters.items()
            if branch_rows is None
        ]
    assert row_multiset(gold.master_files_import(spark, folder)) == row_multiset(
        expected
    )


def test_merging_sample_workbooks_into_masters_matches_python_reference(spark, samples):
    folder = str(samples / "sf0.01")
    masters = read_latest_masters(folder, DETAIL)
    history = [row for branch_rows in masters.values() for row in branch_rows or ()]
    snapshots = [
        [
            row | {"filial": file["filial"]}
            for row in model.read_sheet_records(file["payload"])
        ]
        for file in model.get_valid_files(read_rows(folder, "bronze_objects"), "detail")
        if masters.get(file["filial"], []) is not None
    ]
    rows = model.apply_snapshots(
        history, snapshots, key=lambda row: (row["filial"], to_text(row.get("data")))
    )
    assert row_multiset(gold.detail_load_inferred_types(spark, folder)) == row_multiset(
        expected_value_counts(rows, sum(snapshots, history))
    )
