from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.files import objects, make_workbook_file
from tests.support.frames import row_multiset, make_df
from tillhouse.feeds import DETAIL, SELLER
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming import handlers
from tillhouse.streaming.arrivals import read_hourly_arrivals, start_arrivals_query
from tillhouse.streaming.increments import (
    process_available,
    read_parquet_stream,
    replay_table_as_stream,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


def append_to_inbox(df, inbox: str) -> None:
    df.coalesce(1).write.mode("append").parquet(inbox)


def make_sales(spark, hour: int, *sellers: str):
    common_values = (
        "Rui",
        "Venda",
        "01/03/2024",
        "1",
        "R$ 10,00",
        "R$ 1,00",
        "R$ .",
        "01",
        date(2024, 3, 1),
    )
    return make_df(
        spark,
        "seller_batches",
        [(seller, *common_values, datetime(2024, 3, 1, hour)) for seller in sellers],
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_micro_batches(
    spark, lake, tmp_path, n_files
):
    source_df = make_df(spark, "refresh_runs", [{"run_id": n % 40} for n in range(60)])
    batches = []
    source_df.repartition(n_files).write.parquet(str(tmp_path / "refresh_runs.parquet"))

    stream = replay_table_as_stream(spark, str(tmp_path), "refresh_runs")
    process_available(
        stream,
        lambda batch_df, _: batches.append(batch_df.collect()),
        lake.checkpoint("replay"),
    )

    assert len(batches) == 3 and row_multiset(sum(batches, [])) == row_multiset(
        source_df
    )


def test_restart_reads_only_new_files_and_late_file_does_not_overwrite_newer_data(
    spark, lake, inbox
):
    merge = handlers.make_file_merge_handler(lake, [DETAIL])
    batch_sizes = []

    def run_stream() -> None:
        stream = read_parquet_stream(
            spark, inbox, SCHEMAS["bronze_objects"], files_per_increment=1
        )
        process_available(
            stream,
            lambda batch_df, batch_id: (
                batch_sizes.append(batch_df.count()),
                merge(batch_df, batch_id),
            ),
            lake.checkpoint("files"),
        )

    append_to_inbox(
        objects(
            spark,
            make_workbook_file([["Data", "Nº Venda"], ["01/03/2024", 2]], hour=18),
        ),
        inbox,
    )
    run_stream()
    late_file = make_workbook_file(
        [["Data", "Nº Venda", "Caixa"], ["01/03/2024", 1, "A"], ["05/01/2020", 3, "B"]],
        hour=10,
    )
    append_to_inbox(
        objects(spark, late_file, late_file | {"payload": b""}, first_id=1), inbox
    )
    run_stream()

    assert batch_sizes == [1, 2]
    assert row_multiset(
        lake.gold(DETAIL).read().select("n_venda", "caixa")
    ) == row_multiset([(2, None), (3, "B")])
    assert row_multiset(lake.quarantined("files").select("status")) == row_multiset(
        [("empty",)]
    )


def test_crash_after_write_causes_no_data_loss_or_duplicates(spark, lake, inbox):
    for hour, sellers in (
        (10, ["ANA", "EVA"]),
        (18, ["ANA"]),
        (18, ["ANA", "BIA"]),
        (14, ["EVA"]),
    ):
        append_to_inbox(make_sales(spark, hour, *sellers), inbox)
    stream = read_parquet_stream(
        spark, inbox, SCHEMAS["seller_batches"], files_per_increment=1
    )
    processed_batch_ids = []

    def process_batch(batch_df, batch_id: int) -> None:
        handlers.make_row_merge_handler(lake, SELLER)(batch_df, batch_id)
        handlers.make_seller_day_totals_handler(lake)(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == [0, 1, 2]:
            raise InterruptedError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        process_available(stream, process_batch, lake.checkpoint("sales"))
    process_available(stream, process_batch, lake.checkpoint("sales"))

    assert processed_batch_ids == [0, 1, 2, 2, 3]
    assert row_multiset(lake.gold(SELLER).read().select("vendedor")) == row_multiset(
        [("ANA",), ("ANA",), ("BIA",)]
    )
    totals_df = handlers.read_seller_day_totals(lake).select(
        "vendedor", "n_sales", "revenue", "supervisor_commission"
    )
    assert row_multiset(totals_df) == row_multiset(
        [("ANA", 2, Decimal(20), 0), ("BIA", 1, Decimal(10), 0)]
    )


@pytest.mark.parametrize("files_per_increment", [(1, 3), (3, 1)])
def test_new_checkpoint_causes_no_data_loss_or_duplicates(
    spark, lake, inbox, files_per_increment
):
    for sellers, size in zip((["ANA", "BIA"], ["EVA"]), files_per_increment):
        for seller in sellers:
            append_to_inbox(make_sales(spark, 18, seller), inbox)
        stream = read_parquet_stream(spark, inbox, SCHEMAS["seller_batches"], size)
        process_available(
            stream,
            handlers.make_row_merge_handler(lake, SELLER),
            lake.checkpoint(f"of_{size}"),
        )
    assert row_multiset(lake.gold(SELLER).read().select("vendedor")) == row_multiset(
        [("ANA",), ("BIA",), ("EVA",)]
    )


def test_arrival_counts_persist_across_restarts(spark, lake, inbox):
    for hours in ([10, 18], [10]):
        append_to_inbox(
            objects(spark, *(make_workbook_file([], hour=hour) for hour in hours)),
            inbox,
        )
        start_arrivals_query(
            lake, read_parquet_stream(spark, inbox, SCHEMAS["bronze_objects"], 1)
        ).awaitTermination()
    assert row_multiset(
        read_hourly_arrivals(lake).selectExpr("hour(hour_start)", "n_files")
    ) == row_multiset([(10, 2), (18, 1)])
