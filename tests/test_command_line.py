from tests.support.files import objects, make_report_file, make_workbook_file
from tests.support.frames import row_multiset
from tests.support.pdfs import sale_line
from tillhouse.__main__ import main
from tillhouse.analytics.reconciliation import compare_days
from tillhouse.analytics.revenue import compute_daily_revenue
from tillhouse.feeds import DETAIL, SELLER
from tillhouse.plans.catalog import archive_objects, export_folder

FILES = [
    make_report_file(["Casa Azul", "ANA", sale_line(1)], "loja_a"),
    make_report_file(["BIA", sale_line(2)], "loja_b"),
    make_workbook_file([["Data"], ["01/03/2024"]], "loja_a"),
]


def test_archives_and_refreshes_raw_folder(spark, lake, tmp_path):
    export_folder(objects(spark, *FILES), str(tmp_path / "raw"))
    common_args = [
        "--lake",
        lake.root,
        "--raw",
        str(tmp_path / "raw"),
        "--date",
        "2024-03-01",
    ]

    main(["archive", *common_args])
    main(
        [
            "refresh",
            *common_args,
            "--feed",
            "seller",
            "--branches",
            "Loja A",
            "--letterhead",
            "casa azul",
        ]
    )
    main(["silver", *common_args, "--feed", "detail"])
    main(["gold", "--lake", lake.root, "--date", "2024-03-01"])

    assert lake.archive.read().count() == 3
    assert row_multiset(
        lake.gold(SELLER).read().select("filial", "vendedor")
    ) == row_multiset([("loja_a", "ANA")])
    assert lake.gold(DETAIL).read().count() == 1


def test_watch_loads_archive_into_gold_for_analytics(spark, lake):
    archive_objects(lake, objects(spark, *FILES))
    main(["watch", "--lake", lake.root, "--objects", lake.archive.path])

    detail_df = lake.gold(DETAIL).read()
    seller_df = lake.gold(SELLER).read()
    assert row_multiset(
        compute_daily_revenue(seller_df).select("filial", "revenue")
    ) == row_multiset([("loja_a", 10), ("loja_b", 10)])
    assert row_multiset(
        compare_days(detail_df, seller_df).select("status")
    ) == row_multiset([("different",), ("seller_only",)])


def test_runs_query_by_name(spark, samples, tmp_path):
    main(
        [
            "query",
            "gold_preview",
            "--tables",
            str(samples / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).selectExpr("max(row_no)").first()[0]
        == 5
    )
