from datetime import date, datetime

import pytest

from tests.support.files import (
    BATCH_DATE,
    objects,
    make_report_file,
    make_workbook_file,
)
from tests.support.frames import row_multiset, list_data_files, make_df
from tillhouse.feeds import SELLER
from tillhouse.plans.capture import capture_reports
from tillhouse.plans.catalog import archive_objects, export_folder
from tillhouse.plans.validation import validate
from tillhouse.sources.folder import fetch_files, scan_folder
from tillhouse.storage.direct import resolve_folder

BRANCHES = ["default", "01", "_x_", "são_joão___2", "a b+%20"]


def make_response(
    response_id: int,
    extraction_id: int,
    received_at: datetime,
    payload: bytes = b"%PDF",
) -> tuple:
    return response_id, extraction_id, "Loja A", received_at, "text/html", payload


def test_archive_is_append_only_and_keeps_every_version(spark, lake):
    morning, evening = (
        make_report_file([], "01", hour=hour) | {"payload": b"same"}
        for hour in (10, 18)
    )
    first_batch_df = objects(
        spark,
        morning | {"payload": b"twin"},
        morning,
        morning | {"object_key": "stray"},
    )
    assert row_multiset(
        archive_objects(lake, first_batch_df).select("object_key")
    ) == row_multiset([("stray",)])
    initial_files = list_data_files(lake.archive.path)

    archive_objects(lake, first_batch_df)
    assert list_data_files(lake.archive.path) == initial_files
    archive_objects(
        lake, objects(spark, morning | {"payload": b"changed"}, evening, first_id=5)
    )

    assert initial_files < list_data_files(lake.archive.path)
    assert row_multiset(
        lake.archive.read().select("object_id", "filial", "payload")
    ) == row_multiset([(1, "01", b"same"), (6, "01", b"same")])


def test_earlier_response_replaces_stored_response_across_dates(spark, lake):
    after_midnight = [
        make_response(2, 1, datetime(2024, 3, 2)),
        make_response(3, 2, datetime(2024, 3, 2), b"<html>"),
    ]
    missing_pdf_df = capture_reports(
        lake, make_df(spark, "captured_responses", after_midnight * 2)
    )
    assert [row.extraction_id for row in missing_pdf_df.collect()] == [2]
    initial_files = list_data_files(lake.captured_reports.path)
    capture_reports(lake, make_df(spark, "captured_responses", after_midnight))
    assert list_data_files(lake.captured_reports.path) == initial_files

    capture_reports(
        lake,
        make_df(
            spark,
            "captured_responses",
            [make_response(9, 1, datetime(2024, 3, 1, 23), b"%PDF-early")],
        ),
    )

    stored_df = lake.captured_reports.as_objects().select("object_id", "object_key")
    assert row_multiset(stored_df) == row_multiset(
        [(9, "venda_vendedores/loja_a/venda_vendedores_2024-03-01.pdf")]
    )
    on_disk_df = (
        spark.read.parquet(lake.captured_reports.path).select("payload").dropna()
    )
    assert row_multiset(on_disk_df) == row_multiset([(b"%PDF-early",)])


def test_folder_export_round_trips_latest_file_per_key(spark, tmp_path):
    root = f"file://{tmp_path}/raw files"
    reports = [
        make_report_file([], branch, hour=18) | {"payload": branch.encode()}
        for branch in BRANCHES
    ]
    other_files = [
        make_report_file([], hour=10),
        make_report_file([], day=date(2024, 3, 2)),
        make_workbook_file([]),
        make_report_file([], ".."),
    ]
    export_df = export_folder(objects(spark, *reports, *other_files), root)
    assert export_df.filter("is_written").count() == len(reports) + 2
    assert export_df.filter("NOT is_written").collect() == [
        (other_files[-1]["object_key"], False)
    ]

    expected = [(file["object_key"], file["payload"]) for file in reports]
    assert row_multiset(
        scan_folder(spark, root, [SELLER], BATCH_DATE).select("object_key", "payload")
    ) == row_multiset(expected)
    assert scan_folder(spark, root).count() == len(reports) + 2
    assert scan_folder(spark, root, batch_date=date(2020, 1, 1)).isEmpty()
    expected += [("absent/file.pdf", None), ("../outside", None)]
    (tmp_path / "outside").write_text("not below the root")
    assert row_multiset(
        fetch_files(make_df(spark, "object_key string", expected), root)
    ) == row_multiset(expected)


def test_fetch_raises_on_read_errors_other_than_file_not_found(spark, tmp_path):
    (tmp_path / "a_folder.pdf").mkdir()
    with pytest.raises(Exception, match="directory"):
        fetch_files(
            make_df(spark, "object_key string", [("a_folder.pdf",)]), str(tmp_path)
        ).collect()


def test_empty_file_on_disk_is_quarantined(spark, lake, tmp_path):
    export_folder(
        objects(
            spark, make_report_file([], "a b") | {"payload": b""}, make_report_file([])
        ),
        str(tmp_path / "raw"),
    )
    validate(lake, scan_folder(spark, str(tmp_path / "raw")))
    expected = [("venda_vendedores/a b/venda_vendedores_2024-03-01.pdf", "empty")]
    assert (
        lake.quarantined("files").select("object_key", "status").collect() == expected
    )


def test_resolve_folder_uses_session_s3_endpoint_and_credentials(spark):
    session = spark.newSession()
    # The endpoints and credentials are fake; no network requests are made.
    s3a_config = {
        "endpoint": "store.example:9000",
        "endpoint.region": "eu-west-1",
        "connection.ssl.enabled": "false",
        "path.style.access": "true",
        "access.key": "made-up",
        "secret.key": "also-made-up",
        "bucket.gold.endpoint": "https://gold.example",
    }
    for name, value in s3a_config.items():
        session.conf.set(f"fs.s3a.{name}", value)

    for bucket, scheme, endpoint in (
        ("raw", "http", "store.example:9000"),
        ("gold", "https", "gold.example"),
    ):
        folder = resolve_folder(session, f"s3a://{bucket}/sales/")
        filesystem, path = folder.located
        (options,) = filesystem.__reduce__()[1]
        actual = [
            options[name]
            for name in (
                "scheme",
                "endpoint_override",
                "secret_key",
                "force_virtual_addressing",
            )
        ]
        assert (path, actual) == (
            f"{bucket}/sales",
            [scheme, endpoint, "also-made-up", False],
        )
        assert "made-up" not in repr(folder)
