"""Builders for the raw (bronze) objects used in tests."""

from datetime import date, datetime, time

from tests.support.frames import make_df
from tests.support.pdfs import make_report_pdf
from tests.support.workbooks import biff

BATCH_DATE = date(2024, 3, 1)


def _stored(key: str, payload: bytes, branch: str, day: date, hour: int) -> dict:
    key = key.format("" if branch == "default" else f"{branch}/", day)
    return {
        "object_key": key,
        "modified_at": datetime.combine(day, time(hour)),
        "payload": payload,
    }


def make_workbook_file(
    sheet: list,
    branch: str = "default",
    day: date = BATCH_DATE,
    hour: int = 10,
    write=biff,
) -> dict:
    return _stored(
        "venda_detalhado/{}venda_detalhada_{}.xlsx", write(sheet), branch, day, hour
    )


def make_report_file(
    lines: list[str], branch: str = "default", day: date = BATCH_DATE, hour: int = 10
) -> dict:
    return _stored(
        "venda_vendedores/{}venda_vendedores_{}.pdf",
        make_report_pdf("\n".join(lines)),
        branch,
        day,
        hour,
    )


def objects(spark, *files: dict, first_id: int = 0):
    return make_df(
        spark,
        "bronze_objects",
        [
            file | {"object_id": object_id}
            for object_id, file in enumerate(files, first_id)
        ],
    )
