"""Small input tables covering the edge cases their schemas allow. All data is synthetic."""

import random
from datetime import datetime, timedelta

from tests.support.pdfs import sale_line

BRANCHES = ["default", "01", "1", "_x_", "são_joão___2", ""]
BRANCH_LISTS = [
    None,
    "",
    " , ",
    "DEFAULT,01",
    " x ,\t01\u00a0,,1",
    "-x-",
    "São João - 2,são joão / 2",
    "İ,😀",
]
DAYS = [
    "28/02/2024",
    "29/02/2024",
    "01/03/2024",
    "04/03/2024",
    "10/03/2024",
    "15/03/2024",
    "31/12/2023",
]
EDGE_CASE_DAYS = [
    "31/02/2024",
    "00/00/0000",
    "",
    " 01/03/2024",
    "1/3/2024",
    "2024-03-01",
    "2024-03-01 08:00:00",
    "01/03/2024 9h",
]
AMOUNTS = [
    "R$ 1.234,56",
    "R$80,00",
    "R$\u00a030,00",
    "R$ 1.000",
    "R$ 7,125",
    "R$ 0,00",
    "R$ -3,33",
    "R$ 0,07",
]
EDGE_CASE_AMOUNTS = [
    "R$ 1,2,3",
    "R$ .",
    "",
    "R$ 99.999.999.999.999.999,99",
    ",5",
    "1e3",
]
SELLERS = ["ANA", "ana", "ÂNGELA", "Zé", "Desconhecido", "Página 2", ""]
CUSTOMERS = [
    "Rui Dias",
    " rui\u00a0 dias",
    "Rúi Dias",
    "cliente  padrao",
    "",
    "\t",
    "Lia 😀",
]
SALE_NUMBERS = ["1", "001", "2", "0", "000", "3", "99999999999999999999"]
# One of these falls in the hour that New York skips for daylight saving time.
TIMES = [
    datetime(2024, 3, day, hour, 30) for day in (1, 4, 6, 10) for hour in (2, 14, 18)
]
REPORT_LINES = [
    *(
        "   LOJA EXEMPLO LTDA",
        "a@b",
        "02/03/2024",
        "Vendedor \t Supervisor",
        "",
        " \u00a0\r",
        "Página 2",
    ),
    *(
        "ANA PAULA      CARLA",
        "BIA CENTRO   CARLA",
        "DORA NUNES CARLA",
        "Zé\u00a0 Rui  Eva",
    ),
    *(
        "Total Venda: R$ 20,00\r",
        "total venda: R$ -1,00",
        "TOTAL VENDA: ?",
        "Total   Venda: R$ 5,00",
    ),
    *(
        "Período: 28/02/2024 a 10/03/2024",
        "Período:\t01/03/2024  a 01/03/2024",
        "Período: 31/02/2024 a 15/03/2024",
    ),
    *(
        sale_line("0007"),
        sale_line(8, "04/03/2024", "1,2,3") + "\t\r",
        sale_line("٣", "31/02/2024"),
    ),
    *(
        sale_line(9, customer="CLIENTE PADRAO"),
        sale_line(9, customer="Total Venda:"),
        sale_line(10, customer=""),
    ),
    *(
        sale_line(11, amount="-20,00"),
        sale_line(12).replace("Venda", "Devolução"),
        sale_line(13, customer="A\rB $1"),
    ),
]
HEADERS = [
    "Data",
    " DATA ",
    "Qtd.",
    "Qtd",
    "Qtd",
    "qtd_2",
    "Qtd.1",
    "%",
    "",
    None,
    "Unnamed: 1",
    "Filial",
    "cells",
]
CELLS = [
    *(
        ("number", "12"),
        ("number", "-59.9"),
        ("number", "3.0"),
        ("number", "100000000000000000000"),
    ),
    *(
        ("text", "12"),
        ("text", ""),
        ("boolean", "TRUE"),
        ("date", "2024-03-10 02:30:00"),
    ),
    *(("error", "#N/A"), ("empty", None)),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_object_key(template: str) -> str:
        folder = pick(
            [
                "",
                "",
                "01/",
                "_x_/",
                "são_joão___2/",
                "default/",
                "a/b/",
                "/",
                "../",
                "a b=%20/",
            ]
        )
        return template.format(
            folder, pick(["2024-03-01", "2024-03-10", "2024-03-10", "2024-02-31"])
        )

    def make_seller_row() -> tuple:
        amounts = (pick(AMOUNTS * 3 + EDGE_CASE_AMOUNTS) for _ in range(3))
        dimensions = pick(SELLERS), pick(CUSTOMERS), pick(["Venda", "VENDA", "Troca"])
        return (
            *dimensions,
            pick(DAYS * 4 + EDGE_CASE_DAYS),
            pick(SALE_NUMBERS),
            *amounts,
            pick(BRANCHES),
        )

    def make_detail_row(codes: list, quantities: list) -> tuple:
        descriptions = [None, "Saia", "saia ", "😀", chr(0xFFFF)]
        notes = [None, None, "a\nb"]
        product = (
            pick(codes),
            pick(descriptions),
            pick([None, "A", "a"]),
            pick(quantities),
        )
        amounts = (
            pick([None, 0.0, -0.0, 1.005, -2.675, 80.0, 30.0, 1234.56])
            for _ in range(2)
        )
        rest = (
            pick([None, "Pix"]),
            pick([None, True, False]),
            pick(notes),
            pick([*BRANCHES[1:], "new"]),
        )
        return (
            pick([None, "Total", *DAYS * 3, *EDGE_CASE_DAYS]),
            pick([None, 0, 1, 2]),
            *product,
            *amounts,
            *rest,
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 10)

    def add_batch_metadata(row: tuple) -> tuple:
        timestamp = pick(TIMES)
        return *row, timestamp.date() - timedelta(days=timestamp.hour < 3), timestamp

    workbook_template = "venda_detalhado/{}venda_detalhada_{}.xlsx"
    report_template = "venda_vendedores/{}venda_vendedores_{}.pdf"
    payloads = [
        b"",
        b"%PDF-a",
        b"%PDF-b",
        b"<html>",
        b"PK\3\4",
        bytes.fromhex("D0CF11E0A1B11AE1"),
        b"%PD",
    ]
    content_types = [None, "text/html", "Application/PDF; x"]
    pages, sheet_rows = [], []
    for object_key, timestamp in dict.fromkeys(
        (make_object_key(report_template), pick(TIMES)) for _ in range(50)
    ):
        for page_no in rng.sample([0, 1, 2, 127, 128, 5000], rng.randint(1, 4)):
            text = "\n".join(rng.choices(REPORT_LINES, k=pick([0, 1, 3, 12, 40])))
            pages.append((object_key, timestamp, page_no, pick([text] * 9 + [None])))
    for object_key, timestamp in dict.fromkeys(
        (make_object_key(workbook_template), pick(TIMES)) for _ in range(40)
    ):
        header = [
            ("empty" if text is None else "text", text)
            for text in rng.choices(HEADERS, k=rng.randint(0, 8))
        ]
        columns = [rng.sample(CELLS, 2) for _ in range(9)]
        for sheet_no, row_no in rng.sample(
            [(0, 0), (0, 1), (0, 2), (0, 7), (1, 0), (1, 1)], 5
        ):
            data_cells = [pick(column) for column in columns[: rng.randint(0, 9)]]
            sheet_rows.append(
                (
                    object_key,
                    timestamp,
                    sheet_no,
                    row_no,
                    data_cells if row_no else header,
                )
            )
    responses = [
        (
            n,
            rng.randrange(25),
            pick(BRANCH_LISTS),
            pick(TIMES),
            pick(content_types),
            pick([None, *payloads]),
        )
        for n in range(70)
    ]
    return {
        "refresh_runs": [(n, pick(TIMES), pick(BRANCH_LISTS)) for n in range(40)],
        "captured_responses": add_duplicates(responses),
        "bronze_objects": [
            (
                -n,
                make_object_key(pick([workbook_template, report_template])),
                pick(TIMES),
                pick(payloads),
            )
            for n in range(150)
        ],
        "report_pages": pages,
        "sheet_rows": sheet_rows,
        "seller_master": add_duplicates([make_seller_row() for _ in range(250)]),
        "seller_batches": add_duplicates(
            [add_batch_metadata(make_seller_row()) for _ in range(250)]
        ),
        "detail_master": add_duplicates(
            [
                make_detail_row([None, -1, 2, 10, 11, 300], [None, -1, 0, 1, 2, 3])
                for _ in range(900)
            ]
        ),
        "detail_batches": add_duplicates(
            [
                add_batch_metadata(make_detail_row([None, "2", "2-B"], [None, 1.5]))
                for _ in range(120)
            ]
        ),
    }
