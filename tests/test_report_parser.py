import random
from dataclasses import replace

import pytest

from tests.support import model
from tests.support.frames import row_multiset, make_df, get_executed_plan
from tests.support.odd_tables import REPORT_LINES
from tests.support.pdfs import sale_line
from tillhouse.operators.report_parser import (
    DEFAULT_LAYOUT,
    SALE_FIELDS,
    classify_lines,
    parse_sales,
)

PAGES_SCHEMA = "report int, page_no int, page_text string"
# Synthetic report covering every edge case the parser must preserve, as (line, expected outcome) pairs per page.
EDGE_CASE_REPORT = [
    [
        ("   LOJA EXEMPLO LTDA", "noise"),
        ("CNPJ: 00.000.000/0000-00", "noise"),
        ("(88) 0000-0000", "noise"),
        ("contato@example.com", "noise"),
        ("Relatório de Vendas", "noise"),
        ("Período: 01/03/2024 a 02/03/2024", "noise"),
        ("02/03/2024", "noise"),
        ("  \t   ", None),
        ("Rui Dias   Venda   01/03/2024   0007   R$ 10,00   R$ 0,50   R$ 0,10", "sale"),
        ("Vendedor        Supervisor", "noise"),
        ("  ANA PAULA      CARLA", "header"),
        ("Cliente   Tipo   Data   Valor   Comissão", "ignored"),
        (
            "CLIENTE PADRAO   Venda   01/03/2024   101   R$ 1.234,56   R$ 61,73   R$ 12,35",
            "sale",
        ),
        (
            "José  Souza   Pre-Venda   01/03/2024   102   R$80,00   R$ 4,00   R$ 0,80 \t",
            "sale",
        ),
        (
            "Lia Melo   Devolução   01/03/2024   103   R$ 20,00   R$ 1,00   R$ 0,20",
            "ignored",
        ),
        (
            "Lia Melo   Troca   01/03/2024   104   R$ -20,00   R$ 0,00   R$ 0,00",
            "ignored",
        ),
    ],
    [
        ("Página 2", "ignored"),
        (
            "Eva Luz   Venda Direta   02/03/2024   105   R$ 50,00   R$ 2,50   R$ 0,50",
            "sale",
        ),
        ("Total Venda: R$ 1.364,56", "terminator"),
        (
            "CLIENTE PADRAO   Venda   02/03/2024   106   R$ 15,00   R$ 0,75   R$ 0,15",
            "noise",
        ),
        ("Ivo Reis   Venda   02/03/2024   107   R$ 40,00   R$ 2,00   R$ 0,40", "sale"),
        ("BIA CENTRO      CARLA", "noise"),
        ("DORA NUNES CARLA", "header"),
        ("   Venda   02/03/2024   108   R$ 5,00   R$ 0,25   R$ 0,05", "ignored"),
        ("Total   Venda: R$ 5,00", "ignored"),
        ("ELIS      CARLA", "ignored"),
        (
            "Noa Paz   Venda   02/03/2024   109   R$\u00a030,00   R$ 1,50   R$ 0,30",
            "sale",
        ),
        ("TOTAL VENDA: R$ 30,00", "terminator"),
    ],
    [
        ("Página 3", "header"),
        ("FLOR      CARLA", "ignored"),
        ("Gil Sá   Venda   02/03/2024   110   R$ 60,00   R$ 3,00   R$ 0,60", "sale"),
    ],
]


@pytest.fixture
def odd_report(spark):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [
            (1, page_no, "\n".join(line for line, _ in page))
            for page_no, page in enumerate(EDGE_CASE_REPORT)
        ],
    )


@pytest.mark.parametrize("pages_per_block", [1, 128])
def test_classifies_every_non_blank_line(odd_report, pages_per_block):
    lines_df = classify_lines(odd_report, ["report"], pages_per_block=pages_per_block)
    expected = [
        (page_no, line_no, outcome)
        for page_no, page in enumerate(EDGE_CASE_REPORT)
        for line_no, (_, outcome) in enumerate(page)
        if outcome
    ]
    assert row_multiset(
        lines_df.select("page_no", "line_no", "outcome")
    ) == row_multiset(expected)


def test_attributes_sales_to_section_seller(odd_report):
    sales_df = (
        parse_sales(odd_report, ["report"])
        .sort("sale_no")
        .select("vendedor", *SALE_FIELDS)
    )
    assert sales_df.collect() == [
        (
            "Desconhecido",
            "Rui Dias",
            "Venda",
            "01/03/2024",
            "0007",
            "R$ 10,00",
            "R$ 0,50",
            "R$ 0,10",
        ),
        (
            "ANA PAULA",
            "CLIENTE PADRAO",
            "Venda",
            "01/03/2024",
            "101",
            "R$ 1.234,56",
            "R$ 61,73",
            "R$ 12,35",
        ),
        (
            "ANA PAULA",
            "José  Souza",
            "Pre-Venda",
            "01/03/2024",
            "102",
            "R$80,00",
            "R$ 4,00",
            "R$ 0,80",
        ),
        (
            "ANA PAULA",
            "Eva Luz   Venda",
            "Direta",
            "02/03/2024",
            "105",
            "R$ 50,00",
            "R$ 2,50",
            "R$ 0,50",
        ),
        (
            "ANA PAULA",
            "Ivo Reis",
            "Venda",
            "02/03/2024",
            "107",
            "R$ 40,00",
            "R$ 2,00",
            "R$ 0,40",
        ),
        (
            "DORA NUNES CARLA",
            "Noa Paz",
            "Venda",
            "02/03/2024",
            "109",
            "R$\u00a030,00",
            "R$ 1,50",
            "R$ 0,30",
        ),
        (
            "Página 3",
            "Gil Sá",
            "Venda",
            "02/03/2024",
            "110",
            "R$ 60,00",
            "R$ 3,00",
            "R$ 0,60",
        ),
    ]


@pytest.mark.parametrize("pages_per_block", [1, 3, 128])
def test_classification_matches_sequential_parser_for_any_block_size(
    spark, pages_per_block
):
    rng = random.Random(pages_per_block)

    def make_random_page() -> str | None:
        return "\n".join(rng.choices(REPORT_LINES, k=rng.randrange(4))) or None

    reports = [
        {page_no: make_random_page() for page_no in rng.sample(range(40), 25)}
        for _ in range(60)
    ]
    pages = [
        (report_id, page_no, text)
        for report_id, report in enumerate(reports)
        for page_no, text in report.items()
    ]
    rng.shuffle(pages)

    lines_df = classify_lines(
        make_df(spark, PAGES_SCHEMA, pages).repartition(5),
        ["report"],
        pages_per_block=pages_per_block,
    )

    expected = [
        line | {"report": report_id}
        for report_id, report in enumerate(reports)
        for line in model.parse_report(report)
    ]
    assert row_multiset(lines_df) == row_multiset(
        [line[name] for name in lines_df.columns] for line in expected
    )


def test_letterhead_is_configurable(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, 0, f"Casa Azul (S.A.)\ntel +55\nBIA CENTRO\n{sale_line(1)}")],
    )
    layout = replace(
        DEFAULT_LAYOUT, letterhead=("AZUL (S.A.)",), contact_markers=("+55",)
    )
    assert parse_sales(pages_df, ["report"]).first().vendedor == "Casa Azul (S.A.)"
    assert parse_sales(pages_df, ["report"], layout).first().vendedor == "BIA CENTRO"


def test_long_line_is_not_truncated(spark):
    customer = "Ana" + " " * 200_000 + "de la " * 50_000 + "Luz"
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, 0, sale_line(1, customer=customer))])
    assert parse_sales(pages_df, ["report"]).first().cliente == customer


def test_typical_report_plan_has_one_shuffle_and_no_python_udfs(odd_report):
    plan = get_executed_plan(parse_sales(odd_report, ["report"]))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
