from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import model
from tests.support.frames import values
from tillhouse.feeds import FEEDS
from tillhouse.functions.branches import branch_list, branch_slug
from tillhouse.functions.cells import CELL_SCHEMA, cell_value, column_names
from tillhouse.functions.dates import parse_date_prefix, parse_date
from tillhouse.functions.keys import dated_key, parse_dated_key
from tillhouse.functions.money import parse_money, to_cents
from tillhouse.functions.text import (
    normalize_text,
    split_layout_columns,
    strip,
    strip_leading_zeros,
)

# Each example is a whole column, so a few of them cover many values.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def text_lists(*tokens: str, max_tokens: int = 8):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=max_tokens).map("".join), min_size=50
    )


def assert_expression_results(
    spark, expression, cases: dict, input_type: str = "string"
):
    assert dict(zip(cases, values(spark, expression, cases, input_type))) == cases


def test_parse_money_handles_brazilian_format(spark):
    valid_cases = {
        "R$ 1.234,56": "1234.56",
        "R$80,00": "80.00",
        "R$\u00a030,00": "30.00",
        "R$ 1.000": "1000.00",
        "R$ 7,125": "7.13",
        "-R$ 7,125": "-7.13",
        "R$ 9.999.999.999.999.999,99": "9999999999999999.99",
    }
    invalid_inputs = [
        "R$ 1,2,3",
        "R$ .",
        "R$ 9.999.999.999.999.999,995",
        "R$ +1,00",
        "R$ 1e2",
        "R$ ٣,00",
        None,
    ]
    assert_expression_results(
        spark,
        parse_money("x"),
        {k: Decimal(v) for k, v in valid_cases.items()} | dict.fromkeys(invalid_inputs),
    )


@few_examples
@given(
    text_lists(
        "R$", " ", "\u00a0", "\n", ".", ",", "-", "0", "5", "49", "99999999", "R", "$"
    )
)
def test_parse_money_matches_python_reference(spark, raw_amounts):
    assert values(spark, parse_money("x"), raw_amounts) == list(
        map(model.money, raw_amounts)
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    assert_expression_results(
        spark,
        to_cents("x"),
        {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 1e300: None},
        "double",
    )


def test_parse_date_accepts_only_valid_day_first_dates(spark):
    raw_dates = [
        "01/03/2024",
        "29/02/2024",
        "29/02/2023",
        "99/99/9999",
        "01/01/0000",
        "1/3/2024",
        "01/03/2024\n",
    ]
    raw_dates += ["10/10/1582", "2024-03-01", "01/03/2024 10:00", ""]
    assert values(spark, parse_date("x"), raw_dates) == list(map(model.day, raw_dates))


def test_parse_date_prefix_accepts_both_formats_and_ignores_time(spark):
    valid_inputs = ["01/03/2024", "2024-03-01", "2024-03-01 23:59:59", "01/03/2024x"]
    invalid_inputs = [" 01/03/2024", "2024-02-30", "2024-3-1", "Total", None]
    assert_expression_results(
        spark,
        parse_date_prefix("x"),
        dict.fromkeys(valid_inputs, date(2024, 3, 1)) | dict.fromkeys(invalid_inputs),
    )


@few_examples
@given(text_lists("a", "ç", "ß", " ", "\t", "\r", "\u00a0", "\u2003", "😀"))
def test_whitespace_handling_matches_python(spark, lines):
    expected = [(line.strip(), " ".join(line.upper().split())) for line in lines]
    assert values(spark, F.struct(strip("x"), normalize_text("x")), lines) == expected


def test_layout_columns_split_on_two_or_more_whitespace_characters(spark):
    assert_expression_results(
        spark,
        split_layout_columns("x"),
        {"ANA PAULA   CARLA \tX": ["ANA PAULA", "CARLA", "X"], "A B": ["A B"]},
    )


def test_strips_leading_zeros(spark):
    assert_expression_results(
        spark, strip_leading_zeros("x"), {"0070": "70", "000": "0", "9" * 30: "9" * 30}
    )


def test_branch_slug_preserves_accents_and_all_underscores(spark):
    cases = {
        "Loja A": "loja_a",
        "São João - 2": "são_joão___2",
        " x ": "_x_",
        "01": "01",
        "a😀": "a_",
    }
    assert_expression_results(
        spark, branch_slug("x"), cases | dict.fromkeys([None, "", "DEFAULT"], "default")
    )


def test_branch_list_preserves_duplicates_and_falls_back_to_default_branch(spark):
    assert_expression_results(
        spark,
        branch_list("x"),
        {" a, b,,a\t": ["a", "b", "a"], " , ": ["default"], None: ["default"]},
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_dated_key_round_trips(spark, feed):
    day = date(2024, 3, 10)
    parsed_key = F.struct(
        *parse_dated_key(dated_key(feed, F.col("x"), F.lit(day))).values()
    )
    assert_expression_results(
        spark,
        parsed_key,
        {
            branch: (feed.name, branch, day)
            for branch in ("default", "01", "_", "são_joão___2")
        },
    )


def test_malformed_keys_parse_to_nulls(spark):
    valid_key = "venda_detalhado/a/venda_detalhada_2024-03-01.xlsx"
    edits = [
        ("03-01", "02-31"),
        ("/a/", "/a/b/"),
        ("/a/", "//"),
        (".xlsx", ".xlsx.bak"),
        (".xlsx", ".xlsx\n"),
    ]
    malformed_keys = [
        valid_key.replace(*edit)
        for edit in [*edits, (".xlsx", ".pdf"), ("venda_", "Venda_"), (".", "x")]
    ]
    assert_expression_results(
        spark,
        F.struct(*parse_dated_key(F.col("x")).values()),
        dict.fromkeys(malformed_keys, (None, None, None)),
    )


def test_headers_become_unique_snake_case_names(spark):
    cases = {
        (" Data ", "Nº Venda", "Descrição", "Valor (R$)"): [
            "data",
            "n_venda",
            "descri_o",
            "valor_r",
        ],
        ("ValorTotal", "a__b", "2024", None): [
            "valortotal",
            "a_b",
            "2024",
            "unnamed_3",
        ],
        ("Qtd.", "Qtd", "%"): ["qtd", "qtd_2", "col_2"],
        ("Valor", "Valor", "Valor.1", "Valor"): [
            "valor",
            "valor_1",
            "valor_1_2",
            "valor_2",
        ],
        (): [],
    }
    assert_expression_results(spark, column_names(F.col("x")), cases, "array<string>")


@few_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", "A", "a.1", "a_2", "%", "", None, "col_1", "Unnamed: 0"]
            )
        ),
        min_size=30,
    )
)
def test_column_names_match_python_reference(spark, headers):
    assert values(spark, column_names(F.col("x")), headers, "array<string>") == list(
        map(model.column_names, headers)
    )


def test_cell_value_uses_cell_type_without_inferring_from_text(spark):
    string_cases = {
        ("date", "2024-03-01 00:00:00"): "2024-03-01",
        ("date", "2024-03-01 10:00:00"): "2024-03-01 10:00:00",
        ("boolean", "TRUE"): "true",
        ("error", "#N/A"): None,
    }
    bigint_cases = {
        ("number", "12"): 12,
        ("number", "1e3"): 1000,
        ("number", "1.5"): None,
        ("text", "12"): None,
    }
    assert_expression_results(
        spark, cell_value("x", "string"), string_cases, CELL_SCHEMA
    )
    assert_expression_results(
        spark,
        cell_value("x", "bigint"),
        bigint_cases | {("number", str(2**63)): None},
        CELL_SCHEMA,
    )
