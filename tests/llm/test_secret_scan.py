"""Tests for secret scanning. All credentials are fake and randomly generated at test time."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS, make_documents, values_by_doc_id, random_words
from tests.support.frames import make_df, get_executed_plan
from tillhouse.llm.secret_scan import (
    MASK,
    find_secrets,
    fit_secret_model,
    redact_secrets,
)
from tillhouse.llm.starter_findings import generate_synthetic_findings

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
UPPER = string.ascii_uppercase + "234567"


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_corpus(spark, seed: int):
    return make_documents(
        spark, [" ".join(random_words(random.Random(seed), 3_000)), None]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_synthetic_findings(make_corpus(spark, 0)))


def test_redacts_secrets_without_false_positives(spark, model):
    secrets = {
        'é😀 token = "{}" and on': random_string(HEX, 40),
        "then password={}\nnext": random_string(HEX, 18),
        "bake {} dimo": "AKIA" + random_string(UPPER, 16),
        "{}": "ghp_" + random_string(MIXED, 36),
        "Authorization: Bearer {}": random_string(MIXED, 44),
        "a key\n{}\n": f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(MIXED, 64)}\n-----END RSA PRIVATE KEY-----",
    }
    non_secrets = [
        None,
        "",
        "plain words only",
        f"fixed in commit {random_string(HEX, 40)}",
        f"sha256: {random_string(HEX, 64)}",
        "password=your_password_here",
        "card 4000000000000002 ok",
        "BAKEDIMOLURASETINO!!",
        "see bake_dimo_lura_seti_12",
        "https://example.com/bake/dimo/lura/12345",
    ]
    docs = make_documents(
        spark,
        [
            *(template.format(value) for template, value in secrets.items()),
            *non_secrets,
        ],
    )
    assert values_by_doc_id(redact_secrets(docs, model), "text") == [
        *(template.format(MASK) for template in secrets),
        *non_secrets,
    ]
    findings_df = find_secrets(docs, model).filter("is_secret")
    assert values_by_doc_id(findings_df, "start", "length") == [
        (template.index("{"), len(value)) for template, value in secrets.items()
    ]
    assert not any(
        node in get_executed_plan(findings_df) for node in ("Exchange", "Python", "UDF")
    )


def test_meets_target_accuracy_on_held_out_findings(spark, model):
    held_out_df = (
        generate_synthetic_findings(make_corpus(spark, 1), count=7_000)
        .offset(6_000)
        .checkpoint()
    )
    is_correct = (model.probability(F.struct(*held_out_df.columns)) >= 0.5) == F.col(
        "is_secret"
    )
    assert held_out_df.filter(is_correct).count() >= 980


def test_finds_all_secrets_in_long_text(spark, model):
    lines = [
        f"{'calm ' * 100}api_key={random_string(MIXED, 30, n)}\n" for n in range(1_500)
    ]
    findings = (
        find_secrets(make_documents(spark, ["".join(lines)]), model)
        .filter("is_secret")
        .collect()
    )
    assert [row.start for row in findings] == [
        n * len(lines[0]) + 508 for n in range(1_500)
    ]


def test_handles_duplicate_rows_null_paths_column_collisions_ties_and_empty_input(
    spark, model
):
    df = make_df(
        spark,
        f"{DOCS}, path string, start string",
        [(None, f"token={random_string(MIXED, 30)}", None, "x")] * 2,
    )
    assert (
        redact_secrets(df, model, path_col="path").collect()
        == [(None, f"token={MASK}", None, "x")] * 2
    )
    threshold = find_secrets(df, model).first().probability
    assert [
        (row.start, row.is_secret)
        for row in find_secrets(df, model, threshold).collect()
    ] == [(6, True)] * 2
    assert (
        find_secrets(df.limit(0), model).isEmpty()
        and generate_synthetic_findings(df.limit(0), 12).count() == 12
    )


def test_learns_benign_paths_from_labelled_findings(spark):
    paths = ("config/live.env", "tests/data.py")
    labelled_findings = [
        (random_string(MIXED, 30, n), "token=", None, paths[n % 2], n % 2 == 0)
        for n in range(200)
    ]
    custom_model = fit_secret_model(
        make_df(
            spark,
            FINDINGS_SCHEMA,
            [
                *labelled_findings,
                (None, None, None, None, True),
                ("x", "", "", "", None),
            ],
        )
    )
    docs = make_df(
        spark,
        f"{DOCS}, path string",
        [(n, f"token={random_string(MIXED, 30, -1)}", paths[n]) for n in (0, 1)],
    )
    assert values_by_doc_id(
        find_secrets(docs, custom_model, path_col="path"), "is_secret"
    ) == [True, False]
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_secret_model(make_df(spark, FINDINGS_SCHEMA, []))
