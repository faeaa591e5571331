import random
from importlib.resources import files

import duckdb
import pytest

from tests.llm.support import (
    DOCS,
    EDGE_CASE_TEXTS,
    make_documents,
    values_by_doc_id,
    random_words,
)
from tests.support.frames import row_multiset, make_df, get_executed_plan, read_rows
from tillhouse.llm import queries
from tillhouse.llm.quality import COUNT_COLUMNS, QualityRule, apply_rules


def test_counts_match_duckdb_on_sample_edge_case_and_long_texts(
    spark, samples, tmp_path
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in read_rows(samples / "sf0.001", "documents")),
        *(
            "".join(rng.choices("ab#  \n\t\r ", k=rng.randint(0, 60)))
            for _ in range(500)
        ),
        "a a a a",
        " ".join(random_words(rng, 50_000, "ba ke di")),
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
    )
    expected = connection.sql(
        (files("tillhouse.llm") / "quality_counts.sql").read_text()
    ).fetchall()
    assert row_multiset(
        queries.document_quality(spark, str(tmp_path)).select(
            "doc_id", *COUNT_COLUMNS, "base_failed"
        )
    ) == row_multiset(expected)


def test_each_rule_flags_only_its_own_violation(spark):
    words = [
        part
        for word in random_words(random.Random(1), 60)
        for part in (word, "the", f"{word}n")
    ]
    lines = [" ".join(words[n : n + 9]) for n in range(0, len(words), 9)]
    cases = {
        "\n".join(lines): [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["n_words"],
        " ".join(words + words): ["repeat_word_share"],
        " ".join(word if word == "the" else word * 4 for word in words): [
            "mean_word_length"
        ],
        " ## ".join(lines): ["symbols_per_word"],
        "\n".join(lines).upper(): ["capital_share"],
        "\n".join(lines).replace("the", "thy"): ["stop_word_share"],
        "\nmore\nless\n".join(lines): ["dup_line_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
        None: ["n_words"],
    }
    actual = values_by_doc_id(
        apply_rules(make_documents(spark, cases)), "failed_rules", "kept"
    )
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_custom_rules_compile_without_shuffle_or_python_udfs(spark):
    df = make_df(
        spark, f"{DOCS}, kept string, n_words string", [(None, "a b", "x", "y")] * 2
    )
    result_df = apply_rules(df, [QualityRule("n_words", at_most=2)])
    assert result_df.collect() == [(None, "a b", 2, 2, 0, 0, 0, [], True)] * 2
    assert not any(
        node in get_executed_plan(result_df) for node in ("Exchange", "Python")
    )
    assert apply_rules(df, []).first().kept and apply_rules(df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("charm")
