"""End-to-end tests for the corpus pipeline. The corpus, including its toxic term and credential, is synthetic."""

import random

import corpus_pipeline
from tests.llm.support import random_words
from tests.support.frames import row_multiset, make_df
from tillhouse.llm.queries import SCHEMAS


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)

    def make_text(n_words: int = 100) -> str:
        return " ".join(random_words(rng, n_words))

    question = make_text(30)
    clean_texts = [*(make_text() for _ in range(150)), "", None]
    secret_context = make_text()
    toxic_texts = [f"{make_text()} zork zork" for _ in range(20)]
    dropped_texts = [
        *toxic_texts,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{make_text()} {question.upper()} {make_text()}",
    ]
    texts = [
        *clean_texts,
        f"{secret_context} password={rng.getrandbits(96):x}",
        *dropped_texts,
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, None, "web", len(text or "")) for n, text in enumerate(texts)
        ],
        labels=[
            (n, None, int(text in toxic_texts)) for n, text in enumerate(texts) if n % 4
        ],
        benchmark=[(0, question)],
    )

    result = corpus_pipeline.run(spark, corpus_dir)

    assert row_multiset(result.select("doc_id", "text")) == row_multiset(
        enumerate([*clean_texts[:-1], "", f"{secret_context} password=[SECRET]"])
    )
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result.filter(
        "n_chars != length(text) OR n_tokens != size(token_ids)"
    ).isEmpty()


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


def test_stages_preserve_duplicate_rows_null_ids_long_texts_and_colliding_columns(
    spark, tmp_path
):
    rng = random.Random(1)
    corpus_dir = write_corpus(spark, tmp_path)
    extra_columns = ["score", "class_id", "id", "item_id", "start", "labels"]
    texts = {1: " ".join(random_words(rng, 100_000)), 2: "twice", None: "no id"}
    rows = [
        (n, texts[n], None, None, len(texts[n]), *extra_columns)
        for n in (1, 2, 2, None)
    ]
    docs = input_df = make_df(
        spark,
        ", ".join(
            [SCHEMAS["documents"], *(f"{name} string" for name in extra_columns)]
        ),
        rows,
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = stage(spark, docs, corpus_dir).checkpoint()
    assert row_multiset(docs.select(input_df.columns)) == row_multiset(rows)
