"""Tests for toxicity scoring. The toxic terms and their obfuscated variants are synthetic test data."""

import random

import pytest

from tests.llm.support import DOCS, make_documents, values_by_doc_id, random_words
from tests.support.frames import make_df, read_rows
from tillhouse.llm import queries
from tillhouse.llm.lexicon_training import fit_lexicon
from tillhouse.llm.toxicity import (
    LENGTH_PRIOR,
    Lexicon,
    drop_toxic,
    score_toxicity,
    term_density,
)

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "trash": 0.5,
        "loser": 1.0,
        "stupid*": 2.0,
        "stupid cow": 3.0,
        "pass": 0.25,
    }
)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_matches_obfuscated_terms_and_ignores_benign_contexts(spark):
    cases = {
        "IDIOT!!": 1,
        "1d10t": 1,
        "!diot": 1,
        "іԁіоt": 1,
        "ＩＤＩＯＴ": 1,
        "id​iot": 1,
        "𝐢𝐝𝐢𝐨𝐭": 1,
        "ΙDΙΟΤ": 1,
        "1oser": 1,
        "tr@$h": 0.5,
        "pa$$": 0.25,
        "loser$$$": 1,
        "stop!idiot": 1,
        "idiot, idiot": 2,
        "stupidly": 2,
        "stupid \n cow": 3,
        "a trash-can of trash": 0.5,
        "idiotic": 0,
        "closer": 0,
        "the TRASH  can": 0,
        "9455": 0,
        "": 0,
        None: 0,
        "stu pid": 0,
    }
    densities = values_by_doc_id(
        make_documents(spark, cases).withColumn(
            "density", term_density("text", LEXICON)
        ),
        "density",
    )
    assert dict(zip(cases, densities)) == pytest.approx(
        {text: weight / (LENGTH_PRIOR + 3) for text, weight in cases.items()}, rel=0.03
    )


def test_score_is_length_normalized_and_long_text_is_not_truncated(spark):
    texts = [
        "you idiot",
        "calm " * 2_000 + "idiot",
        "calm " * 300_000 + "idiot " * 5_000,
    ]
    short_score, diluted_score, long_score = values_by_doc_id(
        score_toxicity(make_documents(spark, texts), LEXICON), "score"
    )
    assert 0.9 < short_score <= 1 and 0 < diluted_score < 0.01 and long_score > 0.9


def test_handles_duplicate_rows_column_collisions_ties_and_empty_input(spark):
    df = make_df(
        spark,
        f"{DOCS}, score string",
        [(None, "idiot", "x"), (1, None, "y"), (1, None, "y")],
    )
    scores = [row.score for row in score_toxicity(df, LEXICON).collect()]
    assert scores[1:] == [0, 0]
    assert (
        drop_toxic(df, LEXICON, threshold=scores[0]).collect() == [(1, None, "y")] * 2
    )
    assert drop_toxic(df.limit(0), LEXICON).isEmpty()
    assert (
        drop_toxic(df, fit_lexicon(df, make_df(spark, LABELS_SCHEMA, []))).count() == 3
    )


def test_training_learns_words_stems_and_exceptions_and_is_robust_to_near_duplicates(
    spark,
):
    rng = random.Random(0)

    def make_words(*extra_words: str) -> list[str]:
        return rng.sample(
            random_words(rng, 100) + [*extra_words], 100 + len(extra_words)
        )

    toxic_docs = [
        make_words("zork", f"grux{rng.choice('abcdefgh')}") for _ in range(40)
    ]
    duplicated_doc = make_words("zork", "zork", "bystander")
    toxic_docs += [[*duplicated_doc, f"v{chr(97 + n % 26)}"] for n in range(60)]
    clean_docs = [make_words(*["gruxley"] * (n < 4)) for n in range(300)]
    docs = make_documents(spark, [*map(" ".join, toxic_docs + clean_docs), None])
    labels = [(n, int(n < len(toxic_docs))) for n in range(401)]

    lexicon = fit_lexicon(
        docs, make_df(spark, LABELS_SCHEMA, [*labels, labels[0], (None, 1), (5, None)])
    )

    assert {
        "zork",
        "grux*",
    } <= lexicon.weights.keys() and "gruxley" in lexicon.exceptions
    assert all(term.startswith(("zork", "grux")) for term in lexicon.weights)
    unseen_texts = [
        " ".join(make_words(word, word)) for word in ("gruxo", "gruxley", "bystander")
    ]
    assert [
        score > 0.7
        for score in values_by_doc_id(
            score_toxicity(make_documents(spark, unseen_texts), lexicon), "score"
        )
    ] == [True, False, False]


def test_meets_target_recall_and_precision_on_held_out_sample_data(spark, samples):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(samples / "sf0.1", "labels")
    }
    predictions = (
        queries.document_toxicity(spark, str(samples / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in predictions
        if row.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + pairs.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))
