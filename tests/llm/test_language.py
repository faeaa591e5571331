import random
import zlib

import pytest

from tests.llm.support import DOCS, make_documents, values_by_doc_id, random_words
from tests.support.frames import make_df, read_rows
from tillhouse.llm import queries
from tillhouse.llm.language import fit_languages, identify_language
from tillhouse.llm.rows import sample_per_label

SYLLABLES = {"aa": "ba ke di mo lu", "bb": "zy xo wé ñu qi"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (" ".join(random_words(rng, 200, SYLLABLES[lang])), lang)
        for lang in [*SYLLABLES] * 5
    ]
    examples += [
        ("bakebakebake", "bb"),
        (None, "aa"),
        ("123", "cc"),
        ("unlabelled", None),
    ]
    return fit_languages(
        make_df(
            spark, f"{DOCS}, lang string", [(n, *row) for n, row in enumerate(examples)]
        )
    )


def test_uses_known_words_and_backs_off_to_shorter_ngrams_for_unseen_words(
    spark, model
):
    cases = {
        "BAKEBAKEBAKE": "bb",
        "bakebakebakebake": "aa",
        "zyxowéñuqizyxo": "bb",
        "ftñtf": "bb",
        "ftdtf": "aa",
    }
    assert model.languages == ["aa", "bb"]
    assert values_by_doc_id(
        identify_language(make_documents(spark, cases), model), "lang_pred"
    ) == list(cases.values())


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(1)
    text = " ".join(
        random_words(rng, 200_000, SYLLABLES["aa"])
        + random_words(rng, 300_000, SYLLABLES["bb"])
    )
    assert identify_language(make_documents(spark, [text]), model).select(
        "lang_pred", "score"
    ).first() == ("bb", 1.0)


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark, model
):
    predictions_df = identify_language(
        make_documents(spark, [None, "", "12 + 3!", "́", "日本"]), model
    )
    assert values_by_doc_id(predictions_df, "lang_pred", "score") == [
        ("und", 0.0)
    ] * 4 + [("aa", 0.5)]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    df = make_df(
        spark,
        f"{DOCS}, lang string, score string, lang_pred int",
        [(None, "zyxo", "aa", "x", 1)] * 2,
    )
    assert [row.lang_pred for row in identify_language(df, model).collect()] == [
        "bb",
        "bb",
    ]
    assert identify_language(df.limit(0), model).isEmpty()
    assert identify_language(df, fit_languages(df.limit(0))).first()[-2:] == (
        "und",
        0.0,
    )


def test_training_sample_downsamples_frequent_label_and_keeps_rare_label(spark):
    df = spark.range(10_000).selectExpr(
        "id", "CASE WHEN id < 30 THEN 'rare' WHEN id > 99 THEN 'usual' END AS label"
    )
    counts = dict(
        sample_per_label(df, "label", "id", 200).groupBy("label").count().collect()
    )
    assert (
        counts.keys() == {"rare", "usual"}
        and counts["rare"] == 30
        and 150 < counts["usual"] < 250
    )


def test_meets_target_accuracy_on_held_out_sample_data(spark, samples):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(samples / "sf0.01", "documents")
    }
    predictions = queries.document_languages(spark, str(samples / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and sum(is_correct) >= 0.99 * len(
        is_correct
    )
