"""Test token encoding, decoding and counting against the ``tokenizers`` library as the reference."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCS,
    EDGE_CASE_TEXTS,
    make_documents,
    values_by_doc_id,
    random_words,
)
from tests.support.frames import row_multiset, make_df, read_rows
from tillhouse.llm import bpe, queries
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_random_and_long_texts_match_reference_ids_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(1)
    fragments = [*"aaelst'  \n\t.!0é  ’日<", "'re", "<|endoftext|>", "the", "ing"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3_000)),
        "".join(
            f" {chr(code_point)}'s {chr(code_point)}\n"
            for code_point in (*range(1, 0x3100), *range(0x10000, 0x20000, 7))
        ),
        " ".join(random_words(rng, 60_000)),
        "".join(random_words(rng, 20_000)),
    ]
    result_df = count_tokens(
        bpe.decode(bpe.encode(make_documents(spark, texts), vocabulary), vocabulary),
        vocabulary,
    )
    expected = [
        (ids, len(ids), text or "")
        for ids, text in zip(reference_token_ids(library, texts), texts)
    ]
    assert values_by_doc_id(result_df, "token_ids", "n_tokens", "decoded") == expected


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    id_sequences = [
        [],
        [50256],
        [99_999, 13],
        *([rng.randrange(400) for _ in range(9)] for _ in range(300)),
    ]
    df = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        enumerate([*id_sequences, None, [None, -1, 13]]),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert values_by_doc_id(bpe.decode(df, vocabulary), "decoded") == [
        *expected,
        "",
        ".",
    ]


def test_preserves_duplicate_rows_and_overwrites_colliding_columns(spark, vocabulary):
    df = make_df(
        spark,
        f"{DOCS}, token_ids string, decoded int, n_tokens string",
        [(None, "Hi", "x", 1, "y")] * 2,
    )

    def round_trip_and_count(df):
        return count_tokens(
            bpe.decode(bpe.encode(df, vocabulary), vocabulary), vocabulary
        )

    assert round_trip_and_count(df).collect() == [(None, "Hi", [17250], "Hi", 1)] * 2
    assert round_trip_and_count(df.limit(0)).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    df = spark.range(1).select(F.lit(b"a\xff").cast("string").alias("text"))
    assert bpe.decode(bpe.encode(df, vocabulary), vocabulary).first().decoded == "a�"


def test_rejects_incompatible_tokenizer():
    with pytest.raises(ValueError, match="normalizer|end_of_word_suffix"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_queries_match_reference_on_sample_data(spark, samples, library):
    sf_dir = str(samples / "sf0.001")
    docs = read_rows(sf_dir, "documents")
    reference_rows = [
        (
            doc["doc_id"],
            doc["text"].encode(),
            *reference_token_ids(library, [doc["text"]]),
        )
        for doc in docs
    ]

    def sha256(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    assert row_multiset(queries.token_round_trip(spark, sf_dir)) == row_multiset(
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text, ids in reference_rows
    )
    assert row_multiset(queries.document_token_counts(spark, sf_dir)) == row_multiset(
        (doc_id, len(text), len(ids), len(ids) > 1024)
        for doc_id, text, ids in reference_rows
    )
