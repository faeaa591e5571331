"""Word-based language identification with backoff to character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known character n-grams, at the longest width that has a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    chunks,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
    segment_sums,
    sanitize_text,
)
from tillhouse.llm.rows import sample_per_label, with_struct_fields
from tillhouse.llm.words import Alphabet, Words
from tillhouse.session import ship_with_tasks
from tillhouse.storage.scratch import staging

ship_with_tasks(__name__)

UNDETERMINED = "und"

# Sentinel width under which whole words are stored alongside the n-grams.
_WHOLE_WORD_WIDTH = 0
_CHUNK_BYTES = 2 << 20


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's integer code, and the position of one occurrence of each distinct word."""
    word_codes, unique_hashes = pd.factorize(words.hashes)
    positions = np.empty(len(unique_hashes), np.int64)
    positions[word_codes] = np.arange(len(word_codes))
    return word_codes, positions


def _hash_features(
    words: Words, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' feature hashes and per-word counts. Widths above 1 include surrounding spaces."""
    if width == _WHOLE_WORD_WIDTH:
        return words.hashes[positions].view(np.int64), np.ones(len(positions), np.int64)
    padding = int(width > 1)
    sizes = np.maximum(
        words.ends[positions] - words.starts[positions] + 2 * padding - width + 1, 0
    )
    starts = concat_ranges(words.starts[positions] - padding, sizes)
    return words.span_hashes(starts, starts + width).view(np.int64), sizes


def _count_features(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    letters = Alphabet.of_categories("LM")
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), _CHUNK_BYTES
            ):
                words = Words(texts.to_pylist(), letters)
                word_codes, positions = _factorize_words(words)
                for width in range(longest_gram + 1):
                    features, sizes = _hash_features(words, positions, width)
                    feature_codes, features = pd.factorize(features)
                    counts = np.bincount(
                        feature_codes, np.repeat(np.bincount(word_codes), sizes)
                    ).astype(np.int64)
                    key_columns = pa.repeat(language, len(features)), pa.repeat(
                        width, len(features)
                    )
                    yield pa.record_batch(
                        [*key_columns, features, counts],
                        ["lang", "width", "feature", "n"],
                    )


@dataclass(frozen=True)
class LanguageModel:
    """Feature vocabularies and per-language log frequencies, keyed by width in backoff order."""

    languages: list[str]
    tables: dict[int, tuple[pd.Index, np.ndarray]]

    def word_scores(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return a word-by-language score matrix. A word with no known features scores 0 in every language."""
        scores = np.zeros((len(positions), len(self.languages)), np.float32)
        pending = np.arange(len(positions))
        for width, (vocabulary, log_frequencies) in self.tables.items():
            features, sizes = _hash_features(words, positions[pending], width)
            indices = vocabulary.get_indexer(features)
            match_counts = segment_sums(
                (indices >= 0).astype(np.int64), sizes_to_offsets(sizes)
            )
            totals = segment_sums(
                log_frequencies[indices[indices >= 0]], sizes_to_offsets(match_counts)
            )
            scores[pending] = totals / np.maximum(match_counts, 1)[:, None]
            pending = pending[match_counts == 0]
        return scores


def fit_languages(
    docs: DataFrame,
    docs_per_language: int = 1_000,
    longest_gram: int = 5,
    min_frequency: float = 5e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled texts that contain letters, sampling up to about ``docs_per_language`` per language.

    Features rarer than ``min_frequency`` are pruned, so the model has at most ``1 / min_frequency``
    entries per language and width, regardless of corpus size. Without training data it has no languages.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    sample = sample_per_label(labelled, "lang", "id", docs_per_language).drop("id")
    partial_counts = sample.mapInArrow(
        partial(_count_features, longest_gram),
        "lang string, width bigint, feature bigint, n bigint",
    )
    with staging(docs.sparkSession) as stage:
        counts = stage(
            partial_counts.groupBy("lang", "width", "feature").agg(
                F.sum("n").alias("n")
            )
        )
        totals = counts.groupBy("lang", "width").agg(F.sum("n").alias("total"))
        frequencies = counts.join(F.broadcast(totals), ["lang", "width"]).withColumn(
            "share", F.expr("n / total")
        )
        entries = (
            frequencies.where(F.col("share") >= min_frequency)
            .drop("n", "total")
            .toArrow()
            .to_pandas()
        )

    languages, tables = sorted(set(entries.lang)), {}
    for width in (_WHOLE_WORD_WIDTH, *range(longest_gram, 0, -1)):
        width_entries = entries[entries.width == width]
        table = width_entries.pivot(
            index="feature", columns="lang", values="share"
        ).reindex(columns=languages)
        unseen_frequency = width_entries.share.min() / 10
        tables[width] = table.index, np.log(
            table.fillna(unseen_frequency).to_numpy(np.float32)
        ).copy(order="C")
    return LanguageModel(languages, tables)


def _predict_languages(
    model: LanguageModel, letters: Alphabet, texts: pa.Array
) -> pa.Array:
    if not model.languages:
        return make_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    words = Words(texts.to_pylist(), letters)
    word_codes, positions = _factorize_words(words)
    scores_by_language = model.word_scores(words, positions).T.astype(
        np.float64, order="C"
    )
    totals = np.column_stack(
        [
            segment_sums(scores[word_codes], words.offsets)
            for scores in scores_by_language
        ]
    )
    # Words in a text are highly correlated, so divide the totals by the square root of the word count.
    logits = totals / np.sqrt(np.maximum(np.diff(words.offsets), 1))[:, None]
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return make_struct_array(
        lang_pred=pc.if_else(
            has_letter,
            pa.array(model.languages).take(totals.argmax(axis=1)),
            UNDETERMINED,
        ),
        score=pc.if_else(has_letter, confidence, 0.0),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using every word of the text.

    Null text, text without letters or a model without languages gives ``und`` with score 0. Ties go to
    the language that sorts first. All rows are kept, and existing columns with these names are overwritten.
    """
    predict = partial(_predict_languages, model, Alphabet.of_categories("LM"))
    prediction = map_texts(
        predict, text_col, "lang_pred string, score double", _CHUNK_BYTES
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])
