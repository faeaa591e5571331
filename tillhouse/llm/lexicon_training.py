"""Train a toxicity lexicon from labelled texts."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts, make_struct_array
from tillhouse.llm.folding import TextNormalizer, decode_leet_variants
from tillhouse.llm.jaccard_join import shingle_hashes
from tillhouse.llm.lsh_forest import min_hashes
from tillhouse.llm.rows import sample_per_label, with_struct_fields
from tillhouse.llm.toxicity import EXCEPTIONS, Lexicon, density_to_score, term_density
from tillhouse.llm.words import combine_hashes
from tillhouse.session import ship_with_tasks
from tillhouse.storage.scratch import staging

ship_with_tasks(__name__)

# Lift is the toxic-to-clean frequency ratio. A term needs _MIN_LIFT, and its weight saturates at 1 at _FULL_LIFT.
_MIN_LIFT, _FULL_LIFT = 10, 100
# Minimum log-likelihood ratio of a term's counts against chance.
_MIN_SUPPORT = 10
# Lengths of the word prefixes considered as stem terms.
_STEM_LENGTHS = range(3, 9)
# A word matching a toxic stem is an exception if it is not a term itself and occurs in at least this many clean texts.
_EXCEPTION_MIN_DOCS = 3
_BANDS = 8


def _normalize_and_sketch(fold: TextNormalizer, texts: pa.Array) -> pa.Array:
    normalized = [decode_leet_variants(text)[0] for text in fold(texts.to_pylist())]
    _, shingles, offsets = shingle_hashes(normalized, 3)
    bands = combine_hashes(
        min_hashes(shingles, offsets, 2 * _BANDS).reshape(2, _BANDS, -1)
    )
    return make_struct_array(
        text=pa.array(normalized), bands=pa.array(bands.view(np.int64).T.tolist())
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep texts with the smallest id in all their MinHash bands. Duplicates would turn all a text's words into terms."""
    min_ids = (
        sample.select("id", F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("id").alias("id"))
    )
    return sample.join(
        F.broadcast(min_ids.groupBy("id").count().filter(f"count = {_BANDS}")),
        "id",
        "left_semi",
    )


def _word_counts(sample: DataFrame) -> DataFrame:
    """Return the document frequency of each ``word`` in ``toxic`` and ``clean`` texts."""
    words = sample.select(
        "label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    )
    counts = F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias(
        "clean"
    )
    return words.filter("word != ''").groupBy("word").agg(*counts)


def _stems() -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(F.length("word") >= n, F.left("word", F.lit(n)))
                for n in _STEM_LENGTHS
            )
        )
    )


def _find_overbroad_stems(counts: dict[str, int]) -> set[str]:
    """Return stems whose toxic count comes almost entirely from one longer stem. They only add false positives."""
    prefix_pairs = (
        (f"{term[:n]}*", term)
        for term in counts
        if term.endswith("*")
        for n in range(1, len(term) - 1)
    )
    return {
        prefix
        for prefix, term in prefix_pairs
        if prefix in counts and counts[term] >= 0.9 * counts[prefix]
    }


def _select_terms(counts: DataFrame, max_terms: int) -> Lexicon:
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return Lexicon({})
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    lift = (toxic / total_toxic) / ((clean + 0.5) / total_clean)
    llr = sum(
        F.when(n > 0, n * F.log(n / (toxic + clean) / expected_rate)).otherwise(0)
        for n, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )

    # Exclude each stem's top word from its toxic count. Otherwise every prefix of a term would qualify too.
    stems = counts.withColumn("stem", F.explode(_stems())).groupBy("stem")
    stems = stems.agg(
        (F.sum(toxic) - F.max(toxic)).alias("toxic"), F.sum(clean).alias("clean")
    )
    terms = counts.union(stems.withColumn("stem", F.concat("stem", F.lit("*"))))
    terms = terms.filter((lift >= _MIN_LIFT) & (llr >= _MIN_SUPPORT)).orderBy(
        llr.desc(), "word"
    )
    weight = F.least(F.log(lift) / math.log(_FULL_LIFT), F.lit(1.0))
    top_terms = (
        terms.limit(max_terms).select("word", "toxic", weight.alias("weight")).collect()
    )
    overbroad_stems = _find_overbroad_stems({row.word: row.toxic for row in top_terms})
    weights = {
        row.word: row.weight for row in top_terms if row.word not in overbroad_stems
    }

    selected_stems = [term[:-1] for term in weights if term.endswith("*")]
    exceptions = counts.filter((clean >= _EXCEPTION_MIN_DOCS) & (lift < _MIN_LIFT))
    exceptions = exceptions.filter(
        F.exists(_stems(), lambda stem: stem.isin(selected_stems))
    ).orderBy(clean.desc(), "word")
    return Lexicon(
        weights,
        (*EXCEPTIONS, *(row.word for row in exceptions.limit(max_terms).collect())),
    )


def _fit_midpoint(densities: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum a posteriori midpoint, assuming 1% label noise.

    Terms were selected for being absent from these same clean texts, which would bias the midpoint toward 0.
    A prior keeps it near one fifth of the median nonzero density of the toxic texts.
    """
    log_offsets = np.linspace(-2, 2, 81)
    midpoints = np.median(densities[labels & (densities > 0)]) / 5 * np.exp(log_offsets)
    scores = 0.01 + 0.98 * density_to_score(densities, midpoints[:, None])
    log_likelihood = np.log(np.where(labels, scores, 1 - scores)).mean(axis=1)
    return float(midpoints[np.argmax(log_likelihood - 0.005 * log_offsets**2)])


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 3_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Fit terms, weights, exceptions and the midpoint on about ``docs_per_label`` texts per label.

    ``labels`` holds the id and a label, 1 or true for a toxic text. Unlabelled documents are ignored, and
    duplicate rows, exact duplicates and near duplicates count once. The lexicon is empty if either class is missing.
    """
    labels = labels.select(id_col, F.col(label_col).cast("boolean")).toDF("id", "label")
    labels = F.broadcast(
        sample_per_label(labels, "label", "id", docs_per_label).distinct()
    )
    sample = (
        docs.select(id_col, text_col).toDF("id", "text").join(labels, "id").distinct()
    )
    sketch = map_texts(
        partial(_normalize_and_sketch, TextNormalizer()),
        "text",
        "text string, bands array<bigint>",
    )
    with staging(docs.sparkSession) as stage:
        sample = _deduplicate_sample(
            stage(with_struct_fields(sample, sketch, ["text", "bands"]))
        )
        lexicon = _select_terms(stage(_word_counts(sample)), max_terms)
        if not lexicon.weights:
            return lexicon
        scored = sample.select(term_density("text", lexicon), "label").toArrow()
    return replace(
        lexicon,
        midpoint=_fit_midpoint(*(column.to_numpy() for column in scored.columns)),
    )
