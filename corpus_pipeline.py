"""Prepare raw documents for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage is written as Parquet and read back by the next, so losing an executor only reruns one task.

Every stage treats null and empty texts as clean and keeps them, processes texts without truncation, and
returns empty output for empty input. Nulls in other columns and extra columns of any name pass through.
Stages that filter by id keep or drop all rows with the same id together, and keep rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.lexicon_training import fit_lexicon
from tillhouse.llm.queries import load
from tillhouse.llm.secret_scan import fit_secret_model, redact_secrets
from tillhouse.llm.starter_findings import generate_synthetic_findings
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.storage import files
from tillhouse.storage.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.7 or more against a lexicon fitted on ``labels``. Keep all if there are no labels."""
    return drop_toxic(
        repartition_if_small(docs),
        fit_lexicon(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(generate_synthetic_findings(docs)), path_col="source"
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded text (empty for null).

    Existing ``token_ids`` and ``n_tokens`` columns are overwritten, and any ``decoded`` column is dropped.
    """
    column_updates = {
        "text": F.col("decoded"),
        "n_tokens": F.size("token_ids").cast("bigint"),
    }
    return (
        bpe.encode_decode_round_trip(docs, Vocabulary.load())
        .withColumns(column_updates)
        .drop("decoded")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Stage outputs are retained in a new directory in shared scratch storage."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = files.create(spark, stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
