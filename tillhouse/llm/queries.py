"""Predefined queries over a directory of corpus tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, language, quality, toxicity, warc
from tillhouse.llm.batches import sanitize_text
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.lexicon_training import fit_lexicon
from tillhouse.llm.secret_scan import find_secrets, fit_secret_model
from tillhouse.llm.site_templates import extract_main_text
from tillhouse.llm.starter_findings import generate_synthetic_findings
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.sources.tables import table_path
from tillhouse.storage.scratch import new_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

CONTEXT_TOKENS = 1024


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out to measure accuracy."""
    docs = repartition_if_small(load(spark, data_dir, "documents")).withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language.fit_languages(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text, for auditing a tokenised corpus."""
    return bpe.encode_decode_round_trip(
        repartition_if_small(load(spark, data_dir, "documents")),
        Vocabulary.load(),
        packed=True,
    ).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1024-token context window."""
    return count_tokens(
        repartition_if_small(load(spark, data_dir, "documents")), Vocabulary.load()
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it fails."""
    base_measures = F.lit([rule.measure for rule in quality.BASE_RULES])
    return quality.apply_rules(
        repartition_if_small(load(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        F.arrays_overlap("failed_rules", base_measures).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(repartition_if_small(load(spark, data_dir, "documents")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a lexicon trained on the labels. A third of the documents are held out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    lexicon = fit_lexicon(docs, load(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored_df = toxicity.score_toxicity(repartition_if_small(docs), lexicon)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark item with up to 20% of its words edited, one row per matched item."""
    return find_contamination(
        repartition_if_small(load(spark, data_dir, "documents")),
        load(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate candidate credentials in the documents and classify each with the random forest."""
    docs = load(spark, data_dir, "documents")
    return find_secrets(
        repartition_if_small(docs),
        fit_secret_model(generate_synthetic_findings(docs)),
        path_col="source",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files in shared scratch storage, with duplicate payloads as revisit records."""
    archive_dir = new_scratch_path(spark, "archives")
    manifest = warc.write_archives(
        load(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    return warc.read_archives(spark, archive_dir, manifest).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
        "error",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, with the site template removed."""
    texts_df = extract_main_text(repartition_if_small(load(spark, data_dir, "pages")))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
