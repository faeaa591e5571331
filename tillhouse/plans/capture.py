"""Extract the seller report from the HTTP responses captured while fetching it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import SELLER
from tillhouse.functions.branches import branch_slug
from tillhouse.functions.keys import dated_key
from tillhouse.functions.payloads import has_signature, is_pdf_response
from tillhouse.storage.lake import Lake


def filter_pdf_responses(responses: DataFrame) -> DataFrame:
    """Keep the candidate PDF responses and add their bronze object key and its parts."""
    key_parts = {
        "feed": F.lit(SELLER.name),
        "filial": branch_slug("perfil"),
        "batch_date": F.to_date("received_at"),
    }
    return (
        responses.filter(is_pdf_response("content_type", "payload"))
        .withColumns(key_parts)
        .withColumn(
            "object_key", dated_key(SELLER, F.col("filial"), F.col("batch_date"))
        )
    )


def summarize_extractions(responses: DataFrame) -> DataFrame:
    """Return each extraction's response counts, the selected response, and whether it has a PDF signature."""
    classified_responses = responses.select(
        *("extraction_id", "received_at", "response_id"),
        is_pdf_response("content_type", "payload").alias("passes"),
        F.coalesce(has_signature("payload", "pdf"), F.lit(False)).alias("is_real"),
    ).distinct()
    outcome = (
        F.when(F.isnull("pick"), "no_pdf")
        .when(F.col("pick.is_real"), "ok")
        .when(F.col("has_real"), "wrong_pick")
        .otherwise("not_a_pdf")
    )
    return (
        classified_responses.groupBy("extraction_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if("passes").alias("n_pdfs"),
            F.min(
                F.when(
                    F.col("passes"), F.struct("received_at", "response_id", "is_real")
                )
            ).alias("pick"),
            F.bool_or("is_real").alias("has_real"),
        )
        .select(
            "extraction_id",
            "n_responses",
            "n_pdfs",
            "pick.response_id",
            outcome.alias("outcome"),
        )
    )


def capture_reports(lake: Lake, responses: DataFrame) -> DataFrame:
    """Land each extraction's first PDF in bronze. Log and return the extractions that have no PDF."""
    lake.captured_reports.offer(filter_pdf_responses(responses))
    extractions = responses.groupBy("extraction_id").agg(
        F.bool_or(is_pdf_response("content_type", "payload")).alias("has_pdf"),
        F.min("received_at").alias("started_at"),
    )
    return lake.log(
        "extractions_without_pdf", extractions.filter("NOT has_pdf").drop("has_pdf")
    )
