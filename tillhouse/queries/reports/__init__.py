"""Queries on PDF seller reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import commissions, reports
from tillhouse.feeds import SELLER
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.operators.report_parser import (
    REPORT_KEY_COLUMNS,
    SALE_FIELDS,
    classify_lines,
    is_sale_line,
    explode_page_lines,
    parse_sales,
    with_sale_fields,
)
from tillhouse.plans.catalog import with_key_parts
from tillhouse.plans.validation import decode_by_content
from tillhouse.sources.pdfs import extract_text_lines
from tillhouse.sources.tables import load
from tillhouse.storage.lake import Lake

LINE_KEY_COLUMNS = [*REPORT_KEY_COLUMNS, "page_no", "line_no"]


def pdf_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text lines of every raw PDF in reading order, rendering column gaps as two spaces."""
    return extract_text_lines(
        decode_by_content(
            Lake.scratch(spark), load(spark, data_dir, "bronze_objects"), SELLER
        )
    )


def pdf_page_layout_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each PDF page as a single string, preserving margins, blank lines and spacing."""
    pages = decode_by_content(
        Lake.scratch(spark), load(spark, data_dir, "bronze_objects"), SELLER
    )
    return pages.filter(F.isnotnull("page_text")).select(
        "object_id", "page_no", "page_text"
    )


def report_sale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line matching the sale pattern into its seven fields, regardless of its position in the report."""
    lines = explode_page_lines(
        repartition_if_small(load(spark, data_dir, "report_pages"))
    )
    return with_sale_fields(lines.filter(is_sale_line(F.col("line")))).select(
        *LINE_KEY_COLUMNS, *SALE_FIELDS
    )


def report_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification of every non-blank line, with the parser state and current seller."""
    lines = classify_lines(load(spark, data_dir, "report_pages"))
    return lines.select(*LINE_KEY_COLUMNS, "outcome", "awaiting", "vendedor")


def report_seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales from all reports, attributing each to the seller of its section."""
    pages = with_key_parts(load(spark, data_dir, "report_pages"))
    return parse_sales(pages).select(*LINE_KEY_COLUMNS, *SELLER.columns)


def seller_earnings_after_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales and earnings per branch and seller after re-sent days are replaced."""
    return commissions.compute_seller_earnings(
        load(spark, data_dir, "report_pages"), load(spark, data_dir, "seller_master")
    )


def report_supervisor_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commission by supervisor, read from section headers because the sales table omits that field."""
    return commissions.compute_supervisor_earnings(
        load(spark, data_dir, "report_pages")
    )


def report_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize parsed and skipped lines per report to detect empty or misparsed reports."""
    return reports.summarize_parsing(load(spark, data_dir, "report_pages"))


def report_first_page_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 35 lines of every report, for inspecting layouts."""
    return reports.preview_reports(load(spark, data_dir, "report_pages"))


def report_section_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each section's printed total against its parsed sales."""
    return reports.reconcile_section_totals(load(spark, data_dir, "report_pages"))


def report_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that look like sales but are dropped by the parser, and return the quarantine table."""
    unparsed_sales = reports.find_unparsed_sales(load(spark, data_dir, "report_pages"))
    return Lake.scratch(spark).quarantine(
        "report_lines", unparsed_sales, LINE_KEY_COLUMNS
    )


def report_boilerplate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each branch's recurring lines to identify letterhead that could be parsed as a seller name."""
    return reports.find_recurring_lines(load(spark, data_dir, "report_pages"))


def gold_uncleared_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale days that remain in gold although a later report covers them and shows no sales."""
    return reports.find_stale_days(
        load(spark, data_dir, "report_pages"), load(spark, data_dir, "seller_master")
    )
