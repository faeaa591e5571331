"""Audits of PDF reports that show what the parser extracted and what it missed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, parse_date
from tillhouse.functions.money import difference, parse_money, sum_amounts
from tillhouse.functions.text import normalize_text, has_text
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.operators.report_parser import (
    DEFAULT_LAYOUT,
    DATE_PATTERN,
    REPORT_KEY_COLUMNS,
    UNKNOWN_SELLER,
    ReportLayout,
    classify_lines,
    is_sale_line,
    explode_page_lines,
    parse_sales,
    with_sale_fields,
)
from tillhouse.operators.sales import count_and_revenue_aggs, filter_dated_sales
from tillhouse.plans.catalog import filter_dated_keys

_INLINE_WHITESPACE = r"[^\S\n]*"
_PERIOD_PATTERN = rf"(?U)Período:{_INLINE_WHITESPACE}({DATE_PATTERN}){_INLINE_WHITESPACE}a{_INLINE_WHITESPACE}({DATE_PATTERN})"
_OUTCOME_COUNTS = {
    "sale": "n_sales",
    "header": "n_headers",
    "terminator": "n_terminators",
    "noise": "n_noise",
    "ignored": "n_ignored",
}


def report_version() -> Column:
    """Return the sort key that determines which of a branch's reports supersedes another."""
    return F.struct("batch_date", "modified_at", "object_key")


def preview_reports(pages: DataFrame, n_lines: int = 35) -> DataFrame:
    """Return the first ``n_lines`` raw lines of each report's first page, for inspecting its layout."""
    lines = F.slice(F.split("page_text", "\n", n_lines + 1), 1, n_lines)
    return pages.filter("page_no = 0").select(
        *REPORT_KEY_COLUMNS, F.posexplode(lines).alias("line_no", "line")
    )


def summarize_parsing(
    pages: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count pages, lines by parse outcome and sellers per report, including reports without text."""
    n_blank = F.count("*") - F.count_if(has_text("page_text"))
    page_counts = pages.groupBy(*REPORT_KEY_COLUMNS).agg(
        F.count("*").alias("n_pages"), n_blank.alias("n_blank_pages")
    )
    outcome = F.col("outcome")
    n_lines = F.col("count")
    is_sale = outcome == "sale"
    line_counts = (
        classify_lines(pages, layout=layout)
        .groupBy(*REPORT_KEY_COLUMNS, "outcome", "vendedor")
        .count()
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(
            *(
                F.sum(F.when(outcome == value, n_lines)).alias(name)
                for value, name in _OUTCOME_COUNTS.items()
            ),
            F.count_if(is_sale).alias("n_sellers"),
            F.sum(
                F.when(is_sale & (F.col("vendedor") == UNKNOWN_SELLER), n_lines)
            ).alias("n_unknown_seller"),
        )
    )
    return page_counts.join(line_counts, list(REPORT_KEY_COLUMNS), "left").fillna(0)


def reconcile_section_totals(
    pages: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare each printed section total with the sum of the sales parsed since the previous total."""
    is_sale = F.col("outcome") == "sale"
    is_total = F.col("outcome") == "terminator"
    printed_total = parse_money(layout.printed_total("line")).alias("printed_total")
    return (
        with_sale_fields(
            classify_lines(pages, layout=layout).filter(is_sale | is_total)
        )
        .groupBy(*REPORT_KEY_COLUMNS, "section_no")
        .agg(
            F.max(
                F.when(
                    is_total, F.struct("page_no", "line_no", "vendedor", printed_total)
                )
            ).alias("total"),
            F.count_if(is_sale).alias("n_sales"),
            sum_amounts(F.when(is_sale, parse_money("valor_total"))).alias(
                "parsed_total"
            ),
        )
        .filter(F.isnotnull("total"))
        .select(
            *REPORT_KEY_COLUMNS,
            "total.page_no",
            "total.line_no",
            "total.vendedor",
            "n_sales",
            "parsed_total",
            "total.printed_total",
        )
        .withColumn("difference", difference("printed_total", "parsed_total"))
    )


def find_unparsed_sales(
    pages: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find lines that have a date and an amount but were not parsed as sales, with the reason."""
    line = F.col("line")
    reason = (
        F.when(is_sale_line(line), "filtered")
        .when(line.rlike(r"(?U)R\$\s*-"), "negative_amount")
        .otherwise("malformed")
    )
    return (
        classify_lines(pages, layout=layout)
        .filter(
            (F.col("outcome") != "sale")
            & line.contains("R$")
            & line.rlike(f"(?U){DATE_PATTERN}")
        )
        .select(
            *REPORT_KEY_COLUMNS,
            "page_no",
            "line_no",
            "line",
            "outcome",
            "vendedor",
            reason.alias("reason"),
        )
    )


def find_recurring_lines(
    pages: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT, min_percent: int = 90
) -> DataFrame:
    """Find non-sale lines in at least ``min_percent`` of a branch's reports, and flag those treated as noise."""
    dated_pages = filter_dated_keys(pages)
    report_counts = dated_pages.groupBy("filial").agg(
        F.count_distinct(*REPORT_KEY_COLUMNS).alias("branch_reports")
    )
    line_counts = (
        explode_page_lines(repartition_if_small(dated_pages))
        .filter(~is_sale_line(F.col("line")))
        .groupBy("filial", normalize_text("line").alias("compact"))
        .agg(F.count_distinct(*REPORT_KEY_COLUMNS).alias("n_reports"))
    )
    return (
        join_null_safe(line_counts, report_counts, ["filial"])
        .filter(F.col("n_reports") * 100 >= F.col("branch_reports") * min_percent)
        .withColumn("is_noise", layout.is_noise(F.col("compact")))
    )


def extract_report_periods(pages: DataFrame) -> DataFrame:
    """Extract ``filial``, ``version`` and the first printed period, if valid, of each report with a dated key."""
    period_bounds = [
        F.regexp_extract("page_text", _PERIOD_PATTERN, group_index).alias(name)
        for group_index, name in ((1, "first"), (2, "last"))
    ]
    return (
        filter_dated_keys(pages.filter(F.col("page_text").rlike(_PERIOD_PATTERN)))
        .groupBy("filial", report_version().alias("version"))
        .agg(F.min_by(F.struct(period_bounds), "page_no").alias("period"))
        .select(
            "filial",
            "version",
            parse_date("period.first").alias("first_day"),
            parse_date("period.last").alias("last_day"),
        )
        .filter("first_day <= last_day")
    )


def find_stale_days(
    pages: DataFrame, history: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find days in the history that have no sales in the latest report covering them.

    A merge only replaces the days that a report has sales for, so it can never clear these.
    """
    # Bucket periods and days by branch and month to turn the range join into an equi-join.
    months = F.sequence(
        month_start("first_day"), month_start("last_day"), F.expr("INTERVAL 1 MONTH")
    )
    periods = (
        extract_report_periods(pages)
        .groupBy("filial", "first_day", "last_day")
        .agg(F.max("version").alias("version"))
        .withColumn("sale_month", F.explode(months))
    )
    daily_totals = (
        filter_dated_sales(history, "valor_total")
        .groupBy("filial", "sale_month", "sale_date")
        .agg(*count_and_revenue_aggs())
    )
    covered_days = (
        join_null_safe(periods, daily_totals, ["filial", "sale_month"])
        .filter("sale_date BETWEEN first_day AND last_day")
        .groupBy("filial", "sale_date", "n_sales", "revenue")
        .agg(F.max("version").alias("version"))
    )
    sales = parse_sales(filter_dated_keys(pages), layout=layout)
    reported_days = sales.select(
        report_version().alias("version"), parse_date("data_venda").alias("sale_date")
    ).distinct()
    return covered_days.join(
        reported_days, ["version", "sale_date"], "left_anti"
    ).select("filial", "sale_date", "version.modified_at", "n_sales", "revenue")
