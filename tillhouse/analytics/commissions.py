"""Sales and commission reports for sellers and supervisors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.reports import report_version
from tillhouse.feeds import SELLER
from tillhouse.functions.dates import month_start, parse_date
from tillhouse.functions.money import difference, ratio, sum_amounts
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.report_parser import DEFAULT_LAYOUT, ReportLayout, parse_sales
from tillhouse.operators.sales import (
    AMOUNT_COLUMNS,
    count_and_amount_aggs,
    has_all_amounts,
    with_amounts,
)
from tillhouse.operators.snapshots import (
    union_all_versions,
    is_latest,
    get_latest_subtotals,
)
from tillhouse.plans.catalog import filter_dated_keys

DAY_KEY = SELLER.day_key
SELLER_KEY = ["filial", "vendedor"]


def _parse_reported_sales(pages: DataFrame, layout: ReportLayout) -> DataFrame:
    sales = parse_sales(filter_dated_keys(pages), layout=layout)
    return sales.select(
        *SELLER.columns, "supervisor", report_version().alias("version")
    )


def _sum_aggregates(*amount_columns: str) -> list:
    return [
        F.sum("n_sales").alias("n_sales"),
        *(sum_amounts(name).alias(name) for name in amount_columns),
    ]


def compute_seller_earnings(
    pages: DataFrame, history: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Aggregate sales and commissions per seller, with printed reports replacing matching days in history."""
    sales = union_all_versions(history, _parse_reported_sales(pages, layout))
    subtotals = (
        with_amounts(sales, *AMOUNT_COLUMNS)
        .groupBy(*DAY_KEY, "version", "vendedor")
        .agg(*count_and_amount_aggs())
    )
    return (
        get_latest_subtotals(subtotals, DAY_KEY, "version")
        .groupBy(SELLER_KEY)
        .agg(*_sum_aggregates(*AMOUNT_COLUMNS.values()))
    )


def compute_supervisor_earnings(
    pages: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Aggregate sales and commission by the section header's supervisor, using each day's latest report."""
    sales = with_amounts(_parse_reported_sales(pages, layout), *AMOUNT_COLUMNS)
    subtotals = sales.groupBy(*DAY_KEY, "version", "supervisor", "vendedor").agg(
        *count_and_amount_aggs()
    )
    return (
        get_latest_subtotals(subtotals, DAY_KEY, "version")
        .groupBy("filial", "supervisor")
        .agg(
            F.count_distinct("vendedor").alias("n_sellers"),
            *_sum_aggregates("revenue", "supervisor_commission"),
        )
    )


def build_monthly_statements(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return monthly totals per seller after merging the batches. Undated sales fall under a null month."""
    subtotals = (
        with_amounts(union_all_versions(history, batches), *AMOUNT_COLUMNS)
        .groupBy(*DAY_KEY, "extracted_at", "vendedor")
        .agg(
            *count_and_amount_aggs(),
            F.count_if(~has_all_amounts()).alias("n_unreadable"),
        )
    )
    return (
        get_latest_subtotals(subtotals, DAY_KEY)
        .groupBy(*SELLER_KEY, month_start(parse_date("data_venda")).alias("sale_month"))
        .agg(
            *_sum_aggregates(*AMOUNT_COLUMNS.values()),
            F.sum("n_unreadable").alias("n_unreadable"),
        )
        .withColumn("commission_rate", ratio("seller_commission", "revenue"))
    )


def compute_adjustments(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute the commission to pay or claw back per seller and month, for resent days already in history."""
    subtotals = (
        with_amounts(union_all_versions(history, batches), "comissao_vendedor")
        .groupBy(*DAY_KEY, "extracted_at", "vendedor")
        .agg(sum_amounts("comissao_vendedor").alias("commission"))
    )
    is_history = F.isnull("extracted_at")
    day_window = Window.partitionBy(DAY_KEY)
    was_resent = F.bool_or(is_history).over(day_window) & F.bool_or(~is_history).over(
        day_window
    )
    derived_columns = {
        "is_new": is_latest(DAY_KEY),
        "was_resent": was_resent,
        "sale_month": month_start(parse_date("data_venda")),
    }
    return (
        subtotals.withColumns(derived_columns)
        .filter("was_resent AND sale_month IS NOT NULL")
        .groupBy(*SELLER_KEY, "sale_month")
        .agg(
            sum_amounts(F.when(is_history, F.col("commission"))).alias(
                "old_commission"
            ),
            sum_amounts(F.when(F.col("is_new"), F.col("commission"))).alias(
                "new_commission"
            ),
        )
        .withColumn("adjustment", difference("new_commission", "old_commission"))
        .filter("adjustment != 0")
    )


def find_rate_outliers(sales: DataFrame, tolerance_bp: int = 50) -> DataFrame:
    """Return sales whose commission rate is more than ``tolerance_bp`` basis points from the seller's median.

    The median is exact and is computed from each seller's cumulative sale counts per rate.
    """
    # Subtract the remainder first so the division is exact and yields the floor.
    scaled_commission = F.col("comissao_vendedor") * 10_000
    amount = F.col("valor_total")
    rate_bp = ((scaled_commission - F.pmod(scaled_commission, amount)) / amount).cast(
        "decimal(38,0)"
    )
    positive_sales = with_amounts(sales, "valor_total", "comissao_vendedor").filter(
        amount > 0
    )
    sales_with_rate = with_columns_computed_once(positive_sales, {"rate_bp": rate_bp})

    seller_window = Window.partitionBy(SELLER_KEY)
    median_rates = (
        sales_with_rate.groupBy(*SELLER_KEY, "rate_bp")
        .agg(F.count("rate_bp").alias("n"))
        .withColumn(
            "is_upper_half",
            F.sum("n").over(seller_window.orderBy("rate_bp")) * 2
            >= F.sum("n").over(seller_window),
        )
        .filter("is_upper_half")
        .groupBy(SELLER_KEY)
        .agg(F.min("rate_bp").alias("usual_bp"))
    )
    return (
        join_null_safe(sales_with_rate, broadcast_if_small(median_rates), SELLER_KEY)
        .filter(F.abs(F.col("rate_bp") - F.col("usual_bp")) > tolerance_bp)
        .select(
            *SELLER_KEY,
            "data_venda",
            "numero_venda",
            "valor_total",
            "comissao_vendedor",
            "rate_bp",
            "usual_bp",
        )
    )
