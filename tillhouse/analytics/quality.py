"""Data quality checks for the gold history tables, which have no keys, constraints or declared schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from tillhouse.feeds import DETAIL, SELLER, Feed
from tillhouse.functions.money import sum_amounts
from tillhouse.functions.text import strip_leading_zeros
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.sales import branch_days, filter_dated_rows, union_feeds
from tillhouse.operators.snapshots import union_all_versions


def compute_gold_totals(feed: Feed, gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute gold control totals: ``n_rows``, ``amount`` and the latest snapshot's timestamp and object ID."""
    return (
        with_columns_computed_once(gold, {"amount": feed.amount})
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            sum_amounts("amount").alias("amount"),
            F.max("snapshot.extracted_at").alias("extracted_at"),
            F.max_by("snapshot.object_id", "snapshot.extracted_at").alias("object_id"),
        )
    )


def get_first_rows_per_branch(
    df: DataFrame, order_by: Sequence[str], n_rows: int = 5
) -> DataFrame:
    """Return each branch's first ``n_rows`` in sort order, nulls last. Each task keeps only its local top N."""
    branch_window = Window.partitionBy("filial").orderBy(
        *map(F.asc_nulls_last, order_by)
    )
    ranked = df.select(
        "filial", F.row_number().over(branch_window).alias("row_no"), *order_by
    )
    return ranked.filter(F.col("row_no") <= n_rows)


def compute_freshness(
    histories: Mapping[Feed, DataFrame],
    batches: Mapping[Feed, DataFrame],
    grace_days: int = 1,
) -> DataFrame:
    """Compute the lag in days between the last sale and the latest batch date, per feed and known branch."""

    def get_observed_days(feed: Feed, history: DataFrame) -> DataFrame:
        return branch_days(
            feed, union_all_versions(history, batches[feed]), "extracted_at"
        )

    def build_freshness_struct(feed: Feed) -> Column:
        in_feed = F.col("feed") == feed.name
        return F.struct(
            F.lit(feed.name).alias("feed"),
            "filial",
            F.max(F.when(in_feed, F.col("sale_date"))).alias("last_sale_date"),
            F.max(F.when(in_feed, F.col("extracted_at"))).alias("last_extracted_at"),
        )

    as_of_date = (
        union_feeds(batches, lambda _, df: df.select("batch_date"))
        .agg(F.max("batch_date"))
        .scalar()
    )
    return (
        union_feeds(histories, get_observed_days)
        .groupBy("filial")
        .agg(F.array(*map(build_freshness_struct, histories)).alias("feeds"))
        .select(F.inline("feeds"))
        .withColumn("days_behind", F.datediff(as_of_date, "last_sale_date"))
        .withColumn(
            "is_stale", F.coalesce(F.col("days_behind") > grace_days, F.lit(True))
        )
    )


def find_date_gaps(histories: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find date gaps per branch and feed, and count the missing days on which another feed has rows.

    Dense-ranking the dates across all feeds reduces that count to a difference of two ranks.
    The windows run over each branch's distinct dates per feed, not its individual rows.
    """
    day = F.col("sale_date")
    feed_window = Window.partitionBy("filial", "feed").orderBy("sale_date")
    return (
        union_feeds(histories, branch_days)
        .select("feed", "filial", day)
        .distinct()
        .withColumn(
            "day_no", F.dense_rank().over(Window.partitionBy("filial").orderBy(day))
        )
        .select(
            "feed",
            "filial",
            F.date_add(F.lag(day).over(feed_window), 1).alias("gap_start"),
            F.date_sub(day, 1).alias("gap_end"),
            (F.datediff(day, F.lag(day).over(feed_window)) - 1).alias("n_days"),
            (F.col("day_no") - F.lag("day_no").over(feed_window) - 1).alias(
                "days_in_other_feed"
            ),
        )
        .filter("n_days > 0")
    )


def find_duplicate_sale_numbers(sales: DataFrame) -> DataFrame:
    """Find duplicate sale numbers within each branch and classify how their rows differ.

    Duplicates are rare, so they are detected on the key alone before full rows are compared.
    """
    sale_key = ["filial", "sale_number"]
    keyed_sales = with_columns_computed_once(
        sales, {"sale_number": strip_leading_zeros("numero_venda")}
    )
    duplicate_keys = (
        keyed_sales.groupBy(sale_key).count().filter("count > 1").select(sale_key)
    )
    duplicate_kind = (
        F.when(F.count_distinct("data_venda") > 1, "several_dates")
        .when(F.count_distinct(F.struct(*SELLER.columns)) == 1, "exact_copy")
        .otherwise("conflicting")
    )
    return (
        join_null_safe(
            keyed_sales, broadcast_if_small(duplicate_keys), sale_key, "left_semi"
        )
        .groupBy(sale_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("data_venda").alias("n_dates"),
            F.count_distinct("vendedor").alias("n_sellers"),
            duplicate_kind.alias("kind"),
        )
    )


def find_date_format_collisions(lines: DataFrame) -> DataFrame:
    """Find days stored in multiple date formats in detail gold, and count the sales present in more than one."""
    is_day_first = F.substring("data", 3, 1) == "/"
    has_time = F.length("data") > 10
    # Encode each of the four formats as one bit, so a set of formats is a bitmask that aggregates cheaply.
    format_bit = F.when(is_day_first, 1).otherwise(2) * F.when(has_time, 4).otherwise(1)
    return (
        filter_dated_rows(lines, "data")
        .groupBy("filial", "sale_date", "n_venda")
        .agg(
            F.bit_or(format_bit).alias("formats"),
            F.count("*").alias("n_rows"),
            sum_amounts(DETAIL.amount).alias("amount"),
        )
        .groupBy("filial", "sale_date")
        .agg(
            F.bit_count(F.bit_or("formats")).alias("n_formats"),
            F.sum("n_rows").alias("n_rows"),
            F.count_if(F.isnotnull("n_venda") & (F.bit_count("formats") > 1)).alias(
                "n_shared_sales"
            ),
            sum_amounts("amount").alias("amount"),
        )
        .filter("n_formats > 1")
    )


def _profiled_value(index: int, field: StructField) -> Column:
    """Build a struct of the column index and its value, stored losslessly as bigint, double or string."""
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        target_type = "bigint"
    else:
        target_type = (
            "double" if isinstance(field.dataType, FractionalType) else "string"
        )
    field_types = {"whole": "bigint", "real": "double", "text": "string"}
    values = (
        (F.col(field.name) if data_type == target_type else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in field_types.items()
    )
    return F.struct(F.lit(index).alias("column_no"), *values)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile columns per branch: null count, exact distinct count, maximum string length and numeric range.

    All columns except ``filial`` are profiled in one scan. Pre-aggregating by value spreads a
    large branch across all tasks to avoid skew.
    """
    fields = [field for field in df.schema if field.name != "filial"]

    def lookup_by_column(values: list) -> Column:
        return F.lit(values)[F.col("column_no")]

    is_text = lookup_by_column(
        [isinstance(field.dataType, StringType) for field in fields]
    )
    is_numeric = lookup_by_column(
        [isinstance(field.dataType, NumericType) for field in fields]
    )
    is_null = F.isnull("whole") & F.isnull("real") & F.isnull("text")
    numeric_value = F.when(
        is_numeric, F.coalesce("real", F.col("whole").cast("double"))
    )
    return (
        df.select(
            "filial",
            F.inline(
                F.array(
                    *(
                        _profiled_value(*indexed_field)
                        for indexed_field in enumerate(fields)
                    )
                )
            ),
        )
        .groupBy("filial", "column_no", "whole", "real", "text")
        .count()
        .groupBy(
            "filial",
            lookup_by_column([field.name for field in fields]).alias("column_name"),
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("n_nulls"),
            F.count_if(~is_null).alias("n_distinct"),
            F.max(F.when(is_text, F.length("text"))).alias("max_length"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
