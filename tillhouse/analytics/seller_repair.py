"""Reassign misattributed sales to their most likely seller.

The report parser can miss a seller in three ways: a header printed without a gap concatenates the
seller and supervisor names, a page label is read in place of a header, or a sale appears before
any header and so has no seller.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import parse_money, ratio
from tillhouse.operators.columns import with_columns_computed_once
from tillhouse.operators.joins import broadcast_if_small, join_null_safe
from tillhouse.operators.report_parser import UNKNOWN_SELLER
from tillhouse.operators.sales import AMOUNT_COLUMNS
from tillhouse.storage.scratch import materialize

PAGE_LABEL_PATTERN = r"(?iU)^p[áa]g(?:ina|\.)?\s*\d+(?:\s*(?:/|de)\s*\d+)?$"
# Commission rates are rounded to the nearest 0.25% for comparison.
RATE_STEPS = 400
# A missing header affects all of a seller's sales for that day, so a seller with no sales
# that day is this many times more likely than one with sales.
ABSENCE_ODDS = 100.0

_SELLER_KEY = ["filial", "vendedor"]
_RATE_COLUMNS = ["seller_rate", "supervisor_rate"]
_IMPUTATION_KEY = ["filial", "data_venda", *_RATE_COLUMNS]


def _missing_seller_reason() -> Column:
    name = F.col("vendedor")
    return F.when(name == UNKNOWN_SELLER, "unknown").when(
        name.rlike(PAGE_LABEL_PATTERN), "page_label"
    )


def _with_rates(sales: DataFrame) -> DataFrame:
    parsed_sales = with_columns_computed_once(
        sales, {f"{name}__read": parse_money(name) for name in AMOUNT_COLUMNS}
    )
    rates = {
        rate_column: F.rint(
            ratio(f"{commission_column}__read", "valor_total__read") * RATE_STEPS
        ).try_cast("int")
        for rate_column, commission_column in zip(
            _RATE_COLUMNS, ("comissao_vendedor", "comissao_supervisor")
        )
    }
    return parsed_sales.withColumns(rates)


def _find_concatenated_names(name_counts: DataFrame) -> DataFrame:
    """Find names that concatenate another seller's name with what looks like a supervisor's.

    The prefix must be a seller in the same branch with at least as many sales. The suffix must have
    multiple words or follow multiple sellers, so ANA LIMA is not mistaken for ANA.
    """
    words = F.split("vendedor", " ")
    split_index = F.col("cut")
    splits = (
        name_counts.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words))))
        .filter(split_index < F.size(words))
        .withColumn("seller", F.array_join(F.slice(words, 1, split_index), " "))
        .withColumn("rest", F.slice(words, split_index + 1, F.size(words)))
    )
    sellers = name_counts.toDF("filial", "seller", "n_own")
    suffix_count = F.count("*").over(Window.partitionBy("filial", "rest"))
    return (
        splits.join(sellers, ["filial", "seller"])
        .filter("n_own >= n_sales")
        .withColumn("n_followed", suffix_count)
        .filter("size(rest) > 1 OR n_followed > 1")
        .groupBy(_SELLER_KEY)
        .agg(F.max(F.struct("n_own", "seller"))["seller"].alias("unglued"))
    )


def _infer_sellers(
    unattributed_keys: DataFrame, attributed_counts: DataFrame
) -> DataFrame:
    """Infer the most likely seller for each unattributed branch, day and rate pair, among those paid those rates.

    This avoids a self-join on sales: each seller profile matches at most one unattributed key per day.
    """
    profiles = attributed_counts.groupBy("filial", *_RATE_COLUMNS, "seller").agg(
        F.sum("count").alias("n_sales")
    )
    active_days = (
        attributed_counts.select("filial", "data_venda", "seller")
        .distinct()
        .withColumn("odds", F.lit(1.0))
    )
    weight = F.col("n_sales") * F.coalesce("odds", F.lit(ABSENCE_ODDS))
    return (
        join_null_safe(profiles.dropna(), unattributed_keys, ["filial", *_RATE_COLUMNS])
        .join(active_days, ["filial", "data_venda", "seller"], "left")
        .groupBy(_IMPUTATION_KEY)
        .agg(
            F.min(F.struct(-weight, "seller"))["seller"].alias("guess"),
            (F.max(weight) / F.sum(weight)).alias("share"),
        )
    )


def repair_sellers(sales: DataFrame) -> DataFrame:
    """Add three seller attribution columns to every sale, leaving the existing columns unchanged.

    ``problem`` is ``glued``, ``page_label``, ``unknown`` or null. ``likely_seller`` is the seller
    to credit, or ``Desconhecido`` if no candidate matches. ``confidence``, from 0 to 1, is that
    seller's share of the total candidate weight.
    """
    sale_counts = materialize(
        _with_rates(sales).groupBy(*_IMPUTATION_KEY, "vendedor").count()
    )
    has_seller = _missing_seller_reason().isNull()
    counts_with_seller = sale_counts.filter(has_seller)
    name_counts = counts_with_seller.groupBy(_SELLER_KEY).agg(
        F.sum("count").alias("n_sales")
    )
    corrections = broadcast_if_small(_find_concatenated_names(name_counts))
    seller = F.coalesce("unglued", "vendedor")
    attributed_counts = join_null_safe(
        counts_with_seller, corrections, _SELLER_KEY, "left"
    ).withColumn("seller", seller)
    imputations = _infer_sellers(
        sale_counts.filter(~has_seller).select(_IMPUTATION_KEY).distinct(),
        attributed_counts,
    )

    attributed_sales = join_null_safe(
        sales.filter(has_seller), corrections, _SELLER_KEY, "left"
    ).select(
        *sales.columns,
        F.when(F.isnotnull("unglued"), "glued").alias("problem"),
        seller.alias("likely_seller"),
        F.lit(1.0).alias("confidence"),
    )
    imputed_sales = join_null_safe(
        _with_rates(sales.filter(~has_seller)), imputations, _IMPUTATION_KEY, "left"
    ).select(
        *sales.columns,
        _missing_seller_reason(),
        F.coalesce("guess", F.lit(UNKNOWN_SELLER)),
        F.zeroifnull("share"),
    )
    return attributed_sales.union(imputed_sales)
