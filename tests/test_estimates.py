"""Validate approximate aggregates against exact results, and models against held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import model
from tests.support.frames import (
    row_multiset,
    connect_duckdb,
    make_df,
    read_rows,
    write_tables,
)
from tests.support.odd_tables import make_edge_case_tables
from tillhouse.analytics import customers, forecasts
from tillhouse.analytics.commissions import find_rate_outliers
from tillhouse.analytics.revenue import compute_ticket_quantiles
from tillhouse.analytics.seller_repair import repair_sellers
from tillhouse.queries import business, sql
from tillhouse.sources.tables import load


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def folder(request, spark, samples, tmp_path_factory) -> str:
    if request.param == "odd":
        return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    return str(samples / request.param)


def make_sale(**overrides) -> dict:
    defaults = {
        "vendedor": "ANA",
        "cliente": "Rui",
        "data_venda": "01/03/2024",
        "filial": "a",
    }
    amounts = {
        "valor_total": "R$ 100,00",
        "comissao_vendedor": "R$ 5,00",
        "comissao_supervisor": "R$ 1,00",
    }
    return defaults | amounts | overrides


def mean_absolute_error(rows, prediction_col: str, label_col: str) -> float:
    return np.mean(
        [
            abs(float(row[prediction_col]) - float(row[label_col]))
            for row in rows
            if row[label_col] is not None
        ]
    )


def test_approx_distinct_customers_is_within_five_percent(spark, folder):
    groups = {}
    for row in read_rows(folder, "seller_master"):
        name, day = " ".join(row["cliente"].upper().split()), model.day(
            row["data_venda"]
        )
        if day and name not in ("", "CLIENTE PADRAO"):
            for key in (
                (branch, month)
                for branch in (row["filial"], None)
                for month in (day.replace(day=1), None)
            ):
                groups.setdefault(key, []).append(name)

    result = business.approx_distinct_customers(spark, folder).collect()

    assert row_multiset(row[:3] for row in result) == row_multiset(
        (*key, len(names)) for key, names in groups.items()
    )
    assert all(
        row.customers == pytest.approx(len(set(groups[row[:2]])), rel=0.05)
        for row in result
    )


def test_ticket_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = {}
    for row in read_rows(folder, "seller_master"):
        if (amount := model.money(row["valor_total"])) is not None:
            for branch in (row["filial"], None):
                groups.setdefault(branch, []).append(amount)

    result = business.approx_ticket_quantiles(spark, folder).collect()

    assert row_multiset(row[:2] for row in result) == row_multiset(
        (branch, len(amounts)) for branch, amounts in groups.items()
    )
    for branch, n, *estimates in result:
        amounts, tolerance = sorted(groups[branch]), 0.001 * n + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_frequent_products_have_no_false_negatives_and_exclude_rare_products(
    spark, folder
):
    counts = Counter()
    for row in read_rows(folder, "detail_master"):
        date_text = (row["data"] or "")[:10]
        day = model.day(date_text) or model.day(
            "/".join(reversed(date_text.split("-")))
        )
        if day and row["c_digo"] is not None and (row["qtd"] or 0) > 0:
            counts.update([(day.replace(day=1), row["c_digo"]), day.replace(day=1)])
    shares = {
        key: count / counts[key[0]]
        for key, count in counts.items()
        if isinstance(key, tuple)
    }

    result = {
        row[:2]: row
        for row in business.approx_frequent_products(spark, folder).collect()
    }

    assert (
        {k for k in shares if shares[k] >= 0.005}
        <= set(result)
        <= {k for k in shares if shares[k] >= 0.004}
    )
    for key, row in result.items():
        assert (
            row.month_lines == counts[key[0]]
            and abs(row.n_lines - counts[key]) <= 0.001 * row.month_lines
        )


def test_name_clusters_match_brute_force_pairwise_comparison(spark, samples):
    rng = random.Random(0)
    names = [
        (rng.choice("ab"), "".join(rng.choices("AÁB😀", k=rng.choice([1, 5, 6, 7]))))
        for _ in range(500)
    ]
    names += [
        ("a", "X" * length + suffix)
        for length in (62, 63, 64, 3000)
        for suffix in ("", "Y", "ZZZ")
    ]
    counts = Counter(names)

    def is_edit_distance_one(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return len(shorter) + 1 == len(longer) and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    clusters = {name: {name} for name in counts}
    for left, right in (
        (a, b)
        for a in counts
        for b in counts
        if a[0] == b[0] and is_edit_distance_one(a[1], b[1])
    ):
        clusters |= dict.fromkeys(merged := clusters[left] | clusters[right], merged)

    result = customers.cluster_customer_names(
        make_df(
            spark,
            "seller_master",
            [make_sale(filial=branch, cliente=name.lower()) for branch, name in names],
        )
    )

    canonical = {
        name: min(cluster, key=lambda member: (-counts[member], member))[1]
        for name, cluster in clusters.items()
    }
    assert row_multiset(result) == row_multiset(
        (*name, counts[name], canonical[name], len(clusters[name])) for name in counts
    )


def test_segments_cover_every_customer_with_low_within_cluster_variance(spark, samples):
    folder = str(samples / "sf0.01")
    result = business.customer_segments(spark, folder).collect()
    features = np.log1p(np.array([row[2:5] for row in result], float).clip(0))
    features, labels = (features - features.mean(0)) / features.std(0), np.array(
        [row.segment for row in result]
    )

    summary = connect_duckdb(folder).sql(sql.build_statement("customer_value_summary"))
    assert row_multiset(row[:5] for row in result) == row_multiset(
        summary.select("filial, customer, recency_days, n_sales, revenue").fetchall()
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (
        sum(features[labels == k].var(0).sum() * (labels == k).mean() for k in range(4))
        <= 0.42 * 3
    )


def test_identical_customers_share_a_segment(spark):
    result = customers.segment_customers(
        make_df(spark, "seller_master", [make_sale(cliente=name) for name in "abc"])
    )
    assert row_multiset(result.select("segment")) == row_multiset([(0,)] * 3)


@pytest.mark.parametrize(
    "scale, first_day",
    [
        ("sf0.01", date(2024, 2, 15)),
        ("sf0.1", date(2024, 2, 15)),
        ("sf0.1", date(2024, 2, 1)),
    ],
)
def test_forecast_beats_flat_baseline_without_data_leakage(
    spark, samples, scale, first_day
):
    sales = load(spark, str(samples / scale), "seller_master")
    result = forecasts.forecast_daily_revenue(sales, first_day).collect()
    past_only_result = forecasts.forecast_daily_revenue(
        sales.filter(F.try_to_date("data_venda", "dd/MM/yyyy") < first_day), first_day
    )

    assert mean_absolute_error(
        result, "forecast", "actual"
    ) <= 0.95 * mean_absolute_error(result, "baseline", "actual")
    assert row_multiset(past_only_result.drop("actual")) == row_multiset(
        (*row[:2], *row[3:]) for row in result
    )


def test_forecast_is_zero_for_closed_weekdays_and_inactive_branches(spark):
    monday = date(2024, 3, 4)
    days = [monday - timedelta(n) for n in range(1, 57)]
    open_day_sales = [
        make_sale(data_venda=f"{day:%d/%m/%Y}") for day in days if day.weekday() != 6
    ]
    other_sales = [
        make_sale(filial="shut", data_venda="01/02/2024"),
        make_sale(filial="refunds", valor_total="R$ -28,00"),
    ]
    sales = make_df(
        spark,
        "seller_master",
        [
            *open_day_sales,
            *other_sales,
            make_sale(filial="new", data_venda="04/03/2024"),
        ],
    )

    rows_by_branch = model.group_by_key(
        forecasts.forecast_daily_revenue(sales, monday, 7).sort("sale_date").collect(),
        lambda row: row.filial,
    )

    assert {
        branch: [row.forecast for row in rows]
        for branch, rows in rows_by_branch.items()
    } == {
        "a": pytest.approx([100] * 6 + [0]),
        "shut": [0] * 7,
        "refunds": [0] * 7,
    }
    baselines = [
        rows_by_branch[branch][0].baseline for branch in ("a", "shut", "refunds")
    ]
    assert baselines == pytest.approx([2400 / 28, 0, -1])


@pytest.mark.parametrize("scale, bound", [("sf0.01", 1.0), ("sf0.1", 0.7)])
def test_nowcast_beats_running_revenue_baseline_without_data_leakage(
    spark, samples, scale, bound
):
    batches = load(spark, str(samples / scale), "seller_batches")
    first_day = date(2024, 3, 7)
    result = forecasts.nowcast_closing_revenue(batches, first_day).collect()
    past_only_result = forecasts.nowcast_closing_revenue(
        batches.filter("extracted_at < '2024-03-07 12:00'"), first_day
    )

    assert mean_absolute_error(
        result, "predicted", "closing_revenue"
    ) < bound * mean_absolute_error(result, "revenue_so_far", "closing_revenue")
    morning_rows = [
        (*row[:2], row.predicted)
        for row in result
        if row.extracted_at < datetime(2024, 3, 7, 12)
    ]
    assert morning_rows and row_multiset(
        past_only_result.select("filial", "extracted_at", "predicted")
    ) == row_multiset(morning_rows)


def test_predictions_are_finite_and_non_negative(spark, folder):
    predictions = [
        row.forecast
        for row in business.branch_revenue_forecast(spark, folder).collect()
    ]
    predictions += [
        row.predicted for row in business.day_close_nowcast(spark, folder).collect()
    ]
    assert predictions and all(0 <= value < float("inf") for value in predictions)


def test_repair_splits_concatenated_names_but_preserves_sellers_sharing_a_first_name(
    spark,
):
    names = ["ANA"] * 3 + ["ANA LIMA", "ANA CARLA DIAS", "BIA", "BIA EVA", "ANA EVA"]
    unmatched_sales = [
        make_sale(vendedor="Página 2", comissao_vendedor="R$ 9,00"),
        make_sale(vendedor="ANA CARLA DIAS", filial="b"),
    ]
    result = repair_sellers(
        make_df(
            spark,
            "seller_master",
            [make_sale(vendedor=name) for name in names] + unmatched_sales,
        )
    )
    assert row_multiset(
        result.filter("problem IS NOT NULL").select(
            "vendedor", "problem", "likely_seller"
        )
    ) == row_multiset(
        [
            ("ANA CARLA DIAS", "glued", "ANA"),
            ("ANA EVA", "glued", "ANA"),
            ("BIA EVA", "glued", "BIA"),
            ("Página 2", "page_label", "Desconhecido"),
        ]
    )


def test_repair_imputes_masked_seller_names(spark, samples):
    sales = load(spark, str(samples / "sf0.01"), "seller_master").withColumn(
        "truth", F.col("vendedor")
    )
    is_masked = F.expr(
        r"truth RLIKE '^\\p{L}+ \\p{L}+$' AND pmod(hash(filial, data_venda, truth), 20) = 0"
    )
    masked_sales = sales.withColumn(
        "vendedor", F.when(is_masked, "Desconhecido").otherwise(F.col("truth"))
    )

    result = repair_sellers(masked_sales)

    assert row_multiset(result.select(masked_sales.columns)) == row_multiset(
        masked_sales
    )
    assert (
        result.filter(is_masked)
        .selectExpr("avg(int(likely_seller = truth))")
        .first()[0]
        > 0.75
    )


def test_quantiles_are_exact_beyond_double_precision(spark):
    amounts = {
        "a": [f"1234567890123456,{cents}" for cents in range(70, 80)],
        "b": ["9999999999999999,99"],
    }
    sales = make_df(
        spark,
        "seller_master",
        [
            {"filial": branch, "valor_total": total}
            for branch, totals in amounts.items()
            for total in totals
        ],
    )
    min_amount = Decimal("1234567890123456.70")
    max_amount = Decimal("9999999999999999.99")
    a_amounts = [min_amount + Decimal(n) / 100 for n in range(10)]
    assert row_multiset(compute_ticket_quantiles(sales)) == row_multiset(
        [
            ("a", 10, a_amounts[4], a_amounts[8], a_amounts[9]),
            ("b", 1, max_amount, max_amount, max_amount),
            (None, 11, a_amounts[5], a_amounts[9], max_amount),
        ]
    )


def test_extreme_rates_count_toward_median_and_keep_full_precision(spark):
    typical = ("100,00", "5,00")
    extreme = ("0,01", "9999999999999999,99")
    rows = (
        [("ANA", *typical)] * 2
        + [("ANA", *extreme), ("BIA", *typical)]
        + [("BIA", *extreme)] * 2
    )
    columns = "vendedor", "valor_total", "comissao_vendedor"
    result = find_rate_outliers(
        make_df(spark, "seller_master", [dict(zip(columns, row)) for row in rows])
    )
    extreme_bp = 999_999_999_999_999_999 * 10_000
    assert row_multiset(
        result.select("vendedor", "rate_bp", "usual_bp")
    ) == row_multiset([("ANA", extreme_bp, 500), ("BIA", 500, extreme_bp)])
