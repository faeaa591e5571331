"""Revenue forecasts and nowcasts. Both models are fitted by aggregation, for all branches at once."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_amounts
from tillhouse.operators.sales import filter_dated_sales
from tillhouse.storage.scratch import materialize

BASELINE_DAYS = 28
# Long enough to average out noise, short enough to exclude the previous season.
TRAINING_DAYS = 42
# A branch whose last sale is older than this is treated as closed.
INACTIVE_AFTER_DAYS = 10
CLOSING_HOUR = 17
# Weight of the prior (a branch's average day) against today's sales so far, in full days of data.
BASELINE_WEIGHT = 3.0


def _weekday_factor(daily_totals: DataFrame, amount_column: str) -> Column:
    """Return the chain-wide weekday seasonality factor relative to an average trading day, or 1 if unseen."""
    branch_avg = F.avg(amount_column).over(Window.partitionBy("filial"))
    factors = (
        daily_totals.filter(F.col(amount_column) > 0)
        .withColumn("usual", branch_avg)
        .groupBy(F.weekday("sale_date").alias("weekday"))
        .agg((F.sum(amount_column) / F.sum("usual")).cast("double").alias("factor"))
        .agg(F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))))
    )
    return F.coalesce(factors.scalar()[F.weekday("sale_date")], F.lit(1.0))


def forecast_daily_revenue(
    sales: DataFrame, start_date: date, n_days: int = 14
) -> DataFrame:
    """Forecast each branch's daily revenue from ``start_date`` onward, using only earlier sales.

    The forecast is the branch's median deseasonalized trading-day revenue times the chain-wide
    weekday factor. It is 0 for inactive branches and on weekdays when the branch usually has no
    sales. ``actual`` and a flat four-week ``baseline`` are included for comparison.
    """
    sale_date = F.col("sale_date")
    revenue = F.col("revenue")
    end_date = start_date + timedelta(days=n_days - 1)
    daily_totals = materialize(
        filter_dated_sales(sales, "valor_total")
        .filter(sale_date <= end_date)
        .groupBy("filial", sale_date)
        .agg(sum_amounts("valor_total").alias("revenue"))
    )
    age_days = F.datediff(F.lit(start_date), sale_date)
    is_recent = age_days <= TRAINING_DAYS
    past_totals = daily_totals.filter(age_days > 0)
    weekday_factor = _weekday_factor(past_totals.filter(is_recent), "revenue")

    is_recent_trading_day = is_recent & (revenue > 0)
    branch_stats = (
        past_totals.withColumn("factor", weekday_factor)
        .groupBy("filial")
        .agg(
            (
                sum_amounts(F.when(age_days <= BASELINE_DAYS, revenue)).cast("double")
                / BASELINE_DAYS
            ).alias("baseline"),
            F.median(
                F.when(is_recent_trading_day, F.try_divide(revenue, "factor"))
            ).alias("level"),
            F.array(
                *(
                    F.count_if(is_recent_trading_day & (F.weekday(sale_date) == n))
                    for n in range(7)
                )
            ).alias("days_traded"),
            F.min(age_days).alias("silent_days"),
            (F.least(F.max(age_days), F.lit(TRAINING_DAYS)) / 7).alias("weeks_seen"),
        )
    )
    trades_on_weekday = F.col("days_traded")[F.weekday(sale_date)] * 2 >= F.floor(
        "weeks_seen"
    )
    is_open = trades_on_weekday & (F.col("silent_days") <= INACTIVE_AFTER_DAYS)
    return (
        branch_stats.withColumn(
            "sale_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .join(daily_totals, ["filial", "sale_date"], "left")
        .select(
            "filial",
            sale_date,
            F.zeroifnull(revenue).cast(TOTAL_TYPE).alias("actual"),
            "baseline",
            F.zeroifnull(F.when(is_open, F.col("level") * weekday_factor)).alias(
                "forecast"
            ),
        )
    )


def _intraday_revenue(batches: DataFrame) -> DataFrame:
    """Return each snapshot's revenue for its extraction date, along with that day's closing revenue."""
    closing_time = F.when(F.hour("extracted_at") >= CLOSING_HOUR, F.col("extracted_at"))
    closing_revenue = F.max_by("revenue_so_far", closing_time).over(
        Window.partitionBy("filial", "sale_date")
    )
    return (
        filter_dated_sales(batches, "valor_total")
        .filter(F.col("sale_date") == F.to_date("extracted_at"))
        .groupBy("filial", "sale_date", "extracted_at")
        .agg(sum_amounts("valor_total").alias("revenue_so_far"))
        .withColumn("closing_revenue", closing_revenue)
    )


def nowcast_closing_revenue(batches: DataFrame, start_date: date) -> DataFrame:
    """Predict closing revenue for each snapshot taken before closing time, from ``start_date`` onward.

    Earlier days are used to fit the cumulative share of revenue by hour and each branch's average
    daily revenue. The prediction is the revenue so far plus the remaining share of an expected daily
    total, which favors the branch average in the morning and weights today's run rate more over time.
    """
    snapshots = materialize(_intraday_revenue(batches))
    is_before_close = F.hour("extracted_at") < CLOSING_HOUR
    hour = F.hour("extracted_at") + F.minute("extracted_at") / 60
    revenue_so_far = F.greatest(F.col("revenue_so_far").cast("double"), F.lit(0.0))

    training_data = snapshots.filter(
        (F.col("sale_date") < start_date) & (F.col("closing_revenue") > 0)
    )
    share = F.least(revenue_so_far / F.col("closing_revenue"), F.lit(1.0))
    intercept = F.coalesce(F.regr_intercept(share, hour), F.avg(share), F.lit(1.0))
    coefficients = (
        training_data.filter(is_before_close)
        .agg(F.array(intercept, F.zeroifnull(F.regr_slope(share, hour))))
        .scalar()
    )
    closing_totals = training_data.select(
        "filial", "sale_date", "closing_revenue"
    ).distinct()
    weekday_factor = _weekday_factor(closing_totals, "closing_revenue")
    branch_levels = (
        closing_totals.withColumn(
            "plain", F.try_divide("closing_revenue", weekday_factor)
        )
        .groupBy("filial")
        .agg(F.avg("plain").alias("level"))
    )

    expected_share = F.greatest(
        F.least(coefficients[0] + coefficients[1] * hour, F.lit(1.0)), F.lit(0.05)
    )
    blended_total = (
        revenue_so_far + F.col("level") * weekday_factor * BASELINE_WEIGHT
    ) / (F.col("sold") + BASELINE_WEIGHT)
    predicted = revenue_so_far + (1 - F.col("sold")) * F.coalesce(
        blended_total, revenue_so_far / F.col("sold")
    )
    return (
        snapshots.filter((F.col("sale_date") >= start_date) & is_before_close)
        .join(branch_levels, "filial", "left")
        .withColumn("sold", expected_share)
        .select(
            "filial",
            "extracted_at",
            "revenue_so_far",
            "closing_revenue",
            predicted.alias("predicted"),
        )
    )
