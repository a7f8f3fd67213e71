"""Seven-day forecast of daily revenue per store.

A single store's series is too noisy to estimate trend or weekly seasonality, so both are estimated
across all stores and the forecast is allocated top-down by each store's typical share. Medians are
used throughout for robustness to outliers such as promotion days and mistyped prices.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starforge.functions.dates import date_literal
from starforge.functions.money import revenue_or_zero
from starforge.plans.calendar import Period
from starforge.reports.revenue import MAX_PLAUSIBLE_QUANTITY
from starforge.sources.scratch import materialize


def forecast_week(mart: DataFrame, first_day: date) -> DataFrame:
    """Return daily actual, prior-week and forecast revenue per store for the week from ``first_day``.

    The forecast uses all trading days before ``first_day`` and no later data. Stores with no sales
    before that date are excluded.
    """
    series = materialize(_build_daily_series(mart, first_day))
    history = series.filter("days_ahead < 0").selectExpr(
        "store_id", "days_ahead", "greatest(CAST(actual_usd AS DOUBLE), 0) AS earned"
    )
    # Safe to broadcast: totals has at most one row per date, and its forecast one per weekday.
    totals = history.groupBy("days_ahead").agg(expr("sum(earned) AS total"))
    totals = broadcast(totals.filter("total > 0"))
    forecast_totals = broadcast(_forecast_daily_totals(totals))
    shares = (
        history.join(totals, "days_ahead")
        .groupBy("store_id")
        .agg(expr("median(try_divide(earned, total)) AS share"))
    )
    return (
        series.filter("days_ahead >= 0")
        .join(forecast_totals, "days_ahead", "left")
        .join(shares, "store_id", "left")
        .selectExpr(
            "store_id",
            "full_date",
            "actual_usd",
            "last_week_usd",
            "coalesce(share * expected_total, 0) AS forecast_usd",
        )
    )


def _build_daily_series(mart: DataFrame, first_day: date) -> DataFrame:
    """Build a zero-filled daily revenue series for each store with sales before ``first_day``.

    The series runs from the earliest sale in any store to the end of the forecast week, and excludes
    revenue from lines with implausible quantities.
    """
    forecast_start = date_literal(first_day)
    is_plausible = f"order_qty <= {MAX_PLAUSIBLE_QUANTITY}"
    daily_revenue = materialize(
        mart.filter("store_id IS NOT NULL AND full_date IS NOT NULL")
        .groupBy("store_id", "full_date")
        .agg(expr(f"sum(sales_usd_price) FILTER (WHERE {is_plausible}) AS earned"))
    )
    (min_date,) = daily_revenue.selectExpr(
        f"least(min(full_date), {forecast_start})"
    ).first()
    date_range = Period(min_date, first_day + timedelta(days=6))
    revenue_by_date = "map_from_entries(collect_list(struct(full_date, earned)))"
    return (
        daily_revenue.groupBy("store_id")
        .agg(expr(f"{revenue_by_date} AS earned"), expr("min(full_date) AS opened"))
        .filter(f"opened < {forecast_start}")
        .selectExpr("store_id", "earned", f"explode({date_range.days()}) AS full_date")
        .selectExpr(
            "store_id",
            "full_date",
            f"datediff(full_date, {forecast_start}) AS days_ahead",
            f"{revenue_or_zero('earned[full_date]')} AS actual_usd",
            f"{revenue_or_zero('earned[date_sub(full_date, 7)]')} AS last_week_usd",
        )
    )


def _forecast_daily_totals(totals: DataFrame) -> DataFrame:
    """Forecast each day as the median of past totals for its weekday, adjusted for weekly growth."""
    prior_week_total = "max(total) OVER (ORDER BY days_ahead RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    growth = (
        totals.selectExpr(f"nullif(try_divide(total, {prior_week_total}), 0) AS ratio")
        .selectExpr("least(greatest(coalesce(median(ratio), 1), 0.9), 1.1)")
        .scalar()
    )
    return (
        totals.withColumn("growth", growth)
        .selectExpr("*", "total * pow(growth, -floor(days_ahead / 7)) AS grown")
        .groupBy(expr("pmod(days_ahead, 7) AS days_ahead"))
        .agg(expr("median(grown) AS expected_total"))
    )
