"""Daily exchange rates, as opposed to the fixed rate per currency used by the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.dates import parse_month_day_year, utc_day
from starforge.operators.joins import broadcast_if_small


def get_valid_rates(rate_history: DataFrame) -> DataFrame:
    """Return the maximum positive rate per currency and date, skipping unparseable dates."""
    return (
        rate_history.selectExpr("*", f"{parse_month_day_year('rate_date')} AS rate_day")
        .filter(
            "currency_code IS NOT NULL AND rate_day IS NOT NULL AND rate_to_usd > 0"
        )
        .groupBy("currency_code", "rate_day")
        .agg(expr("max(rate_to_usd) AS daily_rate"))
    )


def with_daily_rate(sales: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Add ``rate_day`` and ``daily_rate`` from the latest valid rate on or before the order date.

    Rates are broadcast when small enough, to avoid shuffling sales. Each rate is exploded over the
    months it covers, so a sale is compared with only one month's rates regardless of history
    length. Sales after a currency's last rate join on that rate's month.
    """
    rates = get_valid_rates(rate_history)
    latest_rate_dates = rates.groupBy("currency_code").agg(
        expr("max(rate_day) AS last_day")
    )
    effective_months = "sequence(trunc(rate_day, 'MM'), coalesce(next_day, rate_day), INTERVAL 1 MONTH)"
    rates_by_month = rates.selectExpr(
        "currency_code AS rate_code",
        "rate_day",
        "daily_rate",
        "lead(rate_day) OVER (PARTITION BY currency_code ORDER BY rate_day) AS next_day",
    ).selectExpr("*", f"explode({effective_months}) AS rate_month")
    join_condition = """
        currency_code = rate_code AND trunc(least(sale_day, last_day), 'MM') = rate_month
        AND rate_day <= sale_day AND (next_day IS NULL OR sale_day < next_day)
    """
    return (
        sales.selectExpr("*", f"{utc_day('order_timestamp')} AS sale_day")
        .join(broadcast_if_small(latest_rate_dates), "currency_code", "left")
        .join(broadcast_if_small(rates_by_month), expr(join_condition), "left")
        .selectExpr(*sales.columns, "rate_day", "daily_rate")
    )
