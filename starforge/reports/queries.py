"""Reports that run directly on raw tables and return the same results as on a built warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import dimensions, live, staging
from starforge.plans.daily_rates import with_daily_rate
from starforge.plans.facts import FACT_KEY
from starforge.plans.models import Models
from starforge.reports import customers, dashboard, revenue
from starforge.sources.raw import Sources
from starforge.warehouse.store import Warehouse


def revenue_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dashboard KPIs: total USD revenue and distinct order count."""
    return dashboard.build_scorecard(live.build_sales(_load_models(spark, source_dir)))


def revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USD revenue by transaction currency, null for currencies with no exchange rate."""
    mart = live.mart(_load_models(spark, source_dir), currency_names=True)
    return dashboard.revenue_by(mart, "currency_code", "currency_name")


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return USD revenue by customer country, with unresolved locations grouped separately."""
    totals = live.aggregate_revenue(_load_models(spark, source_dir), countries=True)
    return totals.withColumnRenamed("sales_usd_price", "revenue_usd")


def revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily USD revenue sorted by date."""
    return dashboard.revenue_by_day(live.mart(_load_models(spark, source_dir)))


def sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join daily order counts and revenue to the date dimension to compare weeks and weekdays."""
    models = _load_models(spark, source_dir)
    return revenue.by_calendar_day(live.mart(models), models.dim_date)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten catalog products by revenue."""
    return dashboard.top_products(
        live.aggregate_revenue(_load_models(spark, source_dir), products=True)
    )


def top_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three catalog products by revenue in each country."""
    totals = live.aggregate_revenue(
        _load_models(spark, source_dir), products=True, countries=True
    )
    return dashboard.top_products(totals, k=3, per=("country_name",))


def revenue_without_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily revenue excluding quantity outliers, along with the excluded revenue."""
    return revenue.split_by_outliers(live.mart(_load_models(spark, source_dir)))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue and order counts by year, quarter, month and category, with all subtotals."""
    return revenue.rollup(live.mart(_load_models(spark, source_dir), products=True))


def revenue_by_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per domain, both fully attributed and allocated to avoid double counting."""
    models = _load_models(spark, source_dir)
    return revenue.by_domain(live.build_sales(models), models.stg_store_hosts)


def store_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling seven-day and cumulative totals."""
    return revenue.compute_store_trend(live.mart(_load_models(spark, source_dir)))


def revenue_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days above five times a store's median daily revenue, each with its largest order."""
    return revenue.detect_spikes(live.mart(_load_models(spark, source_dir)))


def revenue_at_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale's USD value at both the rate as of its order date and the fixed rate."""
    models = _load_models(spark, source_dir)
    return with_daily_rate(
        live.build_sales(models), models.sources["exchange_rate_history"]
    ).selectExpr(
        *FACT_KEY,
        "currency_code",
        "rate_day",
        "daily_rate",
        "sales_amount * daily_rate AS daily_usd",
        "sales_usd_price AS fixed_usd",
    )


def price_versus_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's ratio of price paid to list price at order time."""
    models = _load_models(spark, source_dir)
    price_history = dimensions.build_price_history(
        staging.products(models.sources["product_recrawls"])
    )
    return revenue.compare_paid_to_list_prices(live.build_sales(models), price_history)


def customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank identified customers by revenue and include their order recency and frequency."""
    return customers.rank_by_revenue(
        live.build_customer_sales(_load_models(spark, source_dir))
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts defined by first order week."""
    return customers.build_weekly_cohorts(
        live.build_customer_sales(_load_models(spark, source_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 order value in USD for each currency."""
    return revenue.estimate_order_value_quantiles(
        live.build_sales(_load_models(spark, source_dir))
    )


def approx_distinct_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a HyperLogLog sketch per store and day, then estimate distinct orders from them."""
    warehouse = Warehouse(spark, warehouse_dir)
    sketches = revenue.build_daily_order_sketches(
        live.mart(_load_models(spark, source_dir))
    )
    warehouse.publish("order_sketches", sketches)
    return revenue.estimate_distinct_orders(warehouse.read("order_sketches"))


def _load_models(spark: SparkSession, source_dir: str) -> Models:
    return Models(Sources(spark, source_dir))
