"""Revenue by time, store, domain and product. Window partitions hold at most one row per day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.money import revenue_or_zero, total_quantity
from starforge.functions.ordering import min_row
from starforge.operators.history import as_of_join
from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize

MAX_PLAUSIBLE_QUANTITY = 100

_HAS_STORE_AND_DAY = "store_id IS NOT NULL AND full_date IS NOT NULL"


def split_by_outliers(
    mart: DataFrame, max_qty: int = MAX_PLAUSIBLE_QUANTITY
) -> DataFrame:
    """Split daily revenue between regular rows and outliers with a quantity above ``max_qty``."""
    is_outlier = f"coalesce(order_qty > {max_qty}, false)"
    return mart.groupBy("full_date").agg(
        expr(f"sum(sales_usd_price) FILTER (WHERE NOT {is_outlier}) AS revenue_usd"),
        expr(f"count_if({is_outlier}) AS outlier_rows"),
        expr(f"sum(sales_usd_price) FILTER (WHERE {is_outlier}) AS outlier_usd"),
    )


def by_calendar_day(mart: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Join order counts and revenue to the date dimension, zero-filling days without sales."""
    daily_totals = mart.groupBy("full_date").agg(
        expr("count(DISTINCT order_id) AS orders"),
        expr("sum(sales_usd_price) AS earned"),
    )
    return dim_date.join(daily_totals, "full_date", "left").selectExpr(
        *dim_date.columns,
        "coalesce(orders, 0) AS order_count",
        f"{revenue_or_zero('earned')} AS revenue_usd",
    )


def by_currency_and_product(fact_sales: DataFrame) -> DataFrame:
    """Aggregate row count, quantity and revenue by currency and source product."""
    return fact_sales.groupBy("currency_code", "source_product_id").agg(
        expr("count(*) AS row_count"),
        expr(f"{total_quantity('order_qty')} AS order_qty"),
        expr("sum(sales_usd_price) AS revenue_usd"),
    )


def rollup(mart: DataFrame) -> DataFrame:
    """Roll up revenue, rows and distinct orders from month and category to the total (level 0)."""
    levels = ("year_number", "quarter_number", "month_number", "category_name")
    return (
        mart.rollup(*levels)
        .agg(
            expr(f"{len(levels)} - bit_count(grouping_id()) AS level"),
            expr("sum(sales_usd_price) AS revenue_usd"),
            expr("count(*) AS row_count"),
            expr("count(DISTINCT order_id) AS order_count"),
        )
        .selectExpr("level", *levels, "revenue_usd", "row_count", "order_count")
    )


def by_domain(sales: DataFrame, store_hosts: DataFrame) -> DataFrame:
    """Sum store revenue per domain, both in full and split evenly across each store's domains."""
    store_domains = materialize(store_hosts)
    store_revenue = sales.groupBy("store_id").agg(
        expr("sum(sales_usd_price) AS earned")
    )
    store_totals = (
        store_domains.groupBy("store_id")
        .agg(expr("count(*) AS domains"))
        .join(store_revenue, "store_id", "left")
        .selectExpr("store_id", "domains", f"{revenue_or_zero('earned')} AS earned")
    )
    return (
        join_lookup(store_domains, materialize(store_totals), ["store_id"])
        .groupBy("domain")
        .agg(
            expr("count(*) AS store_count"),
            expr("sum(earned) AS reach_usd"),
            expr("sum(CAST(earned AS DOUBLE) / domains) AS shared_usd"),
        )
    )


def compute_store_trend(mart: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per store, with rolling seven-day and cumulative totals."""
    daily_revenue = materialize(
        mart.filter(_HAS_STORE_AND_DAY)
        .groupBy("store_id", "full_date")
        .agg(expr("sum(sales_usd_price) AS earned"))
    )
    date_spine = daily_revenue.selectExpr(
        "sequence(min(full_date), max(full_date))"
    ).scalar()
    stores = (
        daily_revenue.selectExpr("store_id").distinct().withColumn("days", date_spine)
    )
    window_prefix = "PARTITION BY store_id ORDER BY full_date ROWS"
    return (
        stores.selectExpr("store_id", "explode(days) AS full_date")
        .join(daily_revenue, ["store_id", "full_date"], "left")
        .selectExpr(
            "store_id", "full_date", f"{revenue_or_zero('earned')} AS revenue_usd"
        )
        .selectExpr(
            "*",
            f"sum(revenue_usd) OVER ({window_prefix} 6 PRECEDING) AS week_usd",
            f"sum(revenue_usd) OVER ({window_prefix} UNBOUNDED PRECEDING) AS running_usd",
        )
    )


def detect_spikes(mart: DataFrame, factor: int = 5) -> DataFrame:
    """Find days above ``factor`` times a store's median daily revenue, each with its top order."""
    order_totals = (
        mart.filter(f"{_HAS_STORE_AND_DAY} AND sales_usd_price IS NOT NULL")
        .groupBy("store_id", "full_date", "order_id")
        .agg(expr("sum(sales_usd_price) AS earned"), expr("max(order_qty) AS max_qty"))
        .selectExpr("*", "-earned AS descending")
    )
    daily_totals = order_totals.groupBy("store_id", "full_date").agg(
        expr("sum(earned) AS revenue_usd"),
        expr(f"{min_row('descending', 'order_id', 'earned')} AS top_order"),
        expr("max(max_qty) AS max_qty"),
    )
    store_window = "PARTITION BY store_id"
    is_median = (
        f"row_number() OVER ({store_window} ORDER BY revenue_usd) "
        f"= (count(*) OVER ({store_window}) + 1) div 2"
    )
    # Reduce precision before multiplying: a result wider than 38 digits would lose decimal scale.
    threshold = f"CAST(usual_usd AS DECIMAL(34, 8)) * CAST({factor} AS DECIMAL(3, 0))"
    return (
        daily_totals.selectExpr("*", f"if({is_median}, revenue_usd, NULL) AS median")
        .selectExpr("*", f"max(median) OVER ({store_window}) AS usual_usd")
        .filter(f"usual_usd > 0 AND revenue_usd > {threshold}")
        .selectExpr(
            "store_id",
            "full_date",
            "revenue_usd",
            "usual_usd",
            "top_order.order_id AS top_order_id",
            "top_order.earned AS top_order_usd",
            "max_qty",
        )
    )


def compare_paid_to_list_prices(
    sales: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Compare each product's revenue with its value at the list price in effect at order time."""
    valid_sales = sales.filter(
        "order_qty > 0 AND sales_usd_price IS NOT NULL"
    ).selectExpr(
        "source_product_id AS product_id",
        "order_timestamp",
        "order_qty",
        "sales_usd_price",
    )
    valid_prices = price_history.filter(
        "price > 0 AND price < double('infinity')"
    ).drop("is_current")
    return (
        as_of_join(
            materialize(valid_sales), valid_prices, "product_id", "order_timestamp"
        )
        .filter("price IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(sales_usd_price) AS paid_usd"),
            expr("sum(order_qty * price) AS list_usd"),
        )
        .selectExpr("*", "paid_usd / list_usd AS paid_share")
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Return the order count and approximate median, p90 and p99 order value per currency."""
    order_totals = (
        sales.filter("order_id IS NOT NULL AND sales_usd_price IS NOT NULL")
        .groupBy("currency_code", "order_id")
        .agg(expr("CAST(sum(sales_usd_price) AS DOUBLE) AS value"))
    )
    return (
        order_totals.groupBy("currency_code")
        .agg(
            expr("count(*) AS order_count"),
            expr("approx_percentile(value, array(0.5, 0.9, 0.99), 2000) AS q"),
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_usd", "q[1] AS p90_usd", "q[2] AS p99_usd"
        )
    )


def build_daily_order_sketches(mart: DataFrame) -> DataFrame:
    """Count rows and build a HyperLogLog order sketch (16 KB, 0.8% error) per store and day.

    Order IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        mart.filter(f"{_HAS_STORE_AND_DAY} AND order_id IS NOT NULL")
        .groupBy("store_id", "full_date")
        .agg(
            expr("count(*) AS row_count"),
            expr("hll_sketch_agg(xxhash64(order_id), 14) AS orders"),
        )
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per store and day, per store and month, and overall."""
    periods_expr = """stack(3,
        'day', store_id, full_date, 'month', store_id, trunc(full_date, 'MM'), 'total', NULL, NULL
    ) AS (level, store_id, period_start)"""
    return (
        sketches.selectExpr(periods_expr, "row_count", "orders")
        .groupBy("level", "store_id", "period_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(orders)) AS order_estimate"),
        )
    )
