"""Entry points that run staging views and individual model steps on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import format_utc_timestamp
from starforge.operators.joins import join_lookup
from starforge.plans import dimensions, facts, staging
from starforge.plans.models import Models
from starforge.sources.raw import Sources


def stg_checkout_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a temporary view of purchased items with numeric prices and ISO currency codes."""
    return Models(Sources(spark, source_dir)).publish_view("stg_checkout_lines")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a temporary view of catalog rows that have a product id."""
    return Models(Sources(spark, source_dir)).publish_view("stg_products")


def stg_ip_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a temporary view of IP lookups with error values nulled and location keys added."""
    return Models(Sources(spark, source_dir)).publish_view("stg_ip_locations")


def stg_store_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a temporary view of the distinct store and hostname pairs in purchases."""
    return Models(Sources(spark, source_dir)).publish_view("stg_store_hosts")


def explode_cart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per cart item of each successful checkout, with raw item values."""
    return staging.cart_items(Sources(spark, source_dir)["raw_events"]).selectExpr(
        "event_id",
        "order_id",
        "order_timestamp",
        "cart_index",
        "product_id",
        "order_qty",
        "product_price",
        "raw_product_currency",
    )


def resolve_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's currency symbol, the symbol's source and the resolved ISO code."""
    sources = Sources(spark, source_dir)
    items = staging.with_currency_code(
        _items_with_symbol(sources), sources["currency_rules"]
    )
    return items.selectExpr(
        "event_id", "cart_index", "product_currency", "symbol_source", "currency_code"
    )


def normalize_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's raw price string, detected format and parsed value."""
    items = staging.with_unit_price(_items_with_symbol(Sources(spark, source_dir)))
    return items.selectExpr(
        "event_id", "cart_index", "product_price", "price_format", "unit_price"
    )


def collapse_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cart lines to the fact grain: one row per order and product."""
    return facts.aggregate_order_lines(
        Models(Sources(spark, source_dir)).checkout_lines
    )


def point_in_time_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order line to the customer version that was valid at order time."""
    models = Models(Sources(spark, source_dir))
    lines = facts.aggregate_order_lines(
        models.checkout_lines, ("order_timestamp", "user_id_db")
    )
    versions = models.customer_versions_at_purchase
    return facts.with_customer(lines, versions, keys_like=models.purchases).selectExpr(
        *facts.LINE_KEY,
        "order_timestamp",
        "customer_id",
        "email_address",
        "is_current",
        f"{format_utc_timestamp('start_date')} AS version_start",
    )


def geolocate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event's location and IP match status: unmatched, located or empty.

    An empty match means the IP is in the lookup but has no geography.
    """
    models = Models(Sources(spark, source_dir))
    events = models.sources["raw_events"].selectExpr(
        "_id AS event_id", "ip AS ip_address"
    )
    status_expr = f"""CASE
        WHEN location_key IS NULL THEN 'unmatched'
        WHEN coalesce({", ".join(staging.GEOGRAPHY_COLUMNS)}) IS NULL THEN 'empty'
        ELSE 'located'
    END"""
    return join_lookup(events, models.ip_places, ["ip_address"]).selectExpr(
        "event_id", f"{status_expr} AS match_status", *staging.GEOGRAPHY_COLUMNS
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of each list price, derived from catalog recrawls."""
    recrawls = Sources(spark, source_dir)["product_recrawls"]
    return dimensions.build_price_history(staging.products(recrawls))


def _items_with_symbol(sources: Sources) -> DataFrame:
    items = staging.cart_items(sources["raw_events"])
    return staging.with_currency_symbol(items, sources["url_currency"])
