"""Staging transformations: rename raw columns and clean rows, without deduplicating.

The event transformations support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.dates import from_epoch_seconds
from starforge.functions.keys import surrogate_key
from starforge.functions.money import price_format, parse_price
from starforge.functions.text import (
    has_text,
    strip_whitespace,
    strip_to_null,
    null_if_contains,
    remove_suffix,
)
from starforge.functions.urls import strip_path, extract_host
from starforge.operators import privacy
from starforge.operators.joins import broadcast_if_small

IS_CHECKOUT = "collection = 'checkout_success'"

CHECKOUT_LINE_COLUMNS = (
    "order_id",
    "user_id_db",
    "email_address",
    "order_timestamp",
    "store_id",
    "currency",
    "ip_address",
    "current_url",
    "device_id",
    "user_agent",
    "resolution",
    "product_id",
    "order_qty",
    "product_price",
    "unit_price",
    "product_currency",
    "currency_code",
    "cart_index",
    "raw_product_currency",
    "raw_price",
)

LOCATION_COLUMNS = ("country_code", "country_name", "region_name", "city_name")
# The natural key of a location. Country name is excluded because its spelling varies.
GEOGRAPHY_COLUMNS = ("country_code", "region_name", "city_name")
# Error markers that the IP database returns instead of a name when a lookup fails.
LOOKUP_FAILURES = ("MISSING", "INVALID", "ERROR")


def stage_checkouts(events: DataFrame) -> DataFrame:
    """Stage successful checkouts, stripping the ``.0`` left on order ids by a float export."""
    return events.filter(IS_CHECKOUT).selectExpr(
        "* EXCEPT (_id, collection, order_id, time_stamp, ip, price)",
        "_id AS event_id",
        f"{remove_suffix('order_id', '.0')} AS order_id",
        f"{from_epoch_seconds('time_stamp')} AS order_timestamp",
        "ip AS ip_address",
        "price AS raw_price",
    )


def purchases(events: DataFrame) -> DataFrame:
    """Return checkouts with a non-empty cart, a cheap input for models that need no item fields."""
    return stage_checkouts(events).filter("size(cart_products.amount) > 0")


def cart_items(events: DataFrame) -> DataFrame:
    """Explode successful checkouts into one row per cart item, with a zero-based index."""
    exploded = stage_checkouts(events).selectExpr(
        "*", "posexplode(cart_products) AS (position, item)"
    )
    return exploded.selectExpr(
        "* EXCEPT (cart_products, position, item)",
        "CAST(position AS BIGINT) AS cart_index",
        "item.product_id AS product_id",
        "item.amount AS order_qty",
        "item.price AS product_price",
        "item.currency AS raw_product_currency",
    )


def with_currency_symbol(items: DataFrame, url_currency: DataFrame) -> DataFrame:
    """Add ``product_currency`` from the item, falling back to a full URL match, then the event."""
    url_lookup = url_currency.selectExpr(
        "current_url", f"{strip_to_null('product_currency')} AS url_symbol"
    )
    candidates = {
        "item": strip_to_null("raw_product_currency"),
        "url": "url_symbol",
        "event": strip_to_null("currency"),
    }
    cases = " ".join(
        f"WHEN {sql} IS NOT NULL THEN '{name}'" for name, sql in candidates.items()
    )
    return items.join(broadcast_if_small(url_lookup), "current_url", "left").selectExpr(
        "* EXCEPT (url_symbol)",
        f"coalesce({', '.join(candidates.values())}) AS product_currency",
        f"CASE {cases} END AS symbol_source",
    )


def with_currency_code(items: DataFrame, currency_rules: DataFrame) -> DataFrame:
    """Add ``currency_code`` from the first rule matching the symbol and optional URL substring.

    Each symbol's rules are collected into one sorted array to prevent join fan-out.
    """
    rules_by_symbol = currency_rules.groupBy(expr("symbol AS product_currency")).agg(
        expr(
            "sort_array(collect_list(struct(rule_no, url_text, currency_code))) AS rules"
        )
    )
    matches_url = (
        "rule -> rule.url_text IS NULL OR contains(lower(current_url), rule.url_text)"
    )
    return items.join(
        broadcast_if_small(rules_by_symbol), "product_currency", "left"
    ).selectExpr(
        "* EXCEPT (rules)",
        f"get(filter(rules, {matches_url}), 0).currency_code AS currency_code",
    )


def with_unit_price(items: DataFrame) -> DataFrame:
    """Add the detected format and exact value of ``product_price``. Requires the currency symbol."""
    return (
        items.selectExpr("*", f"{strip_whitespace('product_price')} AS price_text")
        .selectExpr(
            "*", f"{price_format('price_text', 'product_currency')} AS price_format"
        )
        .selectExpr(
            "* EXCEPT (price_text)",
            f"{parse_price('price_text', 'price_format')} AS unit_price",
        )
    )


def checkout_lines(
    events: DataFrame,
    url_currency: DataFrame,
    currency_rules: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Return one row per purchased item with its event id, numeric price and ISO currency code.

    ``extra_columns`` lists additional event columns to keep.
    """
    return (
        cart_items(events)
        .transform(with_currency_symbol, url_currency)
        .transform(with_unit_price)
        .transform(with_currency_code, currency_rules)
        .selectExpr("event_id", *CHECKOUT_LINE_COLUMNS, *extra_columns)
    )


def products(raw_products: DataFrame) -> DataFrame:
    """Stage crawled catalog rows, dropping those without a product id."""
    column_mapping = {"candidate_product_id": "product_id", "name": "product_name"}
    return raw_products.withColumnsRenamed(column_mapping).filter(
        "product_id IS NOT NULL"
    )


def location_key(*geography_columns: str) -> str:
    """Return SQL for the surrogate key of a country code, region and city, treating null as ''."""
    return surrogate_key(*(f"coalesce({column}, '')" for column in geography_columns))


def stage_ip_locations(raw_ip_locations: DataFrame) -> DataFrame:
    """Stage IP lookups, replacing error values with null and adding ``location_key``."""
    cleaned = raw_ip_locations.filter(has_text("ip")).selectExpr(
        "ip AS ip_address",
        *(
            f"{null_if_contains(name, LOOKUP_FAILURES)} AS {name}"
            for name in LOCATION_COLUMNS
        ),
    )
    with_keys = cleaned.selectExpr(
        "*", f"{location_key(*GEOGRAPHY_COLUMNS)} AS location_key"
    )
    return privacy.tag_column(with_keys, "ip_address", privacy.IP)


def stage_store_hosts(purchase_events: DataFrame) -> DataFrame:
    """Return distinct store and hostname pairs, deduplicating base URLs before parsing them."""
    return (
        purchase_events.filter(has_text("store_id"))
        .selectExpr("store_id", f"{strip_path('current_url')} AS site")
        .distinct()
        .selectExpr("store_id", f"{extract_host('site')} AS domain")
        .groupBy("store_id", "domain")
        # Filter on an aggregate, since predicate pushdown would repeat the host extraction.
        .agg(expr("count(domain) > 0 AS has_host"))
        .filter("has_host")
        .drop("has_host")
    )
