"""Dimensions derived from source data, and the bridge table between stores and hosts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.keys import UNKNOWN_KEY, surrogate_key
from starforge.functions.ordering import unpack_struct, min_row
from starforge.functions.text import has_text
from starforge.operators import privacy
from starforge.operators.history import assign_scd2_versions, build_scd2_history
from starforge.operators.joins import broadcast_if_small, join_lookup
from starforge.operators.rows import add_dimension_member
from starforge.plans.staging import GEOGRAPHY_COLUMNS, LOCATION_COLUMNS

# SQL literals for unknown member placeholders and the customer history's sentinel timestamps.
UNKNOWN = "'UNKNOWN'"
UNDEFINED = "'Undefined'"
START_OF_TIME = "TIMESTAMP '1900-01-01 00:00:00Z'"
END_OF_TIME = "TIMESTAMP '9999-12-31 00:00:00Z'"

UNKNOWN_CUSTOMER = {
    "customer_key": str(UNKNOWN_KEY),
    "customer_id": UNKNOWN,
    "email_address": UNKNOWN,
    "start_date": START_OF_TIME,
    "end_date": END_OF_TIME,
    "is_current": "true",
}
UNKNOWN_PRODUCT = {
    "product_key": str(UNKNOWN_KEY),
    "product_id": UNKNOWN,
    "product_name": "'Unknown Product'",
    "collection_id": "-1",
    "attribute_set_id": "-1",
}

_CUSTOMER_KEY = surrogate_key("customer_id", "valid_from")


def dim_store(purchases: DataFrame) -> DataFrame:
    """Build the store dimension with one row per store that has a purchase."""
    stores = purchases.selectExpr("store_id").filter(has_text("store_id")).distinct()
    return stores.selectExpr(f"{surrogate_key('store_id')} AS store_key", "store_id")


def bridge_store_domain(store_hosts: DataFrame) -> DataFrame:
    """Build the many-to-many bridge between stores and the hosts they sell on.

    Every such store is in ``dim_store`` and its key is derived from its ID, so no join is needed.
    """
    return store_hosts.selectExpr(
        f"{surrogate_key('store_id')} AS store_key", "store_id", "domain"
    )


def dim_currency(order_lines: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Build the currency dimension with one row per currency used in a purchase."""
    currency_codes = (
        order_lines.selectExpr("currency_code")
        .filter(has_text("currency_code"))
        .distinct()
    )
    return with_currency_name(currency_codes, currency_names).selectExpr(
        f"{surrogate_key('currency_code')} AS currency_key",
        "currency_code",
        "currency_name",
    )


def with_currency_name(df: DataFrame, currency_names: DataFrame) -> DataFrame:
    """Add the name of each ``currency_code``. Unmatched non-null codes get 'Undefined'."""
    name_expr = f"if(currency_code IS NULL, NULL, coalesce(currency_name, {UNDEFINED}))"
    joined_df = df.join(broadcast_if_small(currency_names), "currency_code", "left")
    return joined_df.withColumn("currency_name", expr(name_expr))


def customer_observations(purchases: DataFrame) -> DataFrame:
    """Return the email recorded on each purchase that has a customer ID and a timestamp."""
    valid_purchases = purchases.filter(
        f"{has_text('user_id_db')} AND order_timestamp IS NOT NULL"
    )
    return valid_purchases.selectExpr(
        "user_id_db AS customer_id", "order_timestamp", "email_address"
    )


def dim_customer(observations: DataFrame) -> DataFrame:
    """Build SCD2 customer email versions over ``[start_date, end_date)``, plus the unknown member."""
    history = build_scd2_history(
        observations, "customer_id", "order_timestamp", "email_address"
    )
    return _customer_dimension(history)


def customer_timeline(observations: DataFrame) -> DataFrame:
    """Return the effective email and its validity period for each customer and purchase time."""
    return assign_scd2_versions(
        observations, "customer_id", "order_timestamp", "email_address"
    )


def dim_customer_from_timeline(timeline: DataFrame) -> DataFrame:
    """Derive ``dim_customer`` from a ``customer_timeline`` without a shuffle."""
    return _customer_dimension(timeline.filter("order_timestamp = valid_from"))


def _customer_dimension(history: DataFrame) -> DataFrame:
    versions = history.selectExpr(
        f"{_CUSTOMER_KEY} AS customer_key",
        "customer_id",
        "email_address",
        "valid_from AS start_date",
        f"coalesce(valid_to, {END_OF_TIME}) AS end_date",
        "valid_to IS NULL AS is_current",
    )
    return privacy.tag_column(
        add_dimension_member(versions, UNKNOWN_CUSTOMER), "email_address", privacy.EMAIL
    )


def get_latest_histories(versions: DataFrame, generation: str) -> DataFrame:
    """Return each customer's history from their latest ``generation`` (zero-based)."""
    rebuilt_by_customer = versions.filter(f"{generation} > 0").groupBy("customer_id")
    latest_generations = rebuilt_by_customer.agg(expr(f"max({generation}) AS _newest"))
    is_unknown_or_latest = (
        f"customer_key = {UNKNOWN_KEY} OR {generation} = coalesce(_newest, 0)"
    )
    return (
        join_lookup(versions, latest_generations, ["customer_id"])
        .filter(is_unknown_or_latest)
        .select(versions.columns)
    )


def current_customers(sightings: DataFrame) -> DataFrame:
    """Return each customer's earliest ``first_seen``, latest ``last_seen`` and latest email."""
    customers = sightings.groupBy("customer_id").agg(
        expr("max(struct(last_seen, email_address)).email_address AS email_address"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )
    return privacy.tag_column(customers, "email_address", privacy.EMAIL)


def customer_versions_at_purchase(timeline: DataFrame) -> DataFrame:
    """Return the ``dim_customer`` version in effect for each row of a ``customer_timeline``."""
    return (
        timeline.selectExpr("*", "valid_to IS NULL AS is_current")
        .filter(f"order_timestamp < {END_OF_TIME} OR NOT is_current")
        .selectExpr(
            "customer_id AS user_id_db",
            "order_timestamp",
            f"{_CUSTOMER_KEY} AS customer_key",
            "customer_id",
            "email_address",
            "valid_from AS start_date",
            "is_current",
        )
    )


def deduplicate_products(staged_products: DataFrame) -> DataFrame:
    """Keep the minimum row per product ID, compared in column order, and add a surrogate key."""
    attributes = [name for name in staged_products.columns if name != "product_id"]
    return (
        staged_products.filter(f"product_id != {UNKNOWN}")
        .groupBy("product_id")
        .agg(expr(f"{min_row(*attributes)} AS chosen"))
        .selectExpr(
            f"{surrogate_key('product_id')} AS product_key",
            "product_id",
            *unpack_struct(
                "chosen", *(name for name in attributes if name != "category")
            ),
        )
        .fillna({"collection_id": -1, "attribute_set_id": -1})
        .withColumnRenamed("store_code", "crawl_site_code")
    )


def dim_product(staged_products: DataFrame) -> DataFrame:
    """Build the product dimension from the catalog, plus the unknown member."""
    return add_dimension_member(
        deduplicate_products(staged_products), UNKNOWN_PRODUCT, other_text=UNDEFINED
    )


def get_latest_products(staged_recrawls: DataFrame) -> DataFrame:
    """Return each product's latest crawl record, with the dimension's columns and ``crawled_at``."""
    recrawls_with_sort_key = staged_recrawls.selectExpr(
        "-unix_micros(crawled_at) AS age", "*"
    )
    return deduplicate_products(recrawls_with_sort_key).drop("age")


def build_price_history(staged_recrawls: DataFrame) -> DataFrame:
    """Build a contiguous SCD2 list price history per product. Current rows have null ``valid_to``."""
    return build_scd2_history(
        staged_recrawls, "product_id", "crawled_at", "price"
    ).selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "price",
        "valid_to IS NULL AS is_current",
    )


def apply_ip_lookup_updates(lookups: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all lookup rows for each updated IP with the rows from its latest update."""
    latest_times = updates.groupBy("ip").agg(expr("max(looked_up_at) AS looked_up_at"))
    latest_updates = join_lookup(
        updates, latest_times, ["ip", "looked_up_at"], "left_semi"
    ).drop("looked_up_at")
    return join_lookup(lookups, latest_times, ["ip"], "left_anti").unionByName(
        latest_updates
    )


def dim_location(ip_locations: DataFrame) -> DataFrame:
    """Build one row per location, plus the unknown member. Spelling variants resolve to the max."""
    locations = ip_locations.groupBy("location_key").agg(
        *(expr(f"max({name}) AS {name}") for name in LOCATION_COLUMNS)
    )
    return add_dimension_member(
        locations, {"location_key": str(UNKNOWN_KEY)}, other_text=UNDEFINED
    )


def ip_places(ip_locations: DataFrame) -> DataFrame:
    """Deduplicate to one location per IP to prevent join fan-out. Empty strings become null."""
    location_fields = (*GEOGRAPHY_COLUMNS, "location_key")
    return (
        ip_locations.selectExpr(
            "ip_address",
            "location_key",
            *(f"nullif({name}, '') AS {name}" for name in GEOGRAPHY_COLUMNS),
        )
        .groupBy("ip_address")
        .agg(expr(f"{min_row(*location_fields)} AS place"))
        .selectExpr("ip_address", *unpack_struct("place", *location_fields))
    )
