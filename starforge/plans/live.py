"""Fact and mart rows computed directly from the raw tables, for queries that run without a build.

Column names and values match the stored tables, so every report can run on either. Attributes
are resolved from natural keys, and large lookups are joined only on request.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.keys import UNKNOWN_KEY
from starforge.functions.text import has_text, null_if_blank
from starforge.operators.joins import broadcast_if_small, is_small, join_lookup
from starforge.plans import facts, staging
from starforge.plans.calendar import DAY_ATTRIBUTES
from starforge.plans.dimensions import UNDEFINED, UNKNOWN_PRODUCT, with_currency_name
from starforge.plans.mart import DIMENSION_JOINS
from starforge.plans.models import Models
from starforge.sources.scratch import materialize


def build_sales(
    models: Models, attributes: tuple[str, ...] = facts.SALE_ATTRIBUTES
) -> DataFrame:
    """Build sales fact rows with natural keys and all measures, but no surrogate keys."""
    order_lines = facts.aggregate_order_lines(models.checkout_lines, attributes)
    sales = facts.with_usd_measures(order_lines, models.sources["exchange_rates"])
    return sales.withColumnRenamed("product_id", "source_product_id")


def mart(
    models: Models,
    *,
    products: bool = False,
    places: bool = False,
    currency_names: bool = False,
) -> DataFrame:
    """Build mart rows with date, store, currency code, measures and any requested attributes."""
    attributes = (
        (*facts.SALE_ATTRIBUTES, "ip_address") if places else facts.SALE_ATTRIBUTES
    )
    sales = (
        build_sales(models, attributes)
        .selectExpr(
            "* EXCEPT (user_id_db, store_id, currency_code)",
            f"{null_if_blank('store_id')} AS store_id",
            f"{null_if_blank('currency_code')} AS currency_code",
            f"{models.calendar.day_of('order_timestamp')} AS full_date",
        )
        .selectExpr("*", *DAY_ATTRIBUTES)
    )
    if products:
        sales = _with_product(sales, models)
    if places:
        sales = _with_location(sales, models)
    if currency_names:
        sales = with_currency_name(sales, models.sources["currency_names"])
    return sales


def aggregate_revenue(
    models: Models, *, products: bool = False, countries: bool = False
) -> DataFrame:
    """Aggregate ``sales_usd_price`` and ``row_count`` by catalog product, country, or both.

    Sales are pre-aggregated before each lookup join to reduce skew from hot products or IPs.
    Events are scanned once regardless of lookup size.
    """

    def sum_by(df: DataFrame, *keys: str) -> DataFrame:
        sum_exprs = (
            expr(f"sum({name}) AS {name}") for name in ("sales_usd_price", "row_count")
        )
        return df.groupBy(*["source_product_id"] * products, *keys).agg(*sum_exprs)

    def enrich_totals(totals: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        if products and not is_small(lookup):
            return join_lookup(materialize(totals), lookup, [key])
        return totals.join(broadcast_if_small(lookup), key, "left")

    attributes = (
        (*facts.SALE_ATTRIBUTES, "ip_address") if countries else facts.SALE_ATTRIBUTES
    )
    totals = build_sales(models, attributes).selectExpr("*", "1 AS row_count")
    if countries:
        for lookup, key, value_column in (
            (models.ip_places, "ip_address", "location_key"),
            (models.dim_location, "location_key", "country_name"),
        ):
            totals = enrich_totals(
                sum_by(totals, key), lookup.select(key, value_column), key
            )
            totals = totals.fillna({"location_key": UNKNOWN_KEY})
    totals = sum_by(totals, *["country_name"] * countries)
    if not products:
        return totals
    catalog = broadcast_if_small(
        models.dim_product.select("product_id", "product_name")
    )
    return totals.withColumnRenamed("source_product_id", "product_id").join(
        catalog, "product_id"
    )


def build_customer_sales(models: Models) -> DataFrame:
    """Build sales fact rows with ``customer_id`` and ``full_date``, dropping rows missing either.

    Every timestamped purchase by an identified customer falls within one of that customer's
    versions, so no join to the customer history is needed.
    """
    return (
        build_sales(models)
        .selectExpr(
            "*",
            "user_id_db AS customer_id",
            f"{models.calendar.day_of('order_timestamp')} AS full_date",
        )
        .filter(f"{has_text('customer_id')} AND full_date IS NOT NULL")
    )


def _with_product(sales: DataFrame, models: Models) -> DataFrame:
    _, attributes = DIMENSION_JOINS["dim_product"]
    catalog = models.dim_product.selectExpr(
        "product_id AS source_product_id", *attributes
    )
    items = staging.cart_items(models.sources["raw_events"])
    product_ids = items.selectExpr("product_id AS source_product_id")
    return join_lookup(
        sales, catalog, ["source_product_id"], keys_like=product_ids
    ).withColumns(
        {
            name: expr(
                f"if(product_id IS NULL, {UNKNOWN_PRODUCT.get(name, UNDEFINED)}, {name})"
            )
            for name in attributes
        }
    )


def _with_location(sales: DataFrame, models: Models) -> DataFrame:
    key, attributes = DIMENSION_JOINS["dim_location"]
    locations = models.dim_location.selectExpr(key, *attributes)
    ip_keys = models.ip_places.selectExpr("ip_address", key)
    if is_small(locations):
        with_keys = join_lookup(
            sales, ip_keys, ["ip_address"], keys_like=models.purchases
        )
        enriched = join_lookup(with_keys, locations, [key])
    else:
        # Join the two lookups first so the sales are shuffled only once.
        ip_lookup = join_lookup(
            ip_keys, materialize(locations), [key], keys_like=models.stg_ip_locations
        )
        enriched = join_lookup(
            sales, ip_lookup, ["ip_address"], keys_like=models.purchases
        )
    return enriched.selectExpr(
        *(name for name in sales.columns if name != "ip_address"),
        *(f"if({key} IS NULL, {UNDEFINED}, {name}) AS {name}" for name in attributes),
    )
