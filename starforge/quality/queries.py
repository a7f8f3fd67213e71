"""Data quality checks and profiles that run on raw tables without building the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.sketches import find_frequent_values
from starforge.plans import facts, live, staging
from starforge.plans.models import Models
from starforge.quality import profiles, suite, work_lists
from starforge.sources.raw import Sources
from starforge.sources.scratch import materialize

# Midpoint between the frequency that must be reported (1%) and the one that must not be (0.5%).
HOT_KEY_MIN_SHARE = 0.0075


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the null count and total row count for each required column."""
    return suite.null_counts(Models(Sources(spark, source_dir)).with_shared_lines())


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys and locations that violate a model's uniqueness constraints."""
    return suite.find_duplicates(Models(Sources(spark, source_dir)).with_shared_lines())


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with no matching dimension row for each foreign key."""
    return suite.orphan_counts(Models(Sources(spark, source_dir)).with_shared_lines())


def check_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dimension members with invalid prices, periods or codes, or multiple current versions."""
    return suite.rule_violations(Models(Sources(spark, source_dir)))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find date, exchange rate and sales rows with out-of-range or null values."""
    models = Models(Sources(spark, source_dir))
    models["fact_sales"] = live.build_sales(models)
    return suite.find_range_violations(models)


def check_lookup_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate join keys in the product and IP lookups and the sales each would fan out."""
    models = Models(Sources(spark, source_dir))
    aggregated_lines = facts.aggregate_order_lines(
        models.checkout_lines, (*facts.SALE_ATTRIBUTES, "ip_address")
    )
    sales = materialize(aggregated_lines.selectExpr("product_id", "ip_address"))
    product_fanout = profiles.profile_lookup_fanout(
        "stg_products", models.stg_products, "product_id", sales
    )
    ip_fanout = profiles.profile_lookup_fanout(
        "stg_ip_locations", models.stg_ip_locations, "ip_address", sales
    )
    return product_fanout.unionByName(ip_fanout)


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of the sales fact lacks a USD amount or references unknown members."""
    return profiles.profile_coverage(Models(Sources(spark, source_dir)).fact_sales)


def event_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the event log's schema, then profile each event type."""
    sources = Sources(spark, source_dir)
    sources.verify("raw_events")
    return profiles.profile_events(sources["raw_events"])


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute control totals to detect data loss or duplication between raw carts and the mart."""
    models = Models(Sources(spark, source_dir)).for_mart_alone()
    return profiles.compute_control_totals(
        models.sources["raw_events"],
        models.checkout_lines,
        models.fact_sales,
        models.mart_sales,
    )


def order_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find fact rows that aggregate lines from multiple currencies, stores or customers."""
    return profiles.find_order_conflicts(
        Models(Sources(spark, source_dir)).checkout_lines
    )


def grain_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the uniqueness of five candidate cart item keys to justify the fact table's grain."""
    return profiles.profile_grains(
        staging.cart_items(Sources(spark, source_dir)["raw_events"])
    )


def derive_url_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose additions and corrections to the manually maintained URL currency lookup."""
    sources = Sources(spark, source_dir)
    items = staging.cart_items(sources["raw_events"])
    return work_lists.propose_url_currencies(items, sources["url_currency"])


def unreadable_price_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the price formats that the parsing rules could not handle."""
    return work_lists.find_unparseable_prices(
        Models(Sources(spark, source_dir)).checkout_lines
    )


def currency_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report currency lookup gaps: sales with no symbol, mapping rule or exchange rate."""
    models = Models(Sources(spark, source_dir))
    return work_lists.find_currency_gaps(
        models.checkout_lines, models.sources["exchange_rates"]
    )


def repeated_checkout_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure daily duplicate revenue from re-exported events and checkout page reloads."""
    models = Models(Sources(spark, source_dir))
    return profiles.measure_duplicate_revenue(
        models.checkout_lines, models.sources["exchange_rates"]
    )


def catalog_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List sold products that the crawler missed, with the affected revenue."""
    models = Models(Sources(spark, source_dir))
    recrawls = staging.products(models.sources["product_recrawls"])
    return work_lists.find_catalog_gaps(
        live.build_sales(models), models.dim_product, recrawls
    )


def email_leak_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find checkouts whose URL would leak the customer's email into an unmasked column."""
    return work_lists.find_email_leaks(Sources(spark, source_dir)["raw_events"])


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts, IPs, devices and stores that appear in roughly 1% or more of all events."""
    events = Sources(spark, source_dir)["raw_events"]
    return find_frequent_values(
        events, ("user_id_db", "ip", "device_id", "store_id"), HOT_KEY_MIN_SHARE
    )
