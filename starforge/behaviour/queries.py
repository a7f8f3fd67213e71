"""Session, basket and identity queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from starforge.behaviour import affinity, identities, visits
from starforge.plans import live, staging
from starforge.plans.models import Models
from starforge.sources.raw import Sources


def device_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return device sessions with event and purchase counts. Re-exported events are deduplicated."""
    return visits.sessionize(Sources(spark, source_dir)["raw_events"])


def checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily sessions at each step of the ordered funnel: view, cart, checkout, purchase."""
    return visits.compute_daily_funnel(Sources(spark, source_dir)["raw_events"])


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with support and lift."""
    return affinity.find_product_pairs(
        staging.cart_items(Sources(spark, source_dir)["raw_events"])
    )


def store_domain_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group stores that share web hosts, so revenue can be aggregated without double counting."""
    models = Models(Sources(spark, source_dir))
    return identities.group_stores_by_host(models.dim_store, models.stg_store_hosts)


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each account to an identity based on shared emails and devices."""
    events = Sources(spark, source_dir)["raw_events"]
    return identities.get_customer_identities(identities.resolve_identities(events))


def guest_order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each guest order with the known identity that matches its email or device, if any."""
    models = Models(Sources(spark, source_dir))
    identity_nodes = identities.resolve_identities(models.sources["raw_events"])
    return identities.attribute_guest_orders(
        models.purchases, live.build_sales(models), identity_nodes
    )
