"""The dependency graph of the fourteen warehouse models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from starforge.concurrency import run_concurrently
from starforge.operators import joins
from starforge.plans import dimensions, facts, mart, staging
from starforge.plans.calendar import DEFAULT_CALENDAR, Period, dim_date
from starforge.sources.raw import Sources
from starforge.sources.scratch import materialize

STAGING_VIEWS = (
    "stg_checkout_lines",
    "stg_products",
    "stg_ip_locations",
    "stg_store_hosts",
)
DIMENSIONS = (
    "dim_date",
    "dim_currency",
    "dim_customer",
    "dim_product",
    "dim_store",
    "dim_location",
)
LINK_TABLES = ("bridge_store_domain", "fact_exchange_rate")
CORE_TABLES = (*DIMENSIONS, *LINK_TABLES, "fact_sales")
TABLES = (*CORE_TABLES, "mart_sales")

_SHARED_COLUMNS = (*facts.LINE_COLUMNS, "cart_index", "email_address")

# The model used to look up each of the fact's dimension keys.
_LOOKUP_MODEL_BY_KEY = {
    "product_key": "dim_product",
    "location_key": "ip_places",
    "customer_key": "customer_versions_at_purchase",
}


class Models:
    """Lazily planned models over a set of sources, accessible as attributes or by name.

    Assigning a DataFrame to a name overrides that model for any models planned afterwards.
    Builds use this to make each table read from its stored upstream tables.
    """

    def __init__(self, sources: Sources, calendar: Period = DEFAULT_CALENDAR):
        self.spark = sources.spark
        self.sources = sources
        self.calendar = calendar
        self._precomputed: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def __setitem__(self, name: str, df: DataFrame) -> None:
        setattr(self, name, df)

    def precompute(self, *names: str) -> None:
        """Materialize independent models concurrently, for callers that read them repeatedly."""

        def materialize_model(name: str) -> None:
            self[name] = materialize(self[name])
            self._precomputed.add(name)

        run_concurrently(self.spark, materialize_model, set(names) - self._precomputed)

    def with_shared_lines(self) -> Models:
        """Return new models that share one eager scan and parse of the event log.

        Their checkout lines are pruned to the columns needed by the tables and assertions.
        """
        shared_models = Models(self.sources, self.calendar)
        lines = self.checkout_lines.selectExpr(*_SHARED_COLUMNS)
        shared_models["checkout_lines"] = materialize(lines, compact=True)
        shared_models["purchases"] = shared_models.checkout_lines.filter(
            "cart_index = 0"
        )
        return shared_models

    def share_customer_history(self) -> None:
        """Materialize the customer history once for ``dim_customer`` and the fact's key lookup."""
        self.precompute("customer_timeline")
        self["dim_customer"] = dimensions.dim_customer_from_timeline(
            self.customer_timeline
        )

    def for_mart_alone(self) -> Models:
        """Return new models with a fact materialized in one scan and limited to the mart's needs."""
        mart_models = Models(self.sources, self.calendar)
        mart_models.precompute("anonymous_sales", "dim_location")
        mart_models["fact_sales"] = sales = mart_models.anonymous_sales
        mart_models["dim_store"] = dimensions.dim_store(sales)
        mart_models["dim_currency"] = dimensions.dim_currency(
            sales, self.sources["currency_names"]
        )
        mart_models.precompute("dim_store", "dim_currency")
        return mart_models

    def publish_view(self, name: str) -> DataFrame:
        """Register a model as a temporary view under its own name and return the view."""
        self[name].createOrReplaceTempView(name)
        return self.spark.table(name)

    @cached_property
    def purchases(self) -> DataFrame:
        """Successful checkouts with at least one cart item."""
        return staging.purchases(self.sources["raw_events"])

    @cached_property
    def checkout_lines(self) -> DataFrame:
        """Staged checkout lines with their event ids."""
        sources = self.sources
        return staging.checkout_lines(
            sources["raw_events"], sources["url_currency"], sources["currency_rules"]
        )

    @cached_property
    def ip_places(self) -> DataFrame:
        """IP locations deduplicated to one row per IP address."""
        return dimensions.ip_places(self.stg_ip_locations)

    @cached_property
    def customer_timeline(self) -> DataFrame:
        """Timestamped purchases by known customers, with the as-of email and validity period."""
        return dimensions.customer_timeline(
            dimensions.customer_observations(self.purchases)
        )

    @cached_property
    def customer_versions_at_purchase(self) -> DataFrame:
        """The point-in-time customer version for each purchase with a customer id and timestamp."""
        return dimensions.customer_versions_at_purchase(self.customer_timeline)

    @cached_property
    def order_lines(self) -> DataFrame:
        """Checkout lines aggregated to one row per order and product."""
        return facts.build_mergeable_order_lines(self.checkout_lines)

    @cached_property
    def anonymous_sales(self) -> DataFrame:
        """The sales fact without ``customer_key``, its most expensive column, unused by the mart."""
        return self.keyed_sales_of(self.order_lines, "product_key", "location_key")

    def keyed_sales_of(
        self, order_lines: DataFrame, *keys: str, saved: bool = False
    ) -> DataFrame:
        """Build fact rows from mergeable order lines, looking up only the given dimension keys.

        If any lookup may be too large to broadcast, all inputs are materialized. This gives the
        joins accurate size statistics and avoids recomputing the inputs during skew detection.
        Set ``saved`` if the order lines are already persisted, to avoid a second copy.
        """
        lookups = self._key_lookups(keys)
        if not all(map(joins.is_small, lookups)):
            order_lines = (
                order_lines if saved else facts.materialize_order_lines(order_lines)
            )
            filtered_lookups = self.narrowed_to(order_lines)._key_lookups(keys)
            lookups = run_concurrently(self.spark, materialize, filtered_lookups)
        with_keys = facts.with_surrogate_keys(
            order_lines, dict(zip(keys, lookups)), self.calendar
        )
        # Deriving the measures after the joins keeps them out of the shuffles.
        sales = facts.with_usd_measures(
            facts.with_measures(with_keys), self.sources["exchange_rates"]
        )
        output_columns = (*facts.FACT_COLUMNS, *facts.MERGE_COLUMNS)
        return sales.selectExpr(
            *(name for name in output_columns if name in sales.columns)
        )

    def narrowed_to(self, order_lines: DataFrame) -> Models:
        """Return models with lookups filtered to these order lines, so small batches shuffle less."""
        location_model = (
            "ip_places" if "ip_places" in self._precomputed else "stg_ip_locations"
        )
        is_timeline_precomputed = "customer_timeline" in self._precomputed
        customer_model = (
            "customer_versions_at_purchase" if is_timeline_precomputed else "purchases"
        )
        join_keys = {
            customer_model: "user_id_db",
            "dim_product": "product_id",
            location_model: "ip_address",
        }
        filtered_models = Models(self.sources, self.calendar)
        for name, key in join_keys.items():
            filtered_models[name] = joins.narrowed_to(self[name], order_lines, key)
        return filtered_models

    def _key_lookups(self, keys: tuple[str, ...]) -> list[DataFrame]:
        return [
            self[_LOOKUP_MODEL_BY_KEY[key]].selectExpr(
                *facts.LOOKUP_JOIN_KEYS[key], key
            )
            for key in keys
        ]

    def fact_rows_of(self, order_lines: DataFrame, saved: bool = False) -> DataFrame:
        """Build sales fact rows from order lines, resolving dimension keys against these models."""
        return self.keyed_sales_of(order_lines, *facts.LOOKUP_JOIN_KEYS, saved=saved)

    def mart_rows_of(self, fact: DataFrame) -> DataFrame:
        """Build mart rows by joining fact rows to these models' dimensions."""
        return mart.mart_sales(
            fact, {name: self[name] for name in mart.DIMENSION_JOINS}
        )

    @cached_property
    def stg_checkout_lines(self) -> DataFrame:
        return self.checkout_lines.drop("event_id")

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.products(self.sources["raw_products"])

    @cached_property
    def stg_ip_locations(self) -> DataFrame:
        return staging.stage_ip_locations(self.sources["raw_ip_locations"])

    @cached_property
    def stg_store_hosts(self) -> DataFrame:
        return staging.stage_store_hosts(self.purchases)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.calendar)

    @cached_property
    def dim_currency(self) -> DataFrame:
        return dimensions.dim_currency(
            self.checkout_lines, self.sources["currency_names"]
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(dimensions.customer_observations(self.purchases))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.stg_products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.dim_store(self.purchases)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.stg_ip_locations)

    @cached_property
    def bridge_store_domain(self) -> DataFrame:
        return dimensions.bridge_store_domain(self.stg_store_hosts)

    @cached_property
    def fact_exchange_rate(self) -> DataFrame:
        rates = self.sources["exchange_rates"]
        return facts.fact_exchange_rate(rates, self.dim_currency, self.calendar)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.fact_rows_of(self.order_lines)

    @cached_property
    def mart_sales(self) -> DataFrame:
        return self.mart_rows_of(self.fact_sales)
