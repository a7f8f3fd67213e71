"""Jobs that write warehouse tables from a directory of raw tables and return the stored results.

If ``warehouse_dir`` is omitted, jobs use a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starforge.concurrency import run_concurrently
from starforge.functions.dates import timestamp_literal, utc_day, format_utc_timestamp
from starforge.functions.money import REVENUE_TYPE
from starforge.operators import privacy
from starforge.operators.audit import AUDIT_COLUMNS, LOAD_COLUMNS, LoadMetadata
from starforge.operators.joins import join_lookup, join_null_safe
from starforge.operators.merge import upsert
from starforge.operators.rows import union_all
from starforge.plans import dimensions, live, staging
from starforge.plans.calendar import Period
from starforge.plans.facts import FACT_COLUMNS, FACT_KEY
from starforge.plans.models import STAGING_VIEWS, TABLES, Models
from starforge.reports import dashboard, revenue
from starforge.session import create_isolated_session
from starforge.sources.raw import Sources, deliveries
from starforge.sources.scratch import materialize
from starforge.warehouse import access, erasure, loads, maintenance
from starforge.warehouse.build import build, check, summarize_models, refresh
from starforge.warehouse.store import Warehouse

# Arrival-time cutoffs used to split the event log into deliveries when replaying it.
CUTOFFS = (
    datetime(2020, 5, 1, tzinfo=timezone.utc),
    datetime(2020, 5, 20, tzinfo=timezone.utc),
)
APRIL_2020 = Period(date(2020, 4, 1), date(2020, 4, 30))

CLEARANCES = {
    "none": (),
    "email": (privacy.EMAIL,),
    "ip": (privacy.IP,),
    "both": (privacy.EMAIL, privacy.IP),
}

_LOADED_COLUMNS = (
    *FACT_KEY,
    "date_key",
    "order_timestamp",
    "currency_code",
    "order_qty",
    "unit_price",
    "sales_amount",
    "sales_usd_price",
    *LOAD_COLUMNS,
)

Folder = str | None


def dim_currency(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the currency dimension: each currency used in a purchase, with its name."""
    return _write_model("dim_currency", *_open(spark, source_dir, warehouse_dir))


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write each customer's email history as an SCD Type 2 dimension."""
    return _with_text_periods(
        _write_model("dim_customer", *_open(spark, source_dir, warehouse_dir))
    )


def dim_product(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the product dimension: one keyed row per catalog product, plus the unknown member."""
    return _write_model("dim_product", *_open(spark, source_dir, warehouse_dir))


def dim_store(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the store dimension: each store with at least one purchase."""
    return _write_model("dim_store", *_open(spark, source_dir, warehouse_dir))


def dim_location(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write one row per location in the IP lookup table, enforcing the schema contract."""
    return _write_model("dim_location", *_open(spark, source_dir, warehouse_dir))


def bridge_store_domain(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the bridge table between stores and the domains they sell on."""
    return _write_model("bridge_store_domain", *_open(spark, source_dir, warehouse_dir))


def fact_exchange_rate(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the fixed exchange rates and flag those whose currency appears in sales."""
    rates_df = _write_model(
        "fact_exchange_rate", *_open(spark, source_dir, warehouse_dir)
    )
    return rates_df.selectExpr("*", "currency_key IS NOT NULL AS currency_known")


def fact_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the full sales fact table, one row per order and product, partitioned by day."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales")
    return warehouse.read("fact_sales").selectExpr(*FACT_COLUMNS)


def mart_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the denormalized sales mart, which contains no PII."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    return _write_model("mart_sales", models.for_mart_alone(), warehouse)


def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Build and test the full warehouse, then summarize each of its fourteen models."""
    models = build(Sources(spark, source_dir), Warehouse(spark, warehouse_dir))
    return summarize_models(models, (*STAGING_VIEWS, *TABLES))


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    cutoffs: Sequence[datetime] = CUTOFFS[-1:],
) -> DataFrame:
    """Build at the first cutoff, refresh for each later delivery, and summarize after each run."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_summaries = []
    for delivery in deliveries(Sources(spark, source_dir), cutoffs):
        models = (build if delivery.number == 1 else refresh)(
            delivery.visible, warehouse
        )
        summary_df = summarize_models(models, TABLES).drop("layer")
        run_summaries.append(
            materialize(summary_df.selectExpr(f"{delivery.number} AS run_no", "*"))
        )
    return union_all(run_summaries)


def check_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Build the warehouse and return the number of stored rows failing each data quality check."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    build(sources, warehouse, run_tests=False)
    return check(sources, warehouse).results


def refresh_dashboard(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the mart once and compute all six dashboard tiles from it to keep them consistent."""
    return dashboard.build_tiles(mart_sales(spark, source_dir, warehouse_dir))


def fact_sales_high_water_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Incrementally load the sales fact from its high-water mark, skipping late-arriving lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    for delivery in deliveries(Sources(spark, source_dir), cutoffs):
        loads.load_from_high_water(
            warehouse, Models(delivery.visible), LoadMetadata(delivery.number)
        )
    return warehouse.read("fact_sales").selectExpr(*_LOADED_COLUMNS)


def fact_sales_changed_keys_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Incrementally load the sales fact, recomputing every key affected by each delivery."""
    warehouse = Warehouse(spark, warehouse_dir)
    for load_no, new_sources, visible_sources in deliveries(
        Sources(spark, source_dir), cutoffs
    ):
        new_lines_df = Models(new_sources).checkout_lines
        loads.load_changed_keys(
            warehouse,
            new_lines_df,
            load_no,
            Models(visible_sources),
            LoadMetadata(load_no),
        )
    return warehouse.read("fact_sales").selectExpr(*_LOADED_COLUMNS)


def high_water_drift(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Return rows that high-water-mark loads would miss or load incorrectly. Writes no table."""
    sources = Sources(spark, source_dir)
    first_delivery, *later_deliveries = deliveries(sources, cutoffs)

    def compute_sales(visible_sources: Sources) -> DataFrame:
        sales_df = live.build_sales(Models(visible_sources))
        return sales_df.selectExpr(
            *FACT_KEY, "order_timestamp", "order_qty", "sales_usd_price"
        )

    loaded_df = materialize(compute_sales(first_delivery.visible))
    for delivery in later_deliveries:
        (high_water_mark,) = loaded_df.selectExpr(loads.HIGH_WATER_MARK).first()
        batch_df = compute_sales(
            loads.filter_from_high_water_mark(delivery.visible, high_water_mark)
        )
        loaded_df = upsert(loaded_df, materialize(batch_df), FACT_KEY)
    return loads.find_fact_drift(loaded_df, compute_sales(sources))


def customer_history_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Merge each delivery into the customer history, revising past versions for late events."""
    warehouse = Warehouse(spark, warehouse_dir)
    for delivery in deliveries(Sources(spark, source_dir), cutoffs):
        purchases_df = Models(delivery.arrived).purchases
        loads.merge_customer_history(
            warehouse, purchases_df, LoadMetadata(delivery.number)
        )
    return _with_text_periods(warehouse.read("customer_history")).selectExpr(
        "customer_id",
        "email_address",
        "start_date",
        "end_date",
        "is_current",
        "since_load",
    )


def catalog_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the product dimension, upsert the recrawls, and return each product's merge action."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "dim_product")
    merged_df = maintenance.merge_catalog(
        warehouse, models.sources["product_recrawls"], LoadMetadata()
    )
    return merged_df.selectExpr(
        "product_id",
        "action",
        "product_name",
        "category_name",
        "collection_id",
        "price",
        "min_price",
        "max_price",
        "crawl_site_code",
        "crawled_at",
    )


def late_product_rekey(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the sales fact, merge recrawls, and return sales rekeyed to late-arriving products."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales", "dim_product")
    repair_metadata = LoadMetadata()
    products_df = maintenance.merge_catalog(
        warehouse, models.sources["product_recrawls"], repair_metadata
    )
    maintenance.rekey_unknown_products(warehouse, repair_metadata)
    rekeyed_df = warehouse.read("fact_sales").where(
        _updated_at_predicate(repair_metadata)
    )
    product_columns = ("product_key", "product_name", "category_name")
    return join_lookup(
        rekeyed_df, products_df.selectExpr(*product_columns), ["product_key"]
    ).selectExpr(*FACT_KEY, *product_columns, "order_timestamp", "sales_usd_price")


def restate_rates_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    period: Period = APRIL_2020,
) -> DataFrame:
    """Write the sales fact, restate a period at daily exchange rates, and compare daily revenue."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales")
    sales_by_day = warehouse.read("fact_sales").groupBy("order_day")
    before_df = materialize(
        sales_by_day.agg(expr("sum(sales_usd_price) AS revenue_before"))
    )
    backfill_metadata = LoadMetadata()
    rate_history_df = models.sources["exchange_rate_history"]
    maintenance.restate_rates(warehouse, rate_history_df, period, backfill_metadata)
    sales_by_day = warehouse.read("fact_sales").groupBy("order_day")
    after_df = sales_by_day.agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({_updated_at_predicate(backfill_metadata)}) AS restated_rows"),
        expr("sum(sales_usd_price) AS revenue_after"),
    )
    return join_null_safe(after_df, before_df, ["order_day"], "left").selectExpr(
        "order_day", "row_count", "restated_rows", "revenue_before", "revenue_after"
    )


def partition_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write the sales fact and profile each of its daily partitions."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales")
    return maintenance.partition_profile(warehouse)


def month_sales_scan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    period: Period = APRIL_2020,
) -> DataFrame:
    """Write the sales fact and aggregate only a period's partitions by currency and product."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales")
    period_sales_df = warehouse.read("fact_sales").where(period.holds("order_day"))
    return revenue.by_currency_and_product(period_sales_df)


def partition_pruning_gain(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    period: Period = APRIL_2020,
) -> DataFrame:
    """Write the sales fact and measure how much partition pruning reduces a period's scan."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales")
    return maintenance.measure_partition_pruning(warehouse.read("fact_sales"), period)


def quarantine_checkout_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write valid and invalid lines separately, and return the quarantined lines with reasons."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    maintenance.quarantine_lines(warehouse, models.checkout_lines)
    return warehouse.read("quarantined_lines").selectExpr(
        "event_id",
        "cart_index",
        "order_id",
        "product_id",
        "order_qty",
        "product_price",
        "product_currency",
        "reasons",
    )


def mask_personal_data(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Publish masked views for each clearance level and profile their exposure of PII columns."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    _publish_models(models, warehouse, "fact_sales", "dim_customer")
    tables = {
        "dim_customer": warehouse.read("dim_customer"),
        "fact_sales": warehouse.read("fact_sales"),
        "stg_ip_locations": models.stg_ip_locations,
    }
    return union_all(
        privacy.profile_exposure(view).selectExpr(
            f"'{role}' AS reader", f"'{name}' AS table_name", "*"
        )
        for role, allowed_tags in CLEARANCES.items()
        for name, view in access.publish_masked_views(
            tables, allowed_tags, f"_for_{role}"
        ).items()
    )


def attach_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Build the warehouse, attach it to one session per clearance, and summarize visible data."""
    warehouse = Warehouse(spark, warehouse_dir)
    models = build(Sources(spark, source_dir), warehouse)
    sessions = {role: create_isolated_session(spark) for role in CLEARANCES}
    for role, session in sessions.items():
        access.attach(session, warehouse.folder, CLEARANCES[role])

    def build_summary_sql(role: str, name: str) -> str:
        revenue_expr = (
            "sum(sales_usd_price)"
            if "sales_usd_price" in models[name].columns
            else "NULL"
        )
        pii_columns = privacy.get_tagged_columns(models[name])
        visible_count_expr = (
            f"count({', '.join(pii_columns)})" if pii_columns else "NULL"
        )
        return f"""SELECT '{role}' AS reader, '{name}' AS table_name, count(*) AS row_count,
            CAST({revenue_expr} AS {REVENUE_TYPE}) AS revenue_usd, bigint({visible_count_expr}) AS visible_rows
            FROM {name}"""

    def summarize_for_role(role: str) -> DataFrame:
        query = " UNION ALL ".join(
            build_summary_sql(role, name) for name in (*STAGING_VIEWS, *TABLES)
        )
        return spark.createDataFrame(sessions[role].sql(query).toArrow())

    return union_all(run_concurrently(spark, summarize_for_role, sessions))


def warehouse_catalog(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Build the warehouse and publish each column's type, tag, null count and distinct count."""
    warehouse = Warehouse(spark, warehouse_dir)
    build(Sources(spark, source_dir), warehouse)
    return access.publish_dictionary(warehouse)


def stale_fact_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Incrementally load the sales fact, apply IP lookup updates, and repair stale foreign keys."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fact_sales_high_water_load(spark, source_dir, warehouse.folder, cutoffs)
    updates_df = sources["ip_location_updates"]
    ip_locations_df = dimensions.apply_ip_lookup_updates(
        sources["raw_ip_locations"], updates_df
    )
    models = Models(sources.replace(raw_ip_locations=materialize(ip_locations_df)))
    enriched_df = repairs_df = maintenance.repair_stale_keys(
        warehouse, models, LoadMetadata()
    )
    attributes_by_dim = {
        "customer": (
            "customer_id",
            f"{format_utc_timestamp('start_date')} AS version_start",
        ),
        "location": staging.GEOGRAPHY_COLUMNS,
    }
    for dim_name, attributes in attributes_by_dim.items():
        dim_df = warehouse.read(f"dim_{dim_name}")
        key = f"{dim_name}_key"
        for prefix, columns in (
            ("old", [f"true AS had_{dim_name}"]),
            ("new", attributes),
        ):
            lookup_df = dim_df.selectExpr(f"{key} AS {prefix}_{key}", *columns)
            enriched_df = join_lookup(
                enriched_df, lookup_df, [f"{prefix}_{key}"], keys_like=repairs_df
            )
    return enriched_df.selectExpr(
        *FACT_KEY,
        *(
            f"old_{dim_name}_key != new_{dim_name}_key AS {dim_name}_stale"
            for dim_name in attributes_by_dim
        ),
        "had_customer IS NULL OR had_location IS NULL AS was_orphan",
        "customer_id",
        "version_start",
        *staging.GEOGRAPHY_COLUMNS,
    )


def erase_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write customers, sales and lines, apply erasure requests, and count the remaining PII."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    date_column_by_table = dict.fromkeys(
        ("fact_sales", "delivery_log"), "order_timestamp"
    )
    date_column_by_table["dim_customer"] = "start_date"
    models["delivery_log"] = models.checkout_lines
    models.share_customer_history()
    _publish_models(models, warehouse, *date_column_by_table)

    def count_pii_by_day(name: str, count_alias: str) -> DataFrame:
        df = warehouse.read(name)
        pii_columns = {
            "email": "email_address",
            "ip": "ip_address",
            "url": "current_url",
        }
        pii_exprs = {
            kind: column if column in df.columns else "NULL"
            for kind, column in pii_columns.items()
        }
        counts_df = df.groupBy(
            expr(f"{utc_day(date_column_by_table[name])} AS row_day")
        ).agg(
            expr(f"count(coalesce({', '.join(pii_exprs.values())})) AS {count_alias}"),
            expr("count(*) AS row_count"),
            *(
                expr(f"count({column}) AS {kind}_rows")
                for kind, column in pii_exprs.items()
            ),
        )
        return counts_df.selectExpr(f"'{name}' AS table_name", "*")

    join_keys = ["table_name", "row_day"]
    before_df = union_all(
        count_pii_by_day(name, "before") for name in date_column_by_table
    )
    before_df = materialize(before_df.select(*join_keys, "before"))
    erasure.erase_accounts(
        warehouse, models.sources["erasure_requests"], LoadMetadata()
    )
    after_df = union_all(
        count_pii_by_day(name, "after") for name in date_column_by_table
    )
    return join_null_safe(after_df, before_df, join_keys, "inner").selectExpr(
        *join_keys,
        "row_count",
        "before - after AS erased_rows",
        "email_rows",
        "ip_rows",
        "url_rows",
    )


def suppress_erased_accounts(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder = None
) -> DataFrame:
    """Write and audit customers and sales, suppressing PII of accounts that requested erasure."""
    models, warehouse = _open(spark, source_dir, warehouse_dir)
    requests_df = models.sources["erasure_requests"]
    table_names = ("dim_customer", "fact_sales")
    erasure.suppress_accounts(warehouse, requests_df)
    models = models.with_shared_lines()
    models.share_customer_history()
    _publish_models(models, warehouse, *table_names)
    return erasure.audit_erasure(warehouse, requests_df, *table_names)


def _open(
    spark: SparkSession, source_dir: str, warehouse_dir: Folder
) -> tuple[Models, Warehouse]:
    return Models(Sources(spark, source_dir)), Warehouse(spark, warehouse_dir)


def _write_model(name: str, models: Models, warehouse: Warehouse) -> DataFrame:
    """Overwrite a model's table and return the stored rows without their audit columns."""
    warehouse.publish(name, models[name])
    return warehouse.read(name).drop(*AUDIT_COLUMNS)


def _publish_models(models: Models, warehouse: Warehouse, *names: str) -> None:
    run_concurrently(
        models.spark, lambda name: warehouse.publish(name, models[name]), names
    )


def _updated_at_predicate(load_metadata: LoadMetadata) -> str:
    return f"updated_date = {timestamp_literal(load_metadata.at)}"


def _with_text_periods(history_df: DataFrame) -> DataFrame:
    """Format validity periods as UTC strings, as pandas cannot represent year-9999 timestamps."""
    return history_df.withColumns(
        {name: expr(format_utc_timestamp(name)) for name in ("start_date", "end_date")}
    )
