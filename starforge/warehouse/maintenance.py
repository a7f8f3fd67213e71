"""Corrections to stored tables, and diagnostics for the fact table's file layout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.concurrency import run_concurrently
from starforge.functions.keys import UNKNOWN_KEY, key_or_unknown
from starforge.operators.audit import LoadMetadata, update_where, with_audit_columns
from starforge.operators.history import as_of_join
from starforge.operators.joins import bloom_anti_join, join_lookup, narrowed_to
from starforge.operators.merge import classify_changes, upsert
from starforge.operators.rows import create_single_row_df, union_all
from starforge.plans import dimensions, facts, staging
from starforge.plans.calendar import Period
from starforge.plans.daily_rates import with_daily_rate
from starforge.plans.models import Models
from starforge.quality.work_lists import with_rejection_reasons
from starforge.sources.scratch import materialize, scratch_scope
from starforge.warehouse.store import Warehouse


def merge_catalog(
    warehouse: Warehouse, recrawls: DataFrame, stamp: LoadMetadata
) -> DataFrame:
    """Upsert each product's latest crawl into the product dimension. No rows are deleted.

    Returns the merged products with ``crawled_at`` and the ``action`` taken on each: inserted,
    updated, unchanged, or kept if it was not recrawled.
    """
    table = warehouse.table("dim_product")
    table.recover()
    existing = table.read()
    latest = with_audit_columns(
        dimensions.get_latest_products(staging.products(recrawls)), stamp
    )
    changes = classify_changes(latest, existing, ["product_id"])
    target = existing.selectExpr("*", "'kept' AS action", "NULL AS crawled_at")
    merged = materialize(upsert(target, changes, ["product_id"]))
    table.rewrite(merged.selectExpr(*existing.columns))
    return merged


def rekey_unknown_products(warehouse: Warehouse, stamp: LoadMetadata) -> None:
    """Backfill unknown product keys in the fact table from late-arriving dimension rows.

    Only affected partitions are rewritten, and audit columns change only on rekeyed rows.
    """
    table = warehouse.table("fact_sales")
    table.recover()
    fact_df = table.read()
    product_lookup = (
        warehouse.read("dim_product")
        .filter(f"product_key != {UNKNOWN_KEY}")
        .selectExpr("product_id AS source_product_id", "product_key AS found_key")
    )
    join_keys = ["source_product_id"]
    is_repairable = f"product_key = {UNKNOWN_KEY} AND found_key IS NOT NULL"
    with scratch_scope(warehouse.spark):
        unresolved_rows = fact_df.filter(f"product_key = {UNKNOWN_KEY}")
        partitions = table.layout.partitions_of(
            join_lookup(unresolved_rows, product_lookup, join_keys, "left_semi")
        )
        partition_rows = join_lookup(
            table.layout.within(fact_df, partitions), product_lookup, join_keys
        )
        repaired = update_where(
            partition_rows, is_repairable, {"product_key": "found_key"}, stamp
        )
        table.rewrite(repaired.selectExpr(*fact_df.columns), partitions)


def repair_stale_keys(
    warehouse: Warehouse, models: Models, stamp: LoadMetadata
) -> DataFrame:
    """Rebuild the customer and location dimensions and fix the fact table's stale foreign keys.

    Incremental loads do not revisit old rows, but a late event can shift a customer version and a
    new lookup can change an IP's location. Only affected partitions are rewritten. Returns each
    repaired row's key with its ``old_`` and ``new_`` ``customer_key`` and ``location_key``.
    """
    table = warehouse.table("fact_sales")
    table.recover()
    fact_df = table.read()
    dimension_names = ("dim_customer", "dim_location")
    run_concurrently(
        models.spark,
        lambda name: warehouse.publish(name, models[name], stamp),
        dimension_names,
    )

    customer_versions = warehouse.read("dim_customer").filter(
        f"customer_key != {UNKNOWN_KEY}"
    )
    customer_versions = customer_versions.selectExpr(
        "customer_id AS user_id_db",
        "start_date AS valid_from",
        "end_date AS valid_to",
        "customer_key AS new_customer_key",
    )
    ip_locations = narrowed_to(models.ip_places, fact_df, "ip_address")
    ip_locations = ip_locations.selectExpr(
        "ip_address", "location_key AS new_location_key"
    )
    with_customer_version = as_of_join(
        fact_df, customer_versions, "user_id_db", "order_timestamp"
    )
    foreign_keys = ("customer_key", "location_key")
    stale_rows = materialize(
        join_lookup(
            with_customer_version, ip_locations, ["ip_address"], keys_like=fact_df
        )
        .selectExpr(
            *facts.FACT_KEY,
            table.layout.partition,
            *(f"{key} AS old_{key}" for key in foreign_keys),
            *(f"{key_or_unknown(f'new_{key}')} AS new_{key}" for key in foreign_keys),
        )
        .filter(" OR ".join(f"old_{key} != new_{key}" for key in foreign_keys))
    )
    partitions = table.layout.partitions_of(stale_rows)
    key_updates = stale_rows.drop(table.layout.partition)
    partition_rows = table.layout.within(fact_df, partitions)
    candidates = narrowed_to(partition_rows, key_updates, *facts.FACT_KEY)
    with_updates = join_lookup(
        candidates, key_updates, facts.FACT_KEY, null_safe=True, keys_like=key_updates
    )
    assignments = {key: f"new_{key}" for key in foreign_keys}
    repaired = update_where(
        with_updates, "new_customer_key IS NOT NULL", assignments, stamp
    )
    unaffected_rows = bloom_anti_join(partition_rows, key_updates, *facts.FACT_KEY)
    repaired = table.layout.group(repaired.select(fact_df.columns))
    table.rewrite(repaired.unionByName(unaffected_rows), partitions, grouped=True)
    return key_updates


def restate_rates(
    warehouse: Warehouse, rate_history: DataFrame, period: Period, stamp: LoadMetadata
) -> None:
    """Restate a period's sales at daily exchange rates. Other partitions are not read or written.

    Rows without a daily rate are unchanged, and audit columns change only where the rate does.
    """
    table = warehouse.table("fact_sales")
    table.recover()
    period_rows = table.read().filter(period.holds("order_day"))
    rate_changed = "daily_rate IS NOT NULL AND NOT daily_rate <=> rate_to_usd"
    with_rates = with_daily_rate(period_rows, rate_history)
    corrected = update_where(
        with_rates, rate_changed, {"rate_to_usd": "daily_rate"}, stamp
    )
    restated = facts.convert_to_usd(corrected).selectExpr(*period_rows.columns)
    table.rewrite(restated, table.layout.partitions_of(period_rows))


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Validate and split lines into ``accepted_lines`` and ``quarantined_lines``, replacing both."""
    with scratch_scope(warehouse.spark):
        validated = materialize(with_rejection_reasons(lines))
        warehouse.publish(
            "accepted_lines", validated.filter("reasons = ''").drop("reasons")
        )
        warehouse.publish("quarantined_lines", validated.filter("reasons != ''"))


def partition_profile(warehouse: Warehouse) -> DataFrame:
    """Return the row count, timestamp range, file count and size of each fact table partition."""
    file_stats = (
        warehouse.read("fact_sales")
        .groupBy("order_day", "_metadata.file_path", "_metadata.file_size")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(order_timestamp) AS first_timestamp"),
            expr("max(order_timestamp) AS last_timestamp"),
        )
    )
    return file_stats.groupBy(expr("order_day AS partition_day")).agg(
        expr("sum(row_count) AS row_count"),
        expr("min(first_timestamp) AS first_timestamp"),
        expr("max(last_timestamp) AS last_timestamp"),
        expr("count(*) AS file_count"),
        expr("sum(file_size) AS size_bytes"),
    )


def measure_partition_pruning(fact_df: DataFrame, period: Period) -> DataFrame:
    """Return Spark's scan metrics for a full fact table scan and a scan pruned to ``period``."""
    scans = {
        "whole_table": fact_df,
        "pruned": fact_df.filter(period.holds("order_day")),
    }
    # Maps each output column to its Spark scan metric.
    metric_by_column = {
        "partition_count": "numPartitions",
        "row_count": "numOutputRows",
        "file_count": "numFiles",
        "size_bytes": "filesSize",
    }

    def collect_scan_metrics(scan_name: str, df: DataFrame) -> DataFrame:
        execution = df.select("order_timestamp")._jdf.queryExecution()
        execution.toRdd().count()
        metrics = execution.executedPlan().collectLeaves().head().metrics()
        metric_exprs = (
            f"{metrics.apply(metric).value()}L AS {column}"
            for column, metric in metric_by_column.items()
        )
        return create_single_row_df(
            fact_df.sparkSession, f"'{scan_name}' AS scan", *metric_exprs
        )

    return union_all(collect_scan_metrics(*scan) for scan in scans.items())
