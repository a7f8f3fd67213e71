"""Load strategies for the sales fact table, and incremental loading of the customer history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starforge.functions.dates import MAX_EPOCH_SECOND
from starforge.functions.keys import UNKNOWN_KEY
from starforge.operators.audit import (
    INSERT_AUDIT_COLUMNS,
    LoadMetadata,
    with_audit_columns,
)
from starforge.operators.joins import is_small, join_lookup, join_null_safe, narrowed_to
from starforge.operators.merge import classify_changes, matching_rows, merge_into
from starforge.plans import dimensions, facts
from starforge.plans.facts import FACT_KEY
from starforge.plans.models import Models
from starforge.sources.files import list_subfolders
from starforge.sources.raw import Sources
from starforge.sources.runs import RUN_COLUMN, RunTable
from starforge.sources.scratch import materialize, scratch_scope
from starforge.sources.tables import NULL_PARTITION, Table
from starforge.warehouse.store import Warehouse, with_load_metadata

# The latest order timestamp in the fact table, in epoch seconds; null if no row has one.
HIGH_WATER_MARK = "unix_seconds(max(order_timestamp))"
# Columns that keep their original values when a load updates a fact row.
_INSERT_ONLY_COLUMNS = (*INSERT_AUDIT_COLUMNS, "first_load")


def filter_from_high_water_mark(
    sources: Sources, high_water_mark: int | None
) -> Sources:
    """Keep events at or after the high-water mark, if any. The filter is pushed down to Parquet."""
    if high_water_mark is None:
        return sources
    return sources.with_events_where(
        f"time_stamp BETWEEN {high_water_mark} AND {MAX_EPOCH_SECOND}"
    )


def get_high_water_mark(fact_table: Table) -> int | None:
    """Return the fact table's high-water mark, reading only its latest non-empty partition."""
    if not fact_table.is_complete():
        return None
    partitions = {
        folder.rsplit("=", 1)[-1]
        for folder in list_subfolders(fact_table.spark, fact_table.path)
    }
    fact_df = fact_table.read()
    for partition in sorted(partitions - {NULL_PARTITION}, reverse=True):
        (high_water_mark,) = (
            fact_table.layout.within(fact_df, [partition])
            .selectExpr(HIGH_WATER_MARK)
            .first()
        )
        if high_water_mark is not None:
            return high_water_mark
    return None


def load_in_full(warehouse: Warehouse, models: Models, stamp: LoadMetadata) -> None:
    """Overwrite the fact table. This is the only load that refreshes old rows' keys and rates."""
    warehouse.publish("fact_sales", models.fact_sales, stamp)


def load_from_high_water(
    warehouse: Warehouse, models: Models, stamp: LoadMetadata
) -> None:
    """Upsert the lines at or after the high-water mark into the fact table.

    This reads the least data, but late-arriving lines are permanently skipped, and a key with lines
    on both sides of the mark keeps only the newer ones. ``load_changed_keys`` avoids both problems.
    Retrying an interrupted load, or rerunning with the same load ID, reuses the original mark.
    """
    fact_table = warehouse.table("fact_sales")
    progress_before_recovery = fact_table.progress()
    fact_table.recover()
    last_progress = fact_table.progress()
    is_retry = "mark" in last_progress and (
        last_progress != progress_before_recovery
        or last_progress["load_id"] == stamp.load_id
    )
    high_water_mark = (
        last_progress["mark"] if is_retry else get_high_water_mark(fact_table)
    )
    with scratch_scope(warehouse.spark):
        progress = {"mark": high_water_mark, "load_id": stamp.load_id}
        _merge_events(
            fact_table,
            filter_from_high_water_mark(models.sources, high_water_mark),
            models,
            stamp,
            progress,
        )


def load_changed_keys(
    warehouse: Warehouse,
    checkout_lines: DataFrame,
    delivery_no: int,
    models: Models,
    stamp: LoadMetadata,
) -> None:
    """Merge a delivery of checkout lines into the fact table so its measures match a full rebuild.

    ``models`` supplies the dimensions. Deliveries may arrive in any order, and replaying an
    already loaded ``delivery_no`` is a no-op.
    """
    fact_table = warehouse.table("fact_sales")
    fact_table.recover()
    loaded_deliveries = fact_table.progress().get("deliveries", [])
    if delivery_no not in loaded_deliveries:
        build_fact_rows = partial(models.fact_rows_of, saved=True)
        merge_checkout_lines(
            fact_table,
            checkout_lines,
            build_fact_rows,
            stamp,
            {"deliveries": [*loaded_deliveries, delivery_no]},
        )


def load_new_arrivals(
    warehouse: Warehouse, models: Models, stamp: LoadMetadata
) -> None:
    """Load unprocessed event files into the fact table, regardless of event time.

    If another load strategy wrote the table last, or a loaded file was modified or deleted, new
    events cannot be identified. The fact rows for all keys in the events are then recomputed.
    """
    fact_table = warehouse.table("fact_sales")
    fact_table.recover()
    sources = models.sources
    files = models.sources.event_files()
    loaded_files = set(fact_table.progress().get("files", []))
    progress = {"files": sorted(files or [])}
    if files and loaded_files and loaded_files <= files.keys():
        new_sources = sources.with_event_files(
            [files[file] for file in files.keys() - loaded_files]
        )
        build_fact_rows = partial(models.fact_rows_of, saved=True)
        merge_checkout_lines(
            fact_table,
            Models(new_sources).checkout_lines,
            build_fact_rows,
            stamp,
            progress,
        )
        return
    with scratch_scope(warehouse.spark):
        all_sources = (
            sources if files is None else sources.with_event_files(files.values())
        )
        _merge_events(fact_table, all_sources, models, stamp, progress)


def merge_checkout_lines(
    fact_table: Table,
    checkout_lines: DataFrame,
    build_fact_rows: Callable[[DataFrame], DataFrame],
    stamp: LoadMetadata,
    progress: dict,
) -> None:
    """Merge checkout lines into the fact table's per-row totals.

    Only the keys of unaffected rows are read, and very few are shuffled. ``progress`` is committed
    with the data, so the caller can tell whether these lines were loaded. ``build_fact_rows``
    receives materialized order lines, so it can safely read them more than once.
    """
    with scratch_scope(fact_table.spark):
        order_lines, replaced_rows = (
            facts.materialize_order_lines(
                facts.build_mergeable_order_lines(checkout_lines)
            ),
            None,
        )
        if fact_table.is_complete():
            existing, keys = fact_table.read(), _project_fact_keys(order_lines)
            partitions = fact_table.layout.partitions_of(
                matching_rows(existing, keys, FACT_KEY)
            )
            required_columns = (
                *FACT_KEY,
                *facts.LINE_ATTRIBUTES,
                "totals",
                *_INSERT_ONLY_COLUMNS,
                fact_table.layout.partition,
            )
            existing = fact_table.layout.within(existing, partitions).select(
                *required_columns
            )
            replaced_rows = materialize(matching_rows(existing, keys, FACT_KEY))
            existing_lines = replaced_rows.withColumnRenamed(
                "source_product_id", "product_id"
            )
            order_lines = _merge_and_materialize(existing_lines, order_lines)
        _merge_sales(
            fact_table,
            build_fact_rows(order_lines),
            stamp,
            progress,
            replaced_rows,
            _project_fact_keys(order_lines),
        )


def merge_customer_history(
    warehouse: Warehouse, purchases: DataFrame, stamp: LoadMetadata
) -> None:
    """Merge a delivery of purchases into the SCD Type 2 customer history.

    A late-arriving purchase can split, shift or remove a version, so each affected customer's
    versions are recomputed from all their observations and supersede the stored ones.
    ``since_load`` is the load since which a version has been stored. Other customers are unchanged.
    """
    observation_log = warehouse.table("customer_observations")
    history = warehouse.table("customer_history")
    with scratch_scope(warehouse.spark):
        new_observations = materialize(
            dimensions.customer_observations(purchases).distinct()
        )
        observation_log.add(new_observations)
        history.recover()
        has_history = history.is_complete()
        observations = (
            _read_customer_rows(observation_log, new_observations)
            if has_history
            else observation_log.read()
        )
        versions = with_audit_columns(
            dimensions.dim_customer(observations), stamp
        ).selectExpr("*", f"{stamp.load_no} AS since_load")
        if has_history:
            is_known_customer = f"customer_key != {UNKNOWN_KEY}"
            existing_versions = history.combine(
                _read_customer_rows(history, new_observations)
            ).drop(RUN_COLUMN)
            versions = classify_changes(
                versions.filter(is_known_customer),
                existing_versions.filter(is_known_customer),
                ("customer_id", "start_date"),
                keep=(*INSERT_AUDIT_COLUMNS, "since_load"),
            ).drop("action")
        history.add(versions)


def find_fact_drift(loaded: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the keys that are missing or differ in an incremental load versus a full rebuild."""
    compared_columns = {
        "timestamp": "order_timestamp",
        "qty": "order_qty",
        "usd": "sales_usd_price",
    }

    def select_with_prefix(fact_df: DataFrame, prefix: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {prefix}_{name}" for name, column in compared_columns.items()
        )
        return fact_df.selectExpr(*FACT_KEY, *aliased_columns, f"true AS {prefix}")

    values_match = " AND ".join(
        f"loaded_{name} <=> rebuilt_{name}" for name in compared_columns
    )
    return (
        join_null_safe(
            select_with_prefix(rebuilt, "rebuilt"),
            select_with_prefix(loaded, "loaded"),
            FACT_KEY,
            "left",
        )
        .filter(f"loaded IS NULL OR NOT ({values_match})")
        .selectExpr(
            *FACT_KEY,
            "if(loaded, 'changed', 'missing') AS difference",
            *(
                f"{prefix}_{name}"
                for name in compared_columns
                for prefix in ("loaded", "rebuilt")
            ),
        )
    )


def _read_customer_rows(table: RunTable, new_observations: DataFrame) -> DataFrame:
    """Read the rows of a delivery's customers across all runs, shuffling very few other rows."""
    candidates = materialize(narrowed_to(table.read(), new_observations, "customer_id"))
    customer_ids = new_observations.select("customer_id").distinct()
    return join_lookup(candidates, customer_ids, ["customer_id"], "left_semi")


def _merge_and_materialize(
    existing_lines: DataFrame, incoming_lines: DataFrame
) -> DataFrame:
    """Merge and materialize order lines. If the existing set is small, only its keys shuffle."""
    keys = existing_lines.select(*facts.LINE_KEY)
    if not is_small(keys):
        return facts.materialize_order_lines(
            facts.merge_order_lines(existing_lines, incoming_lines)
        )
    matched = join_null_safe(incoming_lines, broadcast(keys), facts.LINE_KEY, "semi")
    unmatched = join_null_safe(incoming_lines, broadcast(keys), facts.LINE_KEY, "anti")
    return unmatched.unionByName(
        facts.materialize_order_lines(facts.merge_order_lines(existing_lines, matched))
    )


def _merge_events(
    fact_table: Table,
    event_sources: Sources,
    models: Models,
    stamp: LoadMetadata,
    progress: dict,
) -> None:
    """Upsert fact rows built only from ``event_sources``, with dimension keys from ``models``."""
    order_lines = facts.materialize_order_lines(Models(event_sources).order_lines)
    fact_rows = models.fact_rows_of(order_lines, saved=True)
    _merge_sales(
        fact_table, fact_rows, stamp, progress, outline=_project_fact_keys(order_lines)
    )


def _project_fact_keys(order_lines: DataFrame) -> DataFrame:
    """Select the fact key and order timestamp of each order line."""
    return order_lines.selectExpr(
        "order_id", "product_id AS source_product_id", "order_timestamp"
    )


def _merge_sales(
    fact_table: Table,
    fact_rows: DataFrame,
    stamp: LoadMetadata,
    progress: dict,
    replaced_rows: DataFrame | None = None,
    outline: DataFrame | None = None,
) -> None:
    batch = with_load_metadata(fact_table.name, fact_rows, stamp)
    progress = progress | {"load_no": stamp.load_no}
    merge_into(
        fact_table,
        batch,
        FACT_KEY,
        _INSERT_ONLY_COLUMNS,
        progress,
        replaced_rows,
        outline,
    )
