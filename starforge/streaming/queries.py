"""Entry points that run a streaming job over all available events and return its output table.

Subsequent calls on the same warehouse process only new files. If ``warehouse_dir`` is omitted,
the job writes to a new folder under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starforge.functions.keys import UNKNOWN_KEY
from starforge.plans.facts import FACT_KEY
from starforge.plans.models import Models
from starforge.sources.raw import Sources
from starforge.streaming import jobs
from starforge.streaming.feed import (
    FILES_PER_BATCH,
    run_available_now,
    read_event_stream,
)
from starforge.warehouse.store import Warehouse

Folder = str | None


class FileSourceConfig(NamedTuple):
    """The input folder (by default, the raw events table) and the maximum files per micro-batch."""

    folder: Folder = None
    files_per_batch: int = FILES_PER_BATCH


def stream_checkout_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    inbox: FileSourceConfig = FileSourceConfig(),
) -> DataFrame:
    """Stage checkout lines incrementally. The resulting rows match the staging view."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _run_streaming_job(
        sources, inbox, warehouse, partial(jobs.append_checkout_lines, sources=sources)
    )
    return warehouse.read(jobs.LINES_TABLE).selectExpr(
        "event_id",
        "cart_index",
        "order_id",
        "order_timestamp",
        "store_id",
        "product_id",
        "order_qty",
        "unit_price",
        "currency_code",
    )


def stream_fact_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    inbox: FileSourceConfig = FileSourceConfig(),
) -> DataFrame:
    """Upsert sales incrementally. The resulting measures match a full rebuild."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _run_streaming_job(
        sources, inbox, warehouse, partial(jobs.upsert_fact, models=Models(sources))
    )
    return warehouse.read(jobs.FACT_TABLE).selectExpr(
        *FACT_KEY,
        "line_count",
        "order_timestamp",
        "currency_code",
        "order_qty",
        "unit_price",
        "sales_amount",
        "sales_usd_price",
        f"product_key != {UNKNOWN_KEY} AS product_known",
        f"location_key != {UNKNOWN_KEY} AS location_known",
    )


def stream_hourly_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    inbox: FileSourceConfig = FileSourceConfig(),
) -> DataFrame:
    """Maintain totals by hour and currency, including late-arriving lines."""
    sources = Sources(jobs.create_streaming_session(spark), source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _run_streaming_job(
        sources, inbox, warehouse, partial(jobs.total_hourly_revenue, sources=sources)
    )
    return warehouse.read(jobs.REVENUE_TABLE)


def stream_dedupe_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    inbox: FileSourceConfig = FileSourceConfig(),
) -> DataFrame:
    """Store each event once, dropping duplicates caused by repeated exports."""
    warehouse = Warehouse(spark, warehouse_dir)
    _run_streaming_job(
        Sources(spark, source_dir), inbox, warehouse, jobs.append_first_copies
    )
    return warehouse.read(jobs.EVENTS_TABLE).selectExpr(
        "_id AS event_id",
        "collection",
        "order_id",
        "time_stamp",
        "received_at",
        "CAST(array_size(cart_products) AS BIGINT) AS cart_size",
    )


def stream_current_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    inbox: FileSourceConfig = FileSourceConfig(),
) -> DataFrame:
    """Track each customer's current email. Late-arriving events never overwrite a newer value."""
    warehouse = Warehouse(spark, warehouse_dir)
    _run_streaming_job(
        Sources(spark, source_dir), inbox, warehouse, jobs.track_current_customers
    )
    warehouse.table(jobs.CUSTOMERS_TABLE).consolidate()
    return warehouse.read(jobs.CUSTOMERS_TABLE)


def stream_lateness_monitor(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: Folder = None,
    inbox: FileSourceConfig = FileSourceConfig(),
) -> DataFrame:
    """Count late-arriving checkouts, which a high-water mark load would silently skip."""
    sources = Sources(jobs.create_streaming_session(spark), source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _run_streaming_job(sources, inbox, warehouse, jobs.monitor_lateness)
    return warehouse.read(jobs.LATENESS_TABLE)


def _run_streaming_job(
    sources: Sources,
    inbox: FileSourceConfig,
    warehouse: Warehouse,
    job: Callable[..., DataStreamWriter],
) -> None:
    input_path = inbox.folder or sources.path("raw_events")
    run_available_now(
        job(
            read_event_stream(sources.spark, input_path, inbox.files_per_batch),
            warehouse=warehouse,
        )
    )
