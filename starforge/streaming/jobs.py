"""Streaming jobs. Each takes a stream of events and returns a writer that is ready to start.

The jobs never drop late events, so none uses a watermark. Spark's state store holds only hourly
and daily aggregates; state that grows with event volume is kept in tables. Every sink is
idempotent, so replaying a micro-batch after a restart produces the same table.

Run the two stateful aggregation jobs in a session from ``create_streaming_session``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from starforge.functions.dates import is_epoch_second, time_bucket, utc_day
from starforge.functions.money import total_amount, total_quantity
from starforge.operators.audit import LoadMetadata
from starforge.operators.joins import broadcast_if_small, join_lookup, narrowed_to
from starforge.plans import dimensions, staging
from starforge.plans.models import Models
from starforge.session import create_isolated_session
from starforge.sources.raw import Sources
from starforge.sources.scratch import materialize, scratch_scope
from starforge.warehouse.loads import merge_checkout_lines
from starforge.warehouse.store import Warehouse

LINES_TABLE = "live_checkout_lines"
FACT_TABLE = "live_fact_sales"
REVENUE_TABLE = "live_hourly_revenue"
EVENTS_TABLE = "live_events"
CUSTOMERS_TABLE = "live_customers"
LATENESS_TABLE = "live_lateness"


def create_streaming_session(
    spark: SparkSession, max_partitions: int = 8
) -> SparkSession:
    """Create an isolated copy of the session with a capped number of state store partitions.

    Spark creates one state partition per shuffle partition and writes a file for each in every
    micro-batch. For a few thousand aggregate rows, that costs far more than the aggregation itself.
    """
    session = create_isolated_session(spark)
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, min(int(spark.conf.get(conf_key)), max_partitions))
    return session


def append_checkout_lines(
    events: DataFrame, sources: Sources, warehouse: Warehouse
) -> DataStreamWriter:
    """Append staged checkout lines to a table. A replayed batch overwrites its own partition."""
    table = warehouse.table(LINES_TABLE)

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        table.append(
            lines_df.withColumn("load_no", lit(batch_id)), replace_partitions=True
        )

    return _foreach_batch_writer(
        _stage_checkout_lines(events, sources), warehouse, LINES_TABLE, append_batch
    )


def upsert_fact(
    events: DataFrame, models: Models, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert into a sales fact table so that each row reflects all lines received for its key.

    The customer key is omitted because any later event could make it stale. Product and location
    lookups use a snapshot of ``models`` taken when the job starts.
    """
    table = warehouse.table(FACT_TABLE)
    models.precompute("dim_product", "ip_places")

    def add_dimension_keys(order_lines_df: DataFrame) -> DataFrame:
        return models.keyed_sales_of(
            order_lines_df, "product_key", "location_key", saved=True
        )

    def upsert_batch(lines_df: DataFrame, batch_id: int) -> None:
        table.recover()
        if batch_id > table.progress().get("batch", -1):
            merge_checkout_lines(
                table,
                lines_df,
                add_dimension_keys,
                LoadMetadata(batch_id + 1),
                {"batch": batch_id},
            )

    return _foreach_batch_writer(
        _stage_checkout_lines(events, models.sources),
        warehouse,
        FACT_TABLE,
        upsert_batch,
    )


def total_hourly_revenue(
    events: DataFrame, sources: Sources, warehouse: Warehouse
) -> DataStreamWriter:
    """Aggregate line count, quantity and USD revenue by UTC hour and currency."""
    hour_expr = f"timestamp_seconds({time_bucket('order_timestamp', 3600)} * 3600)"
    rates_df = sources["exchange_rates"].selectExpr("currency_code", "rate_to_usd")
    totals_df = (
        _stage_checkout_lines(events, sources)
        .filter("order_timestamp IS NOT NULL")
        .groupBy(expr(f"{hour_expr} AS hour_start"), "currency_code")
        .agg(
            expr("count(*) AS line_count"),
            expr(f"{total_quantity('order_qty')} AS order_qty"),
            expr(
                f"{total_amount('order_qty', 'unit_price', 'DECIMAL(25, 2)')} AS amount"
            ),
        )
    )

    def publish_totals(batch_df: DataFrame, _batch_id: int) -> None:
        revenue_df = batch_df.join(
            broadcast_if_small(rates_df), "currency_code", "left"
        ).selectExpr(
            "hour_start",
            "currency_code",
            "line_count",
            "order_qty",
            "amount * rate_to_usd AS revenue_usd",
        )
        warehouse.publish(REVENUE_TABLE, revenue_df)

    return _foreach_batch_writer(
        totals_df, warehouse, REVENUE_TABLE, publish_totals
    ).outputMode("complete")


def append_first_copies(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate and append events, no matter how late a duplicate arrives.

    Duplicates share an arrival timestamp, so each batch is compared only with stored IDs in its own
    date partitions, which are filtered by the batch's IDs before any shuffle. Full rows are shuffled
    only for the few duplicated events. A replayed batch appends only events not yet stored.
    """
    table = warehouse.table(EVENTS_TABLE)

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.recover()
        ids_df = batch_df.selectExpr("_id", "true AS is_new")
        # Create the table up front so that a replay can detect a partially written first batch.
        if not table.is_complete():
            table.append(batch_df.limit(0))
        else:
            date_partitions = table.layout.partitions_of(table.layout.assign(batch_df))
            existing_df = narrowed_to(
                table.layout.within(table.read(), date_partitions), ids_df, "_id"
            )
            ids_df = ids_df.union(existing_df.selectExpr("_id", "false"))
        duplicate_ids_df = materialize(
            ids_df.groupBy("_id")
            .agg(expr("count(*) AS copies"), expr("every(is_new) AS is_new"))
            .filter("copies > 1")
        )
        unique_df = join_lookup(batch_df, duplicate_ids_df, ["_id"], "left_anti")
        new_duplicates_df = join_lookup(
            batch_df, duplicate_ids_df.filter("is_new"), ["_id"], "left_semi"
        )
        table.append(unique_df.union(new_duplicates_df.distinct()))

    return _foreach_batch_writer(events, warehouse, EVENTS_TABLE, append_batch)


def track_current_customers(
    events: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Track each customer's latest email and their first and last purchase timestamps.

    Rows are merged using only min and max, so ordering and duplicates do not affect the result.
    Each batch adds its customers as a new run, leaving other customers' rows unchanged.
    """
    table = warehouse.table(CUSTOMERS_TABLE)
    observations_df = dimensions.customer_observations(
        staging.purchases(events)
    ).selectExpr(
        "customer_id",
        "email_address",
        "order_timestamp AS first_seen",
        "order_timestamp AS last_seen",
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.add(dimensions.current_customers(batch_df))

    return _foreach_batch_writer(
        observations_df, warehouse, CUSTOMERS_TABLE, upsert_batch
    )


def monitor_lateness(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count checkouts that arrived over a minute, an hour or a day late, by arrival date."""
    delay_expr = f"if({is_epoch_second('time_stamp')}, unix_seconds(received_at) - time_stamp, NULL)"
    counts_df = (
        events.filter(staging.IS_CHECKOUT)
        .selectExpr(
            f"{utc_day('received_at')} AS received_day", f"{delay_expr} AS delay"
        )
        .groupBy("received_day")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(delay IS NULL) AS untimed_rows"),
            expr("count_if(delay > 60) AS over_minute"),
            expr("count_if(delay > 3600) AS over_hour"),
            expr("count_if(delay > 86400) AS over_day"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )

    def publish_counts(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.publish(LATENESS_TABLE, batch_df)

    return _foreach_batch_writer(
        counts_df, warehouse, LATENESS_TABLE, publish_counts
    ).outputMode("complete")


def _stage_checkout_lines(events: DataFrame, sources: Sources) -> DataFrame:
    return staging.checkout_lines(
        events, sources["url_currency"], sources["currency_rules"]
    )


def _foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer with a per-table checkpoint in the warehouse folder."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, batch_id)

    checkpoint_path = f"{warehouse.folder}/_checkpoints/{table_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)
