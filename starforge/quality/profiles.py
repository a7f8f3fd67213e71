"""Profiles of missing, duplicate and conflicting data in the sources and the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.dates import utc_day
from starforge.functions.keys import UNKNOWN_KEY
from starforge.functions.money import (
    AMOUNT_TYPE,
    line_amount,
    total_amount,
    total_quantity,
)
from starforge.functions.ordering import min_row
from starforge.functions.text import has_text, quoted, null_if_blank
from starforge.operators.joins import broadcast_if_small, join_lookup
from starforge.operators.rows import labels, union_all
from starforge.plans.facts import LINE_KEY
from starforge.plans.staging import IS_CHECKOUT, location_key
from starforge.sources.scratch import materialize

CANDIDATE_GRAINS = (
    ("event_id", "cart_index"),
    ("event_id", "product_id"),
    ("order_id",),
    ("order_id", "cart_index"),
    ("order_id", "product_id"),
)


def profile_events(events: DataFrame) -> DataFrame:
    """Return row, distinct event, item and identified row counts and time range per event type."""
    event_stats = events.groupBy("collection", "_id").agg(
        expr("count(*) AS copies"),
        expr("sum(coalesce(array_size(cart_products.amount), 0)) AS items"),
        expr(f"count_if({has_text('user_id_db')}) AS identified"),
        expr("max(time_stamp) AS time_stamp"),
    )
    return event_stats.groupBy("collection").agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS event_count"),
        expr("sum(items) AS cart_items"),
        expr("sum(identified) AS identified_rows"),
        expr("min(time_stamp) AS first_time_stamp"),
        expr("max(time_stamp) AS last_time_stamp"),
    )


def profile_coverage(fact: DataFrame) -> DataFrame:
    """Count fact rows missing a USD amount, exchange rate, price or member of each dimension."""
    dimensions = ("customer", "product", "location", "date", "store", "currency")
    return fact.selectExpr(
        "count(*) AS fact_rows",
        "count_if(sales_usd_price IS NULL) AS no_usd_amount",
        "count_if(rate_to_usd IS NULL) AS no_rate",
        "count_if(unit_price IS NULL) AS no_price",
        *(
            f"count_if({dim}_key = {UNKNOWN_KEY}) AS unknown_{dim}"
            for dim in dimensions
        ),
        f"count_if(location_key = {location_key('NULL', 'NULL', 'NULL')}) AS empty_geography",
    )


def profile_lookup_fanout(
    name: str, lookup: DataFrame, key: str, order_lines: DataFrame
) -> DataFrame:
    """Report duplicate lookup keys and the extra rows a join without deduplication would add."""
    duplicate_keys = (
        lookup.groupBy(*lookup.columns)
        .count()
        .groupBy(key)
        .agg(expr("sum(count) AS row_count"), expr("count(*) AS variant_count"))
        .filter("row_count > 1")
    )
    order_line_counts = order_lines.groupBy(key).agg(expr("count(*) AS sold"))
    return duplicate_keys.join(order_line_counts, key, "left").selectExpr(
        f"{quoted(name)} AS lookup_name",
        f"{key} AS lookup_key",
        "row_count",
        "variant_count",
        "coalesce(sold, 0) AS fact_rows",
        "coalesce(sold, 0) * (row_count - 1) AS extra_rows",
    )


def compute_control_totals(
    events: DataFrame, lines: DataFrame, fact: DataFrame, mart: DataFrame
) -> DataFrame:
    """Compute row and order counts, total quantity and a local-currency checksum for each layer."""
    checksum_type = "DECIMAL(38, 2)"
    raw_items = events.filter(IS_CHECKOUT).selectExpr(
        "order_id", "explode(cart_products.amount) AS order_qty"
    )
    layers = {
        "raw": (raw_items, "NULL"),
        "staging": (lines, total_amount("order_qty", "unit_price", checksum_type)),
        "fact": (fact, "sum(sales_amount)"),
        "mart": (mart, "sum(sales_amount)"),
    }
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            "count(DISTINCT order_id) AS order_count",
            f"{total_quantity('order_qty')} AS total_qty",
            f"CAST({amount_expr} AS {checksum_type}) AS control_amount",
        )
        for layer, (df, amount_expr) in layers.items()
    )


def find_order_conflicts(lines: DataFrame) -> DataFrame:
    """Find order lines whose cart lines have conflicting currencies, stores or customers.

    A cheap min/max comparison finds the conflicting keys, so the four distinct counts run only on
    those keys.
    """
    checked_columns = {
        "currency": "currency_code",
        "store": "store_id",
        "customer": "user_id_db",
    }
    normalized = lines.selectExpr(
        *LINE_KEY,
        "event_id",
        *(f"{null_if_blank(c)} AS {name}" for name, c in checked_columns.items()),
    )
    has_conflict = " OR ".join(
        f"min({name}) != max({name})" for name in checked_columns
    )
    conflicts = (
        normalized.groupBy(*LINE_KEY)
        .agg(expr(f"{has_conflict} AS varies"))
        .filter("varies")
    )
    return (
        join_lookup(
            normalized, materialize(conflicts), LINE_KEY, "left_semi", null_safe=True
        )
        .groupBy(*LINE_KEY)
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT event_id) AS event_count"),
            *(
                expr(f"count(DISTINCT {name}) AS {name}_count")
                for name in checked_columns
            ),
            expr(
                "array_join(sort_array(collect_set(currency)), ',') AS currency_codes"
            ),
        )
    )


def profile_grains(
    items: DataFrame, candidates: Sequence[Sequence[str]] = CANDIDATE_GRAINS
) -> DataFrame:
    """Measure the uniqueness of each candidate key in a single scan."""
    columns = sorted({column for candidate in candidates for column in candidate})
    names = ["+".join(candidate) for candidate in candidates]

    def build_stack_row(name: str, candidate: Sequence[str]) -> str:
        key_values = ", ".join(
            column if column in candidate else "NULL" for column in columns
        )
        has_null = " OR ".join(f"{column} IS NULL" for column in candidate)
        return f"{quoted(name)}, {has_null}, {key_values}"

    stack_args = ", ".join(map(build_stack_row, names, candidates))
    stacked = items.selectExpr(
        f"stack({len(names)}, {stack_args}) AS (candidate, has_null, {', '.join(columns)})"
    )
    key_counts = stacked.groupBy(*stacked.columns).agg(expr("count(*) AS size"))
    zero_counts = labels(items.sparkSession, "candidate", names).selectExpr(
        "*", "0L AS size"
    )
    return (
        key_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("candidate")
        .agg(
            expr("count_if(size > 0) AS key_count"),
            expr("count_if(size > 1) AS repeated_keys"),
            expr("sum(size) - count_if(size > 0) AS surplus_rows"),
            expr("max(size) AS largest_group"),
            expr("sum(if(has_null, size, 0)) AS null_key_rows"),
        )
    )


def measure_duplicate_revenue(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Compare daily revenue from all lines, deduplicated events and each order's first checkout.

    The fact sums every line, so the differences show how much re-exported events and page reloads
    inflate it. Orders are attributed to the date of their first checkout. An event without an
    order id counts as a separate order.
    """
    rates = broadcast_if_small(
        exchange_rates.selectExpr("currency_code", "rate_to_usd")
    )
    usd_expr = f"try_cast({line_amount('order_qty', 'unit_price')} AS {AMOUNT_TYPE}) * rate_to_usd"
    event_key = ("event_id", "order_id", "order_timestamp")
    event_totals = (
        lines.join(rates, "currency_code", "left")
        .groupBy(*event_key, "cart_index")
        .agg(expr(f"sum({usd_expr}) AS every_copy"), expr(f"max({usd_expr}) AS once"))
        .groupBy(*event_key)
        .agg(expr("sum(every_copy) AS every_copy"), expr("sum(once) AS once"))
    )
    order_totals = event_totals.groupBy(
        "order_id", expr(f"if({has_text('order_id')}, NULL, event_id)")
    ).agg(
        expr("sum(every_copy) AS every_copy"),
        expr("sum(once) AS every_event"),
        expr(f"{min_row('order_timestamp', 'event_id', 'once')} AS original"),
    )
    return order_totals.groupBy(
        expr(f"{utc_day('original.order_timestamp')} AS order_day")
    ).agg(
        expr("count(*) AS order_count"),
        expr("sum(every_copy) AS all_lines_usd"),
        expr("sum(every_event) AS distinct_events_usd"),
        expr("sum(original.once) AS first_checkouts_usd"),
    )
