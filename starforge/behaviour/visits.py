"""Device sessionization and purchase funnel analysis.

Events are bucketed into time slices as long as the session inactivity gap. Events in one slice
always belong to the same session, so they are pre-aggregated, and the sessionization window
processes at most one row per slice regardless of a device's event volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from starforge.functions.dates import is_epoch_second, utc_day
from starforge.functions.text import has_text, quoted
from starforge.plans.staging import IS_CHECKOUT

SESSION_GAP_SECONDS = 1800

# Ordered funnel steps as (event type, output count column).
FUNNEL_STEPS = (
    ("view_product", "viewed"),
    ("add_to_cart", "carted"),
    ("checkout", "checked_out"),
    ("checkout_success", "purchased"),
)


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session. A session ends after more than ``gap_seconds`` of inactivity."""
    deduplicated = _filter_device_events(
        events, "_id", f"{IS_CHECKOUT} AS is_purchase"
    ).distinct()
    slices = _aggregate_time_slices(
        deduplicated,
        gap_seconds,
        "count(*) AS events",
        "count_if(is_purchase) AS purchases",
    )
    sessions = _group_by_session(slices, gap_seconds).agg(
        expr("timestamp_seconds(min(first_second)) AS session_start"),
        expr("timestamp_seconds(max(last_second)) AS session_end"),
        expr("sum(events) AS event_count"),
        expr("sum(purchases) AS purchase_count"),
    )
    return sessions.drop("session")


def compute_daily_funnel(
    events: DataFrame,
    steps: Sequence[tuple[str, str]] = FUNNEL_STEPS,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count sessions by start date, along with how many reach each funnel step in order.

    Each slice is reduced to a transition table, ``progress``, which maps the number of steps
    completed before the slice to the number completed after it. A session's furthest step is found
    by applying these transitions in time order.
    """
    step_cases = " ".join(
        f"WHEN {quoted(event_type)} THEN {n}"
        for n, (event_type, _) in enumerate(steps, 1)
    )
    progress_expr = f"""transform(
        sequence(0, {len(steps)}),
        start -> aggregate(moves, start, (at, move) -> if(move.step = at + 1, at + 1, at))
    )"""
    slices = _aggregate_time_slices(
        _filter_device_events(events, f"CASE collection {step_cases} END AS step"),
        gap_seconds,
        "sort_array(collect_set(if(step IS NULL, NULL, struct(time_stamp, step)))) AS moves",
        f"count_if(step = {len(steps)}) > 0 AS has_purchase",
    ).selectExpr("* EXCEPT (moves)", f"{progress_expr} AS progress")
    sorted_slices = "sort_array(collect_list(struct(slice, progress)))"
    sessions = _group_by_session(slices, gap_seconds).agg(
        expr("timestamp_seconds(min(first_second)) AS session_start"),
        expr(
            f"aggregate({sorted_slices}, 0, (at, next) -> next.progress[at]) AS reached"
        ),
        expr("bool_or(has_purchase) AS has_purchase"),
    )
    return sessions.groupBy(expr(f"{utc_day('session_start')} AS session_day")).agg(
        expr("count(*) AS sessions"),
        *(
            expr(f"count_if(reached >= {n}) AS {name}")
            for n, (_, name) in enumerate(steps, 1)
        ),
        expr("count_if(has_purchase) AS any_purchase"),
    )


def _filter_device_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return events that have a non-blank device id and a valid timestamp."""
    valid_events = events.filter(
        f"{has_text('device_id')} AND {is_epoch_second('time_stamp')}"
    )
    return valid_events.selectExpr("device_id", "time_stamp", *columns)


def _aggregate_time_slices(
    events: DataFrame, gap_seconds: int, *agg_exprs: str
) -> DataFrame:
    """Compute the first and last event time and the given aggregates per device and time slice."""
    return events.groupBy(
        "device_id", expr(f"floor(time_stamp / {gap_seconds}) AS slice")
    ).agg(
        expr("min(time_stamp) AS first_second"),
        expr("max(time_stamp) AS last_second"),
        *map(expr, agg_exprs),
    )


def _group_by_session(slices: DataFrame, gap_seconds: int) -> GroupedData:
    """Group each device's slices into sessions, splitting where inactivity exceeds ``gap_seconds``."""
    device_window = "OVER (PARTITION BY device_id ORDER BY slice)"
    return (
        slices.selectExpr(
            "*",
            f"first_second - lag(last_second) {device_window} > {gap_seconds} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) {device_window} AS session")
        .groupBy("device_id", "session")
    )
