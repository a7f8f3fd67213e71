"""Edge-case tests for sessionization and the conversion funnel."""

from starforge.behaviour import visits
from tests.helpers import (
    APRIL_FIRST,
    assert_same_rows,
    checkout,
    collect_tuples,
    write_sources,
)

VIEW, CART, CHECKOUT, PAY = (event_type for event_type, _ in visits.FUNNEL_STEPS)


def create_raw_events(spark, folder, *event_specs, copies=1):
    rows = [
        checkout(None, APRIL_FIRST + offset, collection=event_type, device_id="d")
        for offset, event_type in event_specs
    ]
    return write_sources(spark, folder, raw_events=rows * copies)["raw_events"]


def test_sessionize_continues_session_at_exact_timeout_and_deduplicates(
    spark, tmp_path
):
    events_df = create_raw_events(
        spark, tmp_path, (3601, VIEW), (0, VIEW), (1800, PAY), (0, CART), copies=2
    )
    sessions_df = visits.sessionize(events_df).selectExpr(
        f"unix_seconds(session_start) - {APRIL_FIRST}", "event_count", "purchase_count"
    )
    assert_same_rows(sessions_df, [(0, 3, 1), (3601, 1, 0)])


def test_funnel_counts_steps_in_same_second_and_across_time_buckets(spark, tmp_path):
    events_df = create_raw_events(
        spark, tmp_path, (5, CART), (5, VIEW), (1804, CHECKOUT), (3600, PAY)
    )
    assert collect_tuples(
        visits.compute_daily_funnel(events_df).drop("session_day")
    ) == [(1, 1, 1, 1, 1, 1)]


def test_funnel_ignores_out_of_order_steps(spark, tmp_path):
    events_df = create_raw_events(
        spark, tmp_path, (1, VIEW), (2, CHECKOUT), (3, CART), (4, PAY)
    )
    assert collect_tuples(
        visits.compute_daily_funnel(events_df).drop("session_day")
    ) == [(1, 1, 1, 0, 0, 1)]
