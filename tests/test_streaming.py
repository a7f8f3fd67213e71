"""Tests for streaming jobs across restarts and replayed batches. Emails are synthetic."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starforge import Models
from starforge.sources.schemas import SCHEMAS
from starforge.streaming import jobs
from starforge.streaming.feed import run_available_now, read_event_stream
from starforge.streaming.queries import stream_lateness_monitor
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    add_event_file,
    make_arrow_table,
    assert_same_rows,
    checkout,
    to_utc_datetime,
    item,
    with_settings,
    write_sources,
)

COMMON_EVENT_FIELDS = {
    "user_id_db": "u",
    "received_at": to_utc_datetime(APRIL_FIRST + 2 * DAY),
}
NEWER_EVENT = checkout(
    "1",
    APRIL_FIRST + 2 * DAY,
    item(amount=1),
    email_address="new",
    **COMMON_EVENT_FIELDS,
)
LATE_EVENT = checkout(
    "1", APRIL_FIRST, item(amount=5), email_address="old", **COMMON_EVENT_FIELDS
)


@pytest.fixture
def sources(spark, tmp_path):
    return write_sources(spark, tmp_path / "sources")


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Run a job on one file, restart it with a duplicate and a late event, then replay that batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_replay(job) -> None:
        def restart():
            run_available_now(
                job(
                    read_event_stream(spark, input_dir, files_per_batch=1),
                    warehouse=warehouse,
                )
            )

        for batch_id, events in enumerate(([NEWER_EVENT], [NEWER_EVENT, LATE_EVENT])):
            pq.write_table(
                make_arrow_table("raw_events", events),
                input_dir / f"{batch_id}.parquet",
            )
            restart()
        # Simulate a crash between writing the second batch and committing it to the checkpoint.
        commit_files = list(Path(warehouse.folder).glob("_checkpoints/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        restart()

    return run_with_replay


def test_append_keeps_duplicate_events_and_is_idempotent_on_replay(
    spark, run, sources, warehouse
):
    run(partial(jobs.append_checkout_lines, sources=sources))
    lines_df = spark.read.parquet(warehouse.table(jobs.LINES_TABLE).path)
    assert_same_rows(lines_df.select("order_qty"), [(1,), (1,), (5,)])


def test_upserting_late_line_moves_fact_row_to_earlier_partition(
    run, sources, warehouse
):
    run(partial(jobs.upsert_fact, models=Models(sources)))
    fact_df = warehouse.read(jobs.FACT_TABLE)
    measures_df = fact_df.selectExpr(
        "string(order_day)", "line_count", "order_qty", "sales_usd_price"
    )
    assert_same_rows(measures_df, [("2020-04-01", 3, 7, 140)])


def test_hourly_revenue_includes_late_lines(run, sources, warehouse):
    run(partial(jobs.total_hourly_revenue, sources=sources))
    hourly_df = warehouse.read(jobs.REVENUE_TABLE).selectExpr(
        "bigint(hour_start)", "revenue_usd"
    )
    assert_same_rows(hourly_df, [(APRIL_FIRST, 100), (APRIL_FIRST + 2 * DAY, 40)])


def test_deduplicates_events_across_batches(run, warehouse):
    run(jobs.append_first_copies)
    stored_df = warehouse.read(jobs.EVENTS_TABLE)
    assert_same_rows(
        stored_df.select(SCHEMAS["raw_events"].names),
        make_arrow_table("raw_events", [NEWER_EVENT, LATE_EVENT]),
    )


def test_late_event_updates_first_seen_but_not_email(run, warehouse):
    run(jobs.track_current_customers)
    customers_df = warehouse.read(jobs.CUSTOMERS_TABLE)
    actual_df = customers_df.selectExpr(
        "email_address", "bigint(first_seen)", "bigint(last_seen)"
    )
    assert_same_rows(actual_df, [("new", APRIL_FIRST, APRIL_FIRST + 2 * DAY)])


def test_lateness_is_counted_once_per_row(run, warehouse):
    run(jobs.monitor_lateness)
    counts_df = warehouse.read(jobs.LATENESS_TABLE).drop("received_day")
    assert_same_rows(counts_df, [(3, 0, 1, 1, 1, 2 * DAY)])


def test_aggregation_limits_state_partitions_without_changing_session_conf(
    spark, sources, warehouse
):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        with patch.object(
            spark.conf, "set", side_effect=AssertionError("a setting was changed")
        ):
            stream_lateness_monitor(spark, sources.folder, warehouse.folder)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert len(list(Path(warehouse.folder).glob("_checkpoints/*/state/0/[0-9]*"))) == 8


@pytest.mark.parametrize(
    ("files", "name", "batches"),
    [(1, "day {}", 1), (5, "day {}", 3), (5, "day [{}]", 5)],
)
def test_event_log_is_streamed_in_place_exactly_once(
    spark, sources, tmp_path, files, name, batches
):
    for file_index in range(files):
        add_event_file(
            sources, name.format(file_index), [checkout() for _ in range(40 // files)]
        )
    batch_sizes = []

    def run_stream():
        events_df = read_event_stream(
            spark, sources.path("raw_events"), files_per_batch=2
        )
        writer = events_df.writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        run_available_now(
            writer.foreachBatch(
                lambda batch_df, _: batch_sizes.append(batch_df.count())
            )
        )

    run_stream()
    run_stream()
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, 40)
    add_event_file(sources, "later", [checkout()])
    run_stream()
    assert sum(batch_sizes) == 41
