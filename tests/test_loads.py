"""Test incremental loads with late, replayed and interrupted batches. Emails are synthetic."""

from itertools import count

import pytest

from starforge import Models
from starforge.operators.audit import LoadMetadata
from starforge.warehouse import loads
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    SimulatedCrash,
    add_event_file,
    assert_same_rows,
    checkout,
    list_data_files,
    to_utc_datetime,
    item,
    stop_while_publishing,
    collect_tuples,
    write_sources,
)


def make_sale(order_id: str, day_offset: int, amount: int = 1) -> dict:
    return checkout(order_id, APRIL_FIRST + day_offset * DAY, item(amount=amount))


INITIAL_SALES = [
    make_sale("settled", 1),
    make_sale("spanning", 3, 2),
    make_sale("predated", 4),
    make_sale("mark", 5),
]
INCREMENTAL_SALES = [
    make_sale("late", 2),
    make_sale("predated", 0),
    make_sale("spanning", 6, 3),
    make_sale("spanning", 7, 4),
]


@pytest.fixture
def models_of(spark, tmp_path):
    source_dirs = (tmp_path / f"sources-{n}" for n in count())
    return lambda events: Models(
        write_sources(spark, next(source_dirs), raw_events=events)
    )


def read_fact_sales(warehouse):
    return warehouse.read("fact_sales").selectExpr(
        "order_id", "dayofmonth(order_day) - 1", "order_qty", "first_load", "last_load"
    )


def test_high_water_load_recovers_after_crash(warehouse, models_of):
    loads.load_from_high_water(
        warehouse,
        models_of(INITIAL_SALES),
        LoadMetadata(1, to_utc_datetime(100), "first"),
    )
    second_load_args = (
        warehouse,
        models_of(INITIAL_SALES + INCREMENTAL_SALES),
        LoadMetadata(2, to_utc_datetime(200), "second"),
    )
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        loads.load_from_high_water(*second_load_args)
    loads.load_from_high_water(*second_load_args)

    assert_same_rows(
        read_fact_sales(warehouse),
        [
            ("settled", 1, 1, 1, 1),
            ("predated", 4, 1, 1, 1),
            ("mark", 5, 1, 1, 2),
            ("spanning", 6, 7, 1, 2),
        ],
    )
    updated_df = warehouse.read("fact_sales").filter("order_id = 'spanning'")
    audit_cols = (
        "bigint(inserted_date)",
        "inserted_by",
        "bigint(updated_date)",
        "updated_by",
    )
    assert collect_tuples(updated_df.selectExpr(*audit_cols)) == [
        (100, "first", 200, "second")
    ]


def test_loads_all_lines_when_fact_has_no_high_water_mark(warehouse, models_of):
    loads.load_from_high_water(warehouse, models_of([]), LoadMetadata(1))
    loads.load_from_high_water(
        warehouse, models_of([checkout("untimed", None)]), LoadMetadata(2)
    )
    assert_same_rows(read_fact_sales(warehouse), [("untimed", None, 1, 2, 2)])


def test_changed_keys_load_matches_full_rebuild_after_crash_and_replay(
    warehouse, models_of
):
    models = models_of(INITIAL_SALES + INCREMENTAL_SALES)

    def load_batch(events, load_no):
        lines_df = models_of(events).checkout_lines
        loads.load_changed_keys(
            warehouse, lines_df, load_no, models, LoadMetadata(load_no)
        )

    load_batch(INITIAL_SALES, 1)
    fact_path = warehouse.table("fact_sales").path
    files_before = list_data_files(fact_path)
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        load_batch(INCREMENTAL_SALES, 2)
    load_batch(INCREMENTAL_SALES, 2)

    expected = [
        ("predated", 0, 2, 1, 2),
        ("settled", 1, 1, 1, 1),
        ("late", 2, 1, 2, 2),
        ("spanning", 3, 9, 1, 2),
        ("mark", 5, 1, 1, 1),
    ]
    assert_same_rows(read_fact_sales(warehouse), expected)
    unchanged_partitions = {
        name.split("/")[0] for name in files_before & list_data_files(fact_path)
    }
    assert unchanged_partitions == {"order_day=2020-04-02", "order_day=2020-04-06"}

    load_batch(INITIAL_SALES, 1)
    assert_same_rows(
        read_fact_sales(warehouse).drop("last_load"), [row[:4] for row in expected]
    )


def test_new_arrivals_load_exactly_once_when_more_arrive_after_crash(
    warehouse, models_of
):
    sources = models_of([]).sources

    def load_batch(load_no):
        if load_no < 4:
            add_event_file(
                sources,
                f"day [{load_no}]",
                [make_sale("1", 4 - load_no, 10 ** (load_no - 1))],
            )
        loads.load_new_arrivals(
            warehouse, Models(sources.replace()), LoadMetadata(load_no)
        )

    load_batch(1)
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        load_batch(2)
    load_batch(3)
    load_batch(4)
    assert_same_rows(read_fact_sales(warehouse), [("1", 1, 111, 1, 3)])


@pytest.mark.parametrize("second_file", ["another", "first"])
def test_duplicate_events_and_arrival_time_ties_are_not_dropped(
    warehouse, models_of, second_file
):
    sources = models_of([]).sources
    event = make_sale("1", 1)
    add_event_file(sources, "first", [event])
    loads.load_new_arrivals(warehouse, Models(sources.replace()), LoadMetadata(1))
    existing_events = [event] if second_file == "first" else []
    add_event_file(sources, second_file, [*existing_events, event, make_sale("2", 1)])
    loads.load_new_arrivals(warehouse, Models(sources.replace()), LoadMetadata(2))
    assert_same_rows(read_fact_sales(warehouse), [("1", 1, 2, 1, 2), ("2", 1, 1, 2, 2)])


def test_high_water_load_runs_regardless_of_stored_load_number(warehouse, models_of):
    warehouse.publish("fact_sales", models_of(INITIAL_SALES).fact_sales)
    for day in (8, 9):
        loads.load_from_high_water(
            warehouse, models_of([make_sale(str(day), day)]), LoadMetadata(1)
        )
    assert read_fact_sales(warehouse).count() == len(INITIAL_SALES) + 2


def test_failed_rebuild_does_not_lose_batches(warehouse, models_of):
    first_batch = models_of([make_sale("first", 1)])
    second_batch = models_of([make_sale("second", 2)])
    loads.load_changed_keys(
        warehouse, first_batch.checkout_lines, 1, first_batch, LoadMetadata(1)
    )
    failing_df = first_batch.fact_sales.selectExpr(
        "*", "int(raise_error('lost')) AS poison"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.publish("fact_sales", failing_df)
    loads.load_changed_keys(
        warehouse, second_batch.checkout_lines, 2, second_batch, LoadMetadata(2)
    )
    assert_same_rows(
        read_fact_sales(warehouse).select("order_id"), [("first",), ("second",)]
    )


def test_overflowed_sum_recovers_after_later_batch(warehouse, models_of):
    max_long = 2**63 - 1
    for load_no, amounts in enumerate([(max_long, 5), (-max_long,)], start=1):
        models = models_of([make_sale("1", 1, amount) for amount in amounts])
        loads.load_changed_keys(
            warehouse, models.checkout_lines, load_no, models, LoadMetadata(load_no)
        )
    measures_df = warehouse.read("fact_sales").select(
        "order_qty", "unit_price", "sales_amount"
    )
    assert collect_tuples(measures_df) == [(5, 10, 50)]


def test_late_events_split_move_and_remove_customer_versions(warehouse, models_of):
    def merge_batch(load_no, *observations):
        events = [
            checkout("1", ts, user_id_db=customer, email_address=email)
            for customer, ts, email in observations
        ]
        load_metadata = LoadMetadata(load_no, by=f"load {load_no}")
        loads.merge_customer_history(
            warehouse, models_of(events).purchases, load_metadata
        )
        return warehouse.read("customer_history")

    initial_batch = [
        ("split", 10, "a"),
        ("split", 30, "a"),
        ("UNKNOWN", 20, "a"),
        ("quiet", 10, "a"),
    ]
    late_batch = [("split", 20, "b"), ("UNKNOWN", 5, "a")]
    retained_version_filter = "customer_id = 'split' AND bigint(start_date) = 10"
    key_before = collect_tuples(
        merge_batch(1, *initial_batch)
        .filter(retained_version_filter)
        .select("customer_key")
    )
    history_df = merge_batch(2, *late_batch)

    assert (
        collect_tuples(
            history_df.filter(retained_version_filter).select("customer_key")
        )
        == key_before
    )
    assert_same_rows(
        history_df.selectExpr(
            "customer_id", "bigint(start_date)", "since_load", "updated_by"
        ),
        [
            ("split", 10, 1, "load 2"),
            ("split", 20, 2, "load 2"),
            ("split", 30, 2, "load 2"),
            ("UNKNOWN", 5, 2, "load 2"),
            ("UNKNOWN", -2_208_988_800, 1, "load 1"),
            ("quiet", 10, 1, "load 1"),
        ],
    )
    rows_before_replay = collect_tuples(history_df)
    assert_same_rows(merge_batch(1, *initial_batch), rows_before_replay)
