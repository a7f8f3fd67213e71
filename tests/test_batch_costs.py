"""Check how many times a load writes and shuffles the full-width rows of a batch."""

from starforge import Models
from starforge.operators.audit import LoadMetadata
from starforge.streaming.queries import stream_fact_upsert
from starforge.warehouse import loads
from tests.costs import NUM_ORDERS, WIDE_BYTES, measured, make_wide_sales
from tests.helpers import add_event_file, checkout, write_sources


def test_high_water_load_writes_one_scratch_copy(
    spark, tmp_path, warehouse, no_broadcasts
):
    initial_sources = write_sources(
        spark, tmp_path / "first", raw_events=[checkout("0")]
    )
    loads.load_from_high_water(warehouse, Models(initial_sources), LoadMetadata(1))
    updated_sources = write_sources(
        spark, tmp_path / "later", raw_events=make_wide_sales()
    )
    with measured(spark) as cost:
        loads.load_from_high_water(warehouse, Models(updated_sources), LoadMetadata(2))
    assert sum("current_url" in columns for columns in cost.written) == 3
    assert warehouse.read("fact_sales").count() == NUM_ORDERS


def test_keyed_micro_batch_is_written_only_to_stage_and_publish(
    spark, tmp_path, warehouse
):
    sources = write_sources(spark, tmp_path)
    add_event_file(sources, "first", [checkout("0")])
    stream_fact_upsert(spark, sources.folder, warehouse.folder)
    add_event_file(sources, "later", make_wide_sales())
    with measured(spark) as cost:
        assert (
            stream_fact_upsert(spark, sources.folder, warehouse.folder).count()
            == NUM_ORDERS
        )
    assert (
        sum("fact_pk" in columns and "totals" in columns for columns in cost.written)
        == 2
    )


def test_changed_keys_load_reaggregates_only_repeated_keys(spark, tmp_path, warehouse):
    def load_batch(batch_id: int, events: list[dict]) -> None:
        models = Models(
            write_sources(spark, tmp_path / str(batch_id), raw_events=events)
        )
        loads.load_changed_keys(
            warehouse, models.checkout_lines, batch_id, models, LoadMetadata(batch_id)
        )

    load_batch(1, [checkout("0")])
    with measured(spark) as cost:
        load_batch(2, make_wide_sales())
    assert cost.shuffled < 2.5 * WIDE_BYTES
    totals = warehouse.read("fact_sales").selectExpr("count(*)", "sum(order_qty)")
    assert totals.first() == (NUM_ORDERS, NUM_ORDERS + 1)
