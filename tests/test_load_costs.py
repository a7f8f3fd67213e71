"""Test that a load's shuffle and rewrite costs scale with batch size, not history size."""

from pathlib import Path

import pytest

from starforge import Models, Warehouse
from starforge.operators.audit import LoadMetadata
from starforge.streaming import jobs
from starforge.streaming.feed import run_available_now, read_event_stream
from starforge.warehouse import loads
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    add_event_file,
    checkout,
    list_data_files,
    write_sources,
)


def generate_sales(count: int, batch_no: int) -> list[dict]:
    """Generate one order per customer, 500 per day, with synthetic emails and IP addresses."""
    timestamps = [APRIL_FIRST + (30 * batch_no + n // 500) * DAY for n in range(count)]
    return [
        checkout(
            f"{batch_no}/{n}",
            ts,
            user_id_db=f"u{n}",
            email_address=f"e{batch_no}",
            ip=f"{n}",
        )
        for n, ts in enumerate(timestamps)
    ]


def get_shuffle_write_bytes(spark) -> int:
    """Return the cumulative shuffle bytes written by all tasks in this local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def make_streaming_loader(job):
    def load(warehouse, models, _stamp):
        events_df = read_event_stream(models.spark, models.sources.path("raw_events"))
        run_available_now(job(events_df, warehouse))

    return load


def merge_history(warehouse, models, stamp):
    batch_df = models.purchases.filter(f"email_address = 'e{stamp.load_no}'")
    loads.merge_customer_history(warehouse, batch_df, stamp)


def measure_batch_cost(
    spark, folder: Path, load, history_size: int
) -> tuple[int, float]:
    """Load 100 sales and return the shuffle bytes and the fraction of stored bytes not rewritten."""
    sources = write_sources(spark, folder)
    warehouse = Warehouse(spark, folder / "warehouse")

    def ingest_batch(batch_no: int, count: int) -> None:
        add_event_file(sources, str(batch_no), generate_sales(count, batch_no))
        load(warehouse, Models(sources.replace()), LoadMetadata(batch_no))

    ingest_batch(1, history_size)
    existing_files = list_data_files(warehouse.folder)
    file_sizes = {
        name: Path(warehouse.folder, name).stat().st_size for name in existing_files
    }
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    ingest_batch(2, 100)
    retained_bytes = sum(
        file_sizes.get(name, 0) for name in list_data_files(warehouse.folder)
    )
    return get_shuffle_write_bytes(spark) - shuffle_bytes_before, retained_bytes / sum(
        file_sizes.values()
    )


@pytest.mark.parametrize(
    "load",
    [
        loads.load_from_high_water,
        loads.load_new_arrivals,
        merge_history,
        make_streaming_loader(jobs.track_current_customers),
        make_streaming_loader(jobs.append_first_copies),
    ],
)
def test_batch_cost_does_not_grow_with_history_size(
    spark, tmp_path, no_broadcasts, load
):
    baseline_shuffle_bytes, _ = measure_batch_cost(
        spark, tmp_path / "short", load, 1000
    )
    shuffle_bytes, retained_fraction = measure_batch_cost(
        spark, tmp_path / "long", load, 10_000
    )
    assert 0 < shuffle_bytes < 1.2 * baseline_shuffle_bytes
    assert retained_fraction > 0.9
