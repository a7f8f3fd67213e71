"""Tests for raw tables, CSV lookups and scratch storage."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge import Sources
from starforge.sources.lookup_files import load_lookup_files
from starforge.sources.raw import deliveries
from starforge.sources.schemas import SchemaMismatch
from starforge.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    checkout,
    to_utc_datetime,
    item,
    collect_tuples,
    write_sources,
)

HEADER = "currency_code,rate_to_usd,rate_date,source\r\n"
VALID_CSV = (
    HEADER
    + 'EUR,1.136687,3/31/2020," Board, ""monthly""\nmean\\"\r\nKWD,,2020-05,""\r\n'
)
EXPECTED_ROWS = [
    ("EUR", Decimal("1.136687"), "3/31/2020", ' Board, "monthly"\nmean\\'),
    ("KWD", None, "2020-05", None),
]
# Intentionally malformed CSV files.
INVALID_CSVS = {
    "renamed column": "code,rate_to_usd,rate_date,source\nEUR,1,,\n",
    "swapped columns": "currency_code,rate_to_usd,source,rate_date\nEUR,1,,\n",
    "short header": "currency_code,rate_to_usd,rate_date\n",
    "no header": "",
    "short row": HEADER + "EUR,1\r\n",
    "long row": HEADER + "EUR,1,,,\r\n",
    "unreadable rate": HEADER + "EUR,one,,\r\n",
    "stray quote": HEADER + 'EUR,1,,"a "b" c"\r\n',
}


def load_rates(spark, folder: Path, content: str) -> None:
    (folder / "rates.csv").write_bytes(content.encode("utf-8-sig"))
    load_lookup_files(spark, {"exchange_rates": folder / "rates.csv"}, folder)


def test_lookup_load_preserves_values_and_overwrites_table(spark, tmp_path):
    load_rates(spark, tmp_path, HEADER + "OLD,1,,\r\n")
    load_rates(spark, tmp_path, VALID_CSV)
    assert_same_rows(Sources(spark, tmp_path)["exchange_rates"], EXPECTED_ROWS)


@pytest.mark.parametrize("fault", INVALID_CSVS)
def test_rejects_malformed_lookup_file_without_modifying_table(spark, tmp_path, fault):
    load_rates(spark, tmp_path, VALID_CSV)
    with pytest.raises(Exception, match="rates.csv"):
        load_rates(spark, tmp_path, INVALID_CSVS[fault])
    assert_same_rows(Sources(spark, tmp_path)["exchange_rates"], EXPECTED_ROWS)


def test_rejects_source_with_missing_columns_or_wrong_types(spark, tmp_path):
    events = make_arrow_table("raw_events", [checkout()]).append_column(
        "note", pa.array(["harmless"])
    )
    pq.write_table(events, tmp_path / "raw_events.parquet")
    Sources(spark, tmp_path).verify("raw_events")

    invalid_events = events.drop_columns(["ip", "time_stamp"]).append_column(
        "time_stamp", pa.array(["1"])
    )
    pq.write_table(invalid_events, tmp_path / "raw_events.parquet")
    with pytest.raises(SchemaMismatch) as exc_info:
        Sources(spark, tmp_path).verify("raw_events")
    assert exc_info.value.differences == [
        ("missing_column", "ip"),
        ("wrong_type", "time_stamp"),
    ]


def test_cart_item_schema_allows_extra_fields_and_rejects_missing_fields(
    spark, tmp_path
):
    def verify_cart_item(cart_item: dict) -> None:
        events = make_arrow_table("raw_events", [checkout()]).drop_columns(
            "cart_products"
        )
        modified_events = events.append_column("cart_products", pa.array([[cart_item]]))
        pq.write_table(modified_events, tmp_path / "raw_events.parquet")
        Sources(spark, tmp_path).verify("raw_events")

    verify_cart_item({"engraving": "yes", **item()})
    with pytest.raises(
        SchemaMismatch, match=r"missing_column cart_products\[\].currency"
    ):
        verify_cart_item({"product_id": "p1", "amount": 1, "price": "1.00"})


def test_event_at_cutoff_belongs_to_next_delivery(spark, tmp_path):
    events = [checkout(str(ts), received_at=to_utc_datetime(ts)) for ts in (9, 10, 20)]
    sources = write_sources(spark, tmp_path, raw_events=events)
    actual = [
        (
            collect_tuples(batch["raw_events"].select("order_id")),
            snapshot["raw_events"].count(),
        )
        for _, batch, snapshot in deliveries(
            sources, [to_utc_datetime(20), to_utc_datetime(10)]
        )
    ]
    assert actual == [([("9",)], 1), ([("10",)], 2), ([("20",)], 3)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert (
        get_checkpoint_folder(
            SimpleNamespace(sparkContext=cluster_context, conf=checkpoint_conf)
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
