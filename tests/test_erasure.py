"""Check that erasure removes an account's PII from every file and leaves other data unchanged.

All emails and addresses are synthetic.
"""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starforge import Models, build
from starforge.cli import main
from starforge.operators import privacy
from starforge.operators.audit import AUDIT_COLUMNS, LOAD_COLUMNS, LoadMetadata
from starforge.streaming import queries as streams
from starforge.warehouse import queries
from starforge.warehouse.erasure import audit_erasure, erase_accounts, suppress_accounts
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    SimulatedCrash,
    assert_same_rows,
    checkout,
    list_data_files,
    get_documented_columns,
    stop_while_publishing,
    collect_tuples,
    write_sources,
)

BATCH_AND_STREAMING_JOBS = (
    partial(queries.customer_history_merge, cutoffs=[]),
    queries.quarantine_checkout_lines,
    streams.stream_checkout_lines,
    streams.stream_current_customers,
    streams.stream_dedupe_events,
    streams.stream_fact_upsert,
)


def make_sale(
    order_id: str, day_offset: int | None, account: str | None, pii_value: str | None
) -> dict:
    timestamp = None if day_offset is None else APRIL_FIRST + day_offset * DAY
    pii_fields = dict.fromkeys(("email_address", "ip", "current_url"), pii_value)
    return checkout(order_id, timestamp, user_id_db=account, **pii_fields)


@pytest.fixture
def sources(spark, tmp_path):
    return write_sources(
        spark,
        tmp_path / "sources",
        raw_events=[
            *[make_sale("1", 0, "gone", "private")] * 2,
            make_sale("2", None, "gone", "private"),
            make_sale("3", 0, " gone", "other"),
            make_sale("4", 1, "", "other"),
            make_sale("5", 2, "gone", None),
            make_sale("6", 0, "too", "private"),
        ],
        erasure_requests=[
            {"user_id_db": u} for u in ("gone", "gone", "too", "", None, "UNKNOWN")
        ],
    )


def find_files_containing(folder: str, value: str) -> list[str]:
    contents = {
        name: pq.ParquetFile(Path(folder, name)).read()
        for name in list_data_files(folder)
    }
    return [
        name
        for name, table in contents.items()
        if any(value in row for row in collect_tuples(table))
    ]


def test_erases_pii_only_for_requested_accounts(spark, sources, warehouse):
    report = queries.erase_customer(spark, sources.folder, warehouse.folder)
    assert report.dtypes == get_documented_columns("erase_customer")
    assert_same_rows(
        report.selectExpr(
            "table_name", "string(row_day)", "* EXCEPT (table_name, row_day)"
        ),
        [
            ("dim_customer", "1900-01-01", 1, 0, 1, 0, 0),
            ("dim_customer", "2020-04-01", 3, 2, 1, 0, 0),
            ("dim_customer", "2020-04-03", 1, 0, 0, 0, 0),
            ("fact_sales", None, 1, 1, 0, 0, 0),
            ("fact_sales", "2020-04-01", 3, 2, 0, 1, 1),
            ("fact_sales", "2020-04-02", 1, 0, 0, 1, 1),
            ("fact_sales", "2020-04-03", 1, 0, 0, 0, 0),
            ("delivery_log", None, 1, 1, 0, 0, 0),
            ("delivery_log", "2020-04-01", 4, 3, 1, 1, 1),
            ("delivery_log", "2020-04-02", 1, 0, 1, 1, 1),
            ("delivery_log", "2020-04-03", 1, 0, 0, 0, 0),
        ],
    )
    assert privacy.get_tagged_columns(warehouse.read("fact_sales")) == {
        "ip_address": privacy.IP
    }


def test_erasure_covers_batch_and_streaming_tables(spark, sources, warehouse):
    for job in BATCH_AND_STREAMING_JOBS:
        job(spark, sources.folder, warehouse.folder)
    assert (
        len(
            {
                name.split("/")[0]
                for name in find_files_containing(warehouse.folder, "private")
            }
        )
        == 8
    )
    assert main(["erase", sources.folder, warehouse.folder], spark) == 0
    assert find_files_containing(warehouse.folder, "private") == []

    files_after_erasure = list_data_files(warehouse.folder)
    assert main(["erase", sources.folder, warehouse.folder], spark) == 0
    assert list_data_files(warehouse.folder) == files_after_erasure


def test_interrupted_erasure_completes_on_retry_and_skips_unaffected_partitions(
    sources, warehouse
):
    warehouse.publish("fact_sales", Models(sources).fact_sales)
    folder = warehouse.table("fact_sales").path
    files_before = list_data_files(folder)
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        erase_accounts(warehouse, sources["erasure_requests"], LoadMetadata())
    (leftover_path,) = erase_accounts(
        warehouse, sources["erasure_requests"], LoadMetadata()
    )

    assert "_staging/fact_sales" in leftover_path
    assert find_files_containing(warehouse.folder, "private") == []
    unchanged_partitions = {
        name.split("/")[0] for name in files_before & list_data_files(folder)
    }
    assert unchanged_partitions == {"order_day=2020-04-02", "order_day=2020-04-03"}


def test_refresh_does_not_restore_erased_pii(spark, sources, warehouse):
    tables = ("dim_customer", "fact_sales")
    requests = sources["erasure_requests"]

    def snapshot_table(name: str):
        return (
            warehouse.read(name).drop(*AUDIT_COLUMNS, *LOAD_COLUMNS, "totals").toArrow()
        )

    for name in tables:
        warehouse.publish(name, Models(sources)[name])
    expected_audit = [("dim_customer", 3, 2), ("fact_sales", 4, 3)]
    assert_same_rows(audit_erasure(warehouse, requests, *tables), expected_audit)
    assert main(["erase", sources.folder, warehouse.folder], spark) == 0
    erased_snapshots = {name: snapshot_table(name) for name in tables}

    build(sources, warehouse, strategy="changed_keys", run_tests=False)
    # As a URL, "private" also parses as the store's hostname, which is not PII.
    matching_tables = {
        name.split("/")[0]
        for name in find_files_containing(warehouse.folder, "private")
    }
    assert matching_tables == {"bridge_store_domain"}
    for name in tables:
        assert_same_rows(snapshot_table(name), erased_snapshots[name])
    assert privacy.get_tagged_columns(warehouse.read("fact_sales")) == {
        "ip_address": privacy.IP
    }


def test_batch_and_streaming_jobs_never_store_suppressed_values(
    spark, sources, warehouse
):
    suppress_accounts(warehouse, sources["erasure_requests"])
    for job in BATCH_AND_STREAMING_JOBS:
        job(spark, sources.folder, warehouse.folder)
    assert find_files_containing(warehouse.folder, "private") == []
    assert (
        len(
            {
                name.split("/")[0]
                for name in find_files_containing(warehouse.folder, "other")
            }
        )
        == 7
    )


def test_suppression_list_is_applied_without_broadcasts(
    spark, sources, warehouse, no_broadcasts
):
    report = queries.suppress_erased_accounts(spark, sources.folder, warehouse.folder)
    assert report.dtypes == get_documented_columns("suppress_erased_accounts")
    assert_same_rows(report, [("dim_customer", 3, 0), ("fact_sales", 4, 0)])
    unsuppressed_df = warehouse.read("fact_sales").filter("ip_address = 'other'")
    assert_same_rows(unsuppressed_df.select("order_id"), [("3",), ("4",)])


def test_suppression_list_is_cumulative_and_survives_crash(spark, warehouse):
    def make_requests(*accounts: str | None):
        return spark.createDataFrame(
            [(account,) for account in accounts], "user_id_db string"
        )

    suppress_accounts(warehouse, make_requests("a", "a", " ", None))
    with patch(
        "starforge.sources.tables._overwrite", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        suppress_accounts(warehouse, make_requests("a", "b"))
    assert_same_rows(warehouse.suppressed_accounts(), [("a",), ("b",)])
    suppress_accounts(warehouse, make_requests("c"))
    assert_same_rows(warehouse.suppressed_accounts(), [("a",), ("b",), ("c",)])
