"""Test scans and shuffles in the physical plans, and the fact table's file layout."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starforge import Models, Sources, Warehouse
from starforge.behaviour.queries import checkout_funnel, device_sessions
from starforge.plans import queries as steps
from starforge.reports import queries as reports
from starforge.warehouse import queries as warehouse_jobs
from starforge.warehouse.loads import filter_from_high_water_mark
from tests.helpers import (
    APRIL_FIRST,
    assert_same_rows,
    list_data_files,
    make_df,
    explain_plan,
    collect_tuples,
)


@pytest.fixture(scope="module")
def shop_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


def find_event_scans(df) -> list[str]:
    return [
        node for node in explain_plan(df).split("\n\n") if "EqualTo(collection," in node
    ]


@pytest.mark.parametrize(
    "query",
    [
        steps.stg_checkout_lines,
        steps.collapse_order_lines,
        steps.product_price_history,
        reports.revenue_by_currency,
        reports.revenue_at_daily_rates,
        reports.revenue_rollup,
        reports.store_revenue_trend,
        device_sessions,
        checkout_funnel,
    ],
)
def test_plans_have_no_python_udfs_or_keyless_joins(spark, shop_dir, query):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop", explain_plan(query(spark, shop_dir))
    )


def test_report_scans_events_once_and_skips_unused_columns_and_tables(spark, shop_dir):
    report_df = reports.revenue_by_day(spark, shop_dir)
    (scan,) = find_event_scans(report_df)
    assert not re.search(r"user_agent|email_address|\bip\b", scan)
    assert not re.search("raw_products|raw_ip_locations", explain_plan(report_df))


@pytest.mark.parametrize(
    "query",
    [
        warehouse_jobs.bridge_store_domain,
        warehouse_jobs.mart_sales,
        reports.top_products,
        reports.revenue_by_country,
        reports.top_products_per_country,
    ],
)
def test_large_lookups_do_not_rescan_events(spark, shop_dir, no_broadcasts, query):
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path):
        scans.extend(find_event_scans(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        result_df = query(spark, shop_dir)
    assert len(scans + find_event_scans(result_df)) == 1


def test_customer_history_prunes_nested_cart_fields(spark, shop_dir):
    (scan,) = find_event_scans(Models(Sources(spark, shop_dir)).dim_customer)
    assert "cart_products:array<struct<amount:bigint>>" in scan


def test_shared_customer_history_returns_same_rows_without_recomputing_windows(
    spark, odd_dir
):
    baseline_models = Models(Sources(spark, odd_dir))
    shared_models = Models(Sources(spark, odd_dir))
    shared_models.share_customer_history()
    for name in ("dim_customer", "customer_versions_at_purchase"):
        assert "Window" not in explain_plan(shared_models[name])
        assert shared_models[name].dtypes == baseline_models[name].dtypes
        assert_same_rows(shared_models[name], collect_tuples(baseline_models[name]))
    filtered_models = shared_models.narrowed_to(shared_models.order_lines)
    assert "Window" not in explain_plan(filtered_models.customer_versions_at_purchase)


def test_high_water_mark_filter_is_pushed_down(spark, shop_dir):
    (scan,) = find_event_scans(
        Models(
            filter_from_high_water_mark(Sources(spark, shop_dir), APRIL_FIRST)
        ).checkout_lines
    )
    assert f"GreaterThanOrEqual(time_stamp,{APRIL_FIRST})" in scan


@pytest.mark.parametrize("lookup", ["ip_places", "customer_versions_at_purchase"])
def test_small_batch_filters_lookup_before_first_shuffle(spark, shop_dir, lookup):
    batch_df = make_df(
        spark, "user_id_db string, product_id string, ip_address string", [("x",) * 3]
    )
    plan = explain_plan(Models(Sources(spark, shop_dir)).narrowed_to(batch_df)[lookup])
    nodes_bottom_up = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes_bottom_up.index("BroadcastHashJoin") < nodes_bottom_up.index("Sort")


def test_fact_is_partition_pruned_by_day_and_sorted_within_files(
    spark, shop_dir, tmp_path
):
    month_df = warehouse_jobs.month_sales_scan(spark, shop_dir, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*>= 2020-04-01.*<= 2020-04-30", explain_plan(month_df)
    )

    fact_path = Warehouse(spark, tmp_path).table("fact_sales").path
    arrow_tables = [
        pq.ParquetFile(Path(fact_path, name)).read()
        for name in list_data_files(fact_path)
    ]
    assert len(arrow_tables) > 60
    for table in arrow_tables:
        sort_keys = list(
            zip(table["currency_key"].to_pylist(), table["product_key"].to_pylist())
        )
        assert sort_keys == sorted(sort_keys)
