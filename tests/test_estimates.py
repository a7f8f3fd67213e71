"""Compare sketch-based estimates with exact results."""

import math

import pytest

from starforge.operators.sketches import find_frequent_values
from starforge.plain_sql import build_standalone_sql
from starforge.quality.queries import approx_hot_keys
from starforge.reports import revenue
from starforge.reports.queries import (
    approx_distinct_orders,
    approx_order_value_quantiles,
)
from tests.helpers import collect_tuples


def test_distinct_order_estimates_are_within_tolerance_at_every_level(
    spark, odd_dir, odd_sql
):
    groups = odd_sql.sql(build_standalone_sql("exact_distinct_orders")).fetchall()
    exact = {
        ("day" if day else "month" if month else "total", store, day or month): counts
        for store, day, month, *counts in groups
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_distinct_orders(spark, odd_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, (row_count, order_count) in exact.items():
        assert estimated[group] == (
            row_count,
            pytest.approx(order_count, rel=0.05, abs=2),
        )


def test_sketches_stay_small_and_count_multi_day_orders_once(spark):
    mart = spark.range(600_000).selectExpr(
        "'s' AS store_id",
        "date_add(DATE '2020-04-01', int(id % 3)) AS full_date",
        "string(id div 2) AS order_id",
    )
    sketches = revenue.build_daily_order_sketches(mart)
    assert sketches.selectExpr("max(length(orders))").first()[0] < 17_000
    total = revenue.estimate_distinct_orders(sketches).filter("level = 'total'").first()
    assert total.order_estimate == pytest.approx(300_000, rel=0.05)


def test_quantile_rank_error_is_within_half_percent(spark, odd_dir, odd_sql):
    exact = dict(odd_sql.sql(build_standalone_sql("exact_order_values")).fetchall())
    estimated = collect_tuples(approx_order_value_quantiles(spark, odd_dir))
    assert {code: count for code, count, *_ in estimated} == {
        c: len(v) for c, v in exact.items()
    }
    for code, count, *estimates in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                pytest.approx(estimate) in exact[code][max(min_rank, 1) - 1 : max_rank]
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, odd_dir, odd_sql
):
    counts = odd_sql.sql(build_standalone_sql("exact_key_counts")).fetchall()
    total = sum(row_count for column, _, row_count in counts if column == "ip")
    exact = {
        (column, value): row_count
        for column, value, row_count in counts
        if value is not None
    }
    hot_keys = {
        row[:2]: row[2:] for row in collect_tuples(approx_hot_keys(spark, odd_dir))
    }
    assert {
        key for key, row_count in exact.items() if row_count >= total / 100
    } <= hot_keys.keys()
    for key, reported_counts in hot_keys.items():
        assert exact[key] >= total / 200
        assert reported_counts == (
            pytest.approx(exact[key], abs=max(1, total / 400)),
            total,
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(total, numPartitions=20).selectExpr(f"{key_expr} AS key")
    frequent_values = collect_tuples(find_frequent_values(df, ["key"], 0.0075))
    assert frequent_values == [
        ("key", "", pytest.approx(total / 100, abs=total / 400), total)
    ]
