"""Test that lookup joins return the same rows with broadcasting or hot-key salting."""

from collections import Counter

import pytest

from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    make_df,
    explain_plan,
    collect_tuples,
    with_settings,
)

SKEWED_KEYS = (
    ["hot"] * 400
    + [None] * 300
    + ["hot but missing"] * 200
    + [str(n) for n in range(100)]
)
LOOKUP = {"hot": 1, None: 2, "unused": 3} | {str(n): n for n in range(0, 100, 2)}


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_does_not_drop_or_duplicate_rows(
    spark, no_broadcasts, how, null_safe
):
    df = make_df(spark, "key string", [(key,) for key in SKEWED_KEYS]).repartition(8)
    lookup_df = make_df(spark, "key string, value int", LOOKUP.items())

    def lookup_value(key):
        return LOOKUP.get(key) if key is not None or null_safe else None

    expected = {
        "inner": [
            (key, lookup_value(key))
            for key in SKEWED_KEYS
            if lookup_value(key) is not None
        ],
        "left": [(key, lookup_value(key)) for key in SKEWED_KEYS],
        "left_semi": [(key,) for key in SKEWED_KEYS if lookup_value(key) is not None],
        "left_anti": [(key,) for key in SKEWED_KEYS if lookup_value(key) is None],
    }
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, null_safe=null_safe), expected[how]
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, no_broadcasts, hot_key):
    row_count = 60_000
    df = spark.range(row_count, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(row_count).selectExpr("id AS key", "id AS value")
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with with_settings(spark, settings):
        joined_df = join_lookup(df, lookup_df, ["key"]).selectExpr(
            "spark_partition_id()", "value"
        )
        partition_sizes = Counter(
            partition_id for partition_id, _ in collect_tuples(joined_df)
        ).values()
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < row_count / 10


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(10).selectExpr("id AS key")
    lookup_df = materialize(
        spark.range(5000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with with_settings(spark, no_auto_broadcast):
        assert "SortMergeJoin" not in explain_plan(join_lookup(df, lookup_df, ["key"]))
    with with_settings(
        spark, no_auto_broadcast | {"spark.starforge.broadcastBytes": "10000"}
    ):
        assert "SortMergeJoin" in explain_plan(join_lookup(df, lookup_df, ["key"]))
