"""Sketches for finding the most frequent values without a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.text import quoted

# A frequent-items sketch of this size has an error below 0.1% of the row count.
_TRACKED_VALUES = 4096
_MAX_TRACKED_VALUES = 1_000_000
_MERGE_GROUPS = 256
MIN_SHARE = 0.002


def find_heavy_hitters(df: DataFrame, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the k most frequent items in ``value``: ``item``, estimated ``count``, ``total_rows``.

    Each task aggregates its rows into one fixed-size sketch per group. Sketches are merged in two
    stages, so no single task has to merge those of the whole cluster.
    """
    sketch_size = min(max(_TRACKED_VALUES, 4 * k), _MAX_TRACKED_VALUES)
    k = min(k, sketch_size)
    return (
        df.selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy(*per, "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {sketch_size}) AS sketch"),
            expr("count(*) AS seen"),
        )
        .groupBy(*per, expr("seen > 0 AS has_rows"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            expr("sum(seen) AS total_rows"),
        )
        .selectExpr(*per, "total_rows", f"inline(approx_top_k_estimate(sketch, {k}))")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return non-null values of string columns estimated to occur in at least ``share`` of rows."""
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must be between {MIN_SHARE} and 1, not {share}")
    stack_args = ", ".join(f"{quoted(column)}, {column}" for column in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    return (
        find_heavy_hitters(unpivoted_df, 2 * math.ceil(1 / share), per=["column_name"])
        .filter(f"item IS NOT NULL AND count >= {share} * total_rows")
        .selectExpr(
            "column_name", "item AS key_value", "count AS row_estimate", "total_rows"
        )
    )
