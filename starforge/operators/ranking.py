"""Ranking and top-k operators that avoid sorting a whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize


def top_k(
    df: DataFrame, measure: str, tie_breaker: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top k rows by ``measure``, overall or per group, numbered in ``position``.

    Spark keeps only each task's top k rows before the shuffle, so large groups do not cause skew.
    """
    if not per:
        df = df.orderBy(desc(measure), tie_breaker).limit(k)
    partition_clause = f"PARTITION BY {', '.join(per)}" if per else ""
    position = (
        f"row_number() OVER ({partition_clause} ORDER BY {measure} DESC, {tie_breaker})"
    )
    return df.selectExpr("*", f"{position} AS position").filter(f"position <= {k}")


def with_rank(
    df: DataFrame, measure: str, output_col: str, tie_breaker: str | None = None
) -> DataFrame:
    """Add a descending rank by a non-null measure. Without a tie-breaker, ties share a rank.

    Distinct values are range-partitioned evenly. Each partition is ranked independently, then
    offset by the row count of the preceding partitions. ``df`` is read twice.
    """
    tie_breakers = [tie_breaker] if tie_breaker else []
    value_counts = materialize(
        df.groupBy(measure, *tie_breakers)
        .agg(expr("count(*) AS _rows"))
        .repartitionByRange(desc(measure), *tie_breakers)
        .selectExpr("*", "spark_partition_id() AS _range")
    )
    # One row per shuffle partition, so it is small enough to sort in one task and broadcast.
    offsets = (
        value_counts.groupBy("_range")
        .agg(expr("sum(_rows) AS _rows"))
        .selectExpr("_range", "sum(_rows) OVER (ORDER BY _range) - _rows AS _ahead")
    )
    range_window = f"OVER (PARTITION BY _range ORDER BY {', '.join([f'{measure} DESC', *tie_breakers])})"
    ranks = value_counts.join(broadcast(offsets), "_range").selectExpr(
        measure,
        *tie_breakers,
        f"1 + _ahead + sum(_rows) {range_window} - _rows AS {output_col}",
    )
    return join_lookup(df, materialize(ranks), [measure, *tie_breakers]).selectExpr(
        *df.columns, output_col
    )
