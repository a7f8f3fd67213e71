"""Helpers for unioning DataFrames and adding literal rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_single_row_df(spark: SparkSession, *expressions: str) -> DataFrame:
    """Create a single-row DataFrame from constant SQL expressions."""
    return spark.range(1, numPartitions=1).selectExpr(*expressions)


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Create one row per string value, so that reports can include empty groups."""
    return create_single_row_df(
        spark, f"explode(array({', '.join(map(quoted, values))})) AS {column}"
    )


def add_dimension_member(
    dimension: DataFrame, values: Mapping[str, str], other_text: str = "NULL"
) -> DataFrame:
    """Append a row of SQL literals. Omitted columns get ``other_text`` if strings, else null."""
    member_exprs = [
        f"CAST({values.get(name, other_text if dtype == 'string' else 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in dimension.dtypes
    ]
    return dimension.unionByName(
        create_single_row_df(dimension.sparkSession, *member_exprs)
    )
