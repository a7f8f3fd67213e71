"""Building blocks for data quality tests. Tests of the same type share scans and shuffles."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.text import quoted
from starforge.operators.rows import labels, union_all


def count_nulls(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and checked rows per column in one scan. Tests are named ``table.column``."""
    test_structs = ", ".join(
        f"struct({quoted(f'{table}.{column}')} AS test_name, "
        f"count_if({column} IS NULL) AS null_rows, count(*) AS checked_rows)"
        for column in columns
    )
    return df.selectExpr(f"array({test_structs}) AS tests").selectExpr("inline(tests)")


def find_duplicate_values(tests: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicated values. ``tests`` maps test names to DataFrames of the columns to check.

    All-null rows are ignored; otherwise comparisons are null-safe. Multi-column values are
    reported with a ``|`` separator.
    """
    dfs_by_types = defaultdict(list)
    for name, df in tests.items():
        key_exprs = [
            f"{column} AS part_{index}" for index, column in enumerate(df.columns)
        ]
        types = tuple(dtype for _, dtype in df.dtypes)
        dfs_by_types[types].append(
            df.selectExpr(f"{quoted(name)} AS test_name", *key_exprs)
        )
    return union_all(_count_duplicates(union_all(dfs)) for dfs in dfs_by_types.values())


def _count_duplicates(df: DataFrame) -> DataFrame:
    key_columns = df.columns[1:]
    display_sql = ", ".join(
        f"coalesce(CAST({key} AS STRING), '<null>')" for key in key_columns
    )
    return (
        df.dropna(how="all", subset=key_columns)
        .groupBy(*df.columns)
        .agg(expr("count(*) AS row_count"))
        .filter("row_count > 1")
        .selectExpr(
            "test_name", f"concat_ws('|', {display_sql}) AS repeated_value", "row_count"
        )
    )


def count_orphans(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan and checked (non-null) rows per foreign key. Tests are named ``table.column``.

    ``children`` maps table names to DataFrames of their foreign key columns. ``parents`` maps each
    key name to the table that holds it under the same name. Keys are aggregated before the join to
    avoid skew from hot keys.
    """
    test_names = []
    key_dfs = []
    for table, df in children.items():
        tests = {f"{table}.{column}": column for column in df.columns}
        test_names.extend(tests)
        stack_args = ", ".join(
            f"{quoted(name)}, {quoted(key)}, {key}" for name, key in tests.items()
        )
        key_dfs.append(
            df.selectExpr(
                f"stack({len(tests)}, {stack_args}) AS (test_name, kind, key)"
            )
        )
    key_counts = (
        union_all(key_dfs)
        .filter("key IS NOT NULL")
        .groupBy("test_name", "kind", "key")
        .count()
    )
    parent_keys = union_all(
        df.selectExpr(f"{quoted(key)} AS kind", f"{key} AS key", "true AS known")
        for key, df in parents.items()
    )
    joined = key_counts.join(parent_keys.distinct(), ["kind", "key"], "left")
    all_tests = labels(joined.sparkSession, "test_name", test_names)
    return (
        joined.unionByName(all_tests, allowMissingColumns=True)
        .groupBy("test_name")
        .agg(
            expr("coalesce(sum(count) FILTER (WHERE known IS NULL), 0) AS orphan_rows"),
            expr("coalesce(sum(count), 0) AS checked_rows"),
        )
    )


def find_rule_violations(
    df: DataFrame, rule: str, *, null_fails: bool = False
) -> DataFrame:
    """Return rows where a SQL rule is false. With ``null_fails``, null results also fail."""
    return df.filter(f"({rule}) IS NOT TRUE" if null_fails else f"NOT ({rule})")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return df.groupBy(key).count().filter("count > 1").selectExpr(key)
