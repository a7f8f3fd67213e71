"""Type 2 slowly changing dimensions (SCD2) and as-of joins.

A window partitioned by key sorts all of that key's rows in one task, and a single shared account
can make up a third of a table. To handle this skew, these operators window over hourly slices of
each key's timeline. Only slice boundary rows are brought together in the cross-slice window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.dates import time_bucket
from starforge.operators.joins import join_lookup

SLICE_SECONDS = 3600

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def build_scd2_history(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Build a contiguous SCD2 history with the key, value, ``valid_from`` and ``valid_to``.

    A version starts at a key's first observation and at each value change (compared null-safely).
    It ends when the next one starts; the current version has a null ``valid_to``. Timestamp ties
    resolve to the maximum value. Rows with a null key or timestamp are ignored.
    """
    runs = (
        _mark_slice_changes(observations, key, time_col, value_col)
        .filter("_opens_slice OR _changes")
        .selectExpr(
            "*", f"lead({time_col}) OVER ({_slice_window(key, time_col)}) AS _until"
        )
    )
    # Only the first and last runs in a slice can belong to a version that spans slices.
    cross_slice_window = _cross_slice_window(key, time_col)
    next_change = (
        f"lead(if(_continues, _until, {time_col})) OVER ({cross_slice_window})"
    )
    return (
        _group_boundary_rows(runs, "_opens_slice OR _until IS NULL")
        .selectExpr(
            "*",
            f"_opens_slice AND {_equals_previous(value_col, cross_slice_window)} AS _continues",
        )
        .filter("NOT _continues OR _until IS NOT NULL")
        .selectExpr("*", f"coalesce(_until, {next_change}) AS valid_to")
        .filter("NOT _continues")
        .selectExpr(key, value_col, f"{time_col} AS valid_from", "valid_to")
    )


def assign_scd2_versions(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return each observed key and timestamp with its SCD2 value, ``valid_from`` and ``valid_to``.

    Rows that are themselves observations can then use an equi-join instead of an as-of join.
    Filtering to timestamps equal to ``valid_from`` gives the versions of ``build_scd2_history``.
    """
    slice_window = _slice_window(key, time_col)
    cross_slice_window = _cross_slice_window(key, time_col)
    change_time = f"if(_changes, {time_col}, NULL)"
    timeline = _mark_slice_changes(observations, key, time_col, value_col).selectExpr(
        "*",
        f"max({change_time}) OVER ({slice_window}) AS _changed_at",
        f"lead({change_time}) IGNORE NULLS OVER ({slice_window}) AS _until",
        f"lead({time_col}) OVER ({slice_window}) IS NULL AS _closes_slice",
    )
    starts_version = (
        f"_opens_slice AND NOT {_equals_previous(value_col, cross_slice_window)}"
    )
    first_start_in_slice = "if(_opens_slice, coalesce(_start, _until), NULL)"
    return (
        _group_boundary_rows(timeline, "_opens_slice OR _closes_slice")
        .selectExpr("*", f"if({starts_version}, {time_col}, _changed_at) AS _start")
        .selectExpr(
            "*",
            f"max(_start) OVER ({cross_slice_window}) AS _so_far",
            f"lead({first_start_in_slice}) IGNORE NULLS OVER ({cross_slice_window}) AS _after_slice",
        )
        .selectExpr(
            key,
            time_col,
            value_col,
            f"max(_so_far) OVER ({slice_window}) AS valid_from",
            f"coalesce(_until, max(_after_slice) OVER ({slice_window})) AS valid_to",
        )
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each row to its key's version where ``valid_from <= time_col < valid_to``.

    A null ``valid_to`` is open-ended, and a key's versions must not overlap. Unmatched rows get
    nulls. A range join would compare each row with every version of its key; sorting the distinct
    timestamps together with the version starts keeps the work linear. ``df`` is read twice.
    """
    payload_columns = [
        name for name in versions.columns if name not in (key, "valid_from")
    ]
    lookup_times = df.selectExpr(key, time_col, "NULL AS _version")
    version_starts = versions.selectExpr(
        key,
        f"valid_from AS {time_col}",
        f"struct(valid_from, {', '.join(payload_columns)}) AS _version",
    )
    timeline = (
        lookup_times.unionByName(version_starts)
        .filter(f"{key} IS NOT NULL AND {time_col} IS NOT NULL")
        .groupBy(key, time_col)
        .agg(expr("max(_version) AS _version"))
    )
    matched_versions = (
        with_preceding_max(timeline, key, [time_col], "_version", "_earlier")
        .selectExpr(key, time_col, "coalesce(_version, _earlier) AS _valid")
        .filter(f"_valid IS NOT NULL AND coalesce({time_col} < _valid.valid_to, true)")
        .selectExpr(key, time_col, "_valid.*")
    )
    return join_lookup(df, matched_versions, [key, time_col])


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows with the same key.

    ``order_by`` must start with a timestamp column and be unique within each key.
    """
    slice_window = _slice_window(key, *order_by)
    cross_slice_window = _cross_slice_window(key, *order_by)
    sliced_df = _with_time_slice(df, order_by[0]).selectExpr(
        "*",
        f"row_number() OVER ({slice_window}) = 1 AS _opens_slice",
        f"max({value_col}) OVER ({slice_window} {_ALL_ROWS_FRAME}) AS _of_slice",
    )
    prior_slices_max = f"if(_opens_slice, max(_of_slice) OVER ({cross_slice_window} {_PRECEDING_ROWS_FRAME}), NULL)"
    in_slice_max = f"max({value_col}) OVER ({slice_window} {_PRECEDING_ROWS_FRAME})"
    preceding_max = f"greatest(max(_carried) OVER ({slice_window}), {in_slice_max})"
    return (
        _group_boundary_rows(sliced_df, "_opens_slice")
        .selectExpr("*", f"{prior_slices_max} AS _carried")
        .selectExpr(*df.columns, f"{preceding_max} AS {output_col}")
    )


def find_scd2_violations(
    versions: DataFrame, key: str, start_col: str, end_col: str, is_current: str
) -> DataFrame:
    """Return keys with overlapping versions, gaps, or a current version count other than one.

    With versions ordered by start and end, a start before the maximum preceding end is an overlap,
    and a start after it is a gap. Keys, starts and ends must not be null.
    """
    periods = versions.groupBy(key, start_col, end_col).agg(
        expr("count(*) AS _copies"), expr(f"count_if({is_current}) AS _current")
    )

    def build_violation_count_sql(comparison: str) -> str:
        first_row_count = f"if({start_col} {comparison} _reach, 1, 0)"
        duplicate_count = (
            f"if({start_col} {comparison} greatest(_reach, {end_col}), _copies - 1, 0)"
        )
        return f"sum({first_row_count} + {duplicate_count})"

    return (
        with_preceding_max(periods, key, [start_col, end_col], end_col, "_reach")
        .groupBy(key)
        .agg(
            expr("sum(_copies) AS version_count"),
            expr("sum(_current) AS current_count"),
            expr(f"{build_violation_count_sql('<')} AS overlap_count"),
            expr(f"{build_violation_count_sql('>')} AS gap_count"),
        )
        .filter("current_count != 1 OR overlap_count > 0 OR gap_count > 0")
    )


def _mark_slice_changes(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Deduplicate by key and timestamp, then flag each slice's first row and value changes."""
    valid_df = observations.filter(f"{key} IS NOT NULL AND {time_col} IS NOT NULL")
    timeline = valid_df.groupBy(key, time_col).agg(
        expr(f"max({value_col}) AS {value_col}")
    )
    slice_window = _slice_window(key, time_col)
    is_slice_start = f"(lag({time_col}) OVER ({slice_window}) IS NULL)"
    return _with_time_slice(timeline, time_col).selectExpr(
        "*",
        f"{is_slice_start} AS _opens_slice",
        f"NOT ({is_slice_start} OR {_equals_previous(value_col, slice_window)}) AS _changes",
    )


def _with_time_slice(df: DataFrame, time_col: str) -> DataFrame:
    return df.selectExpr("*", f"{time_bucket(time_col, SLICE_SECONDS)} AS _slice")


def _group_boundary_rows(df: DataFrame, is_boundary: str) -> DataFrame:
    """Assign a key's slice boundary rows to one group. Other rows stay grouped by slice."""
    return df.selectExpr("*", f"if({is_boundary}, NULL, _slice) AS _group")


def _slice_window(key: str, *order_by: str) -> str:
    return f"PARTITION BY {key}, _slice ORDER BY {', '.join(order_by)}"


def _cross_slice_window(key: str, *order_by: str) -> str:
    return f"PARTITION BY {key}, _group ORDER BY {', '.join(order_by)}"


def _equals_previous(value_col: str, window: str) -> str:
    """Return SQL for equality with the previous row. The struct distinguishes null from no row."""
    return f"(struct({value_col}) <=> lag(struct({value_col})) OVER ({window}))"
