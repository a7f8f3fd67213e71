"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starforge.operators.sketches import find_heavy_hitters
from starforge.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.starforge.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024

# This size gives a false positive rate of about 2% with ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def is_small(rows: DataFrame) -> bool:
    """Check if the optimizer's size estimate, based on file sizes, is within the broadcast limit."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= int(limit)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise Spark shuffles it."""
    return broadcast(rows) if is_small(rows) else rows


def narrowed_to(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Prefilter ``table`` to the keys in ``rows`` without shuffling it, allowing false positives.

    Broadcasts a blocked Bloom filter of at most ``_BLOOM_FILTER_WORDS`` 64-bit words, regardless
    of the number of keys. Key matching is null-safe.
    """
    return _bloom_filter_join(table, rows, keys, "semi")


def bloom_anti_join(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Return the exact complement of ``narrowed_to``. No returned row has a key in ``rows``."""
    return _bloom_filter_join(table, rows, keys, "anti")


def _bloom_filter_join(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = _digest(table, keys)
    word_index = f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = rows.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return table.join(
        broadcast(bloom_filter),
        expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"),
        how,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one row per key.

    Small lookups are broadcast. Larger ones use ``join_salted``, which documents the options.
    """
    if is_small(lookup):
        return _join(rows, broadcast(lookup), list(keys), how, null_safe)
    return join_salted(
        rows, lookup, keys, how, null_safe=null_safe, keys_like=keys_like
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted shuffle join to a lookup table with one or a few rows per key.

    A sketch detects the hot keys first. Each hot key's rows are salted across several tasks, and
    only that key's lookup rows are replicated to those tasks.

    ``how`` is inner, left, left_semi or left_anti. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same hot keys as ``keys_like``. It only affects performance.
    """
    key_hash = _digest(rows, keys)
    hot_keys = broadcast(
        materialize(_hot_keys(rows if keys_like is None else keys_like, key_hash))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(hot_keys, expr(f"_digest = {key_hash}"), "left")
        return joined_df.selectExpr(
            "* EXCEPT (_digest, _ways)", f"{salt_expr} AS _salt"
        )

    # Salting by partition ID distributes even identical rows and, unlike a random salt, is
    # stable across task retries.
    salted_df = add_salt(rows, "spark_partition_id() % coalesce(_ways, 1)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return _join(salted_df, replicated_lookup, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def _join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, on, how) if null_safe else left.join(right, on, how)
    )


def _digest(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys, cast to their types in ``rows`` so both join sides match."""
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"


def _hot_keys(rows: DataFrame, key_hash: str) -> DataFrame:
    """Return the hash and salt bucket count of keys exceeding half an average shuffle partition.

    The result has fewer rows than twice the shuffle partition count, regardless of data size.
    """
    max_hot_keys = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        find_heavy_hitters(rows.selectExpr(f"{key_hash} AS value"), max_hot_keys)
        .selectExpr(
            "item AS _digest",
            f"int(ceil(count * {max_hot_keys} / total_rows)) AS _ways",
        )
        .filter("_ways > 1")
    )
