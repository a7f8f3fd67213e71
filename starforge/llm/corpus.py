"""The corpus schema shared by all operators: a ``doc_id`` and a ``text`` per row.

Null text is treated as empty, and invalid UTF-8 becomes replacement characters. Operators select
only the columns they need, so extra input columns never collide with their internal ones.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

_MAX_PARTITIONS = 100_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")


def estimate_text_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions (at least one) for about ``partition_bytes`` of text each.

    Very large corpora get larger partitions, because a shuffle cannot track millions of them.
    """
    total_bytes = (
        select_texts(docs).selectExpr("sum(octet_length(text) + 1)").first()[0]
    )
    return min(math.ceil((total_bytes or 1) / partition_bytes), _MAX_PARTITIONS)


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Deterministically sample about ``sample_size`` of ``total_rows`` rows by hashing ``key``."""
    return df.filter(
        f"pmod(xxhash64('sample', {key}), {max(total_rows, 1)}) < {sample_size}"
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key``.

    Each task first filters its rows down to slightly more than its share of the sample, so the
    total task output does not grow with the number of tasks.
    """
    candidates = sample_by_hash(df, key, limit + limit // 8 + 32, df.count())
    return candidates.orderBy(expr(f"xxhash64({key})")).limit(limit)
