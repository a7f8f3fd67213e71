"""Helpers that use very wide sales rows so that shuffle bytes reveal full-row shuffles."""

from contextlib import contextmanager
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.helpers import APRIL_FIRST, DAY, checkout

NUM_ORDERS = 200
WIDE_BYTES = NUM_ORDERS * 10_000


def make_wide_sales(start_id: int = 0) -> list[dict]:
    """Generate synthetic orders with long random URLs that LZ4 cannot compress."""
    return [
        checkout(
            str(n),
            APRIL_FIRST + n % 2 * DAY + n,
            user_id_db=f"u{n}",
            ip=str(n),
            current_url=Random(n).randbytes(WIDE_BYTES // NUM_ORDERS // 2).hex(),
        )
        for n in range(start_id, start_id + NUM_ORDERS)
    ]


@contextmanager
def measured(spark):
    """Record a block's shuffle bytes in ``shuffled`` and each write's columns in ``written``."""
    spark_context = spark.sparkContext._jsc.sc()
    original_write = DataFrameWriter.parquet
    metrics = SimpleNamespace(shuffled=0, written=[])

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    def record_write(writer, path):
        metrics.written.append(writer._df.columns)
        original_write(writer, path)

    initial_bytes = get_shuffle_write_bytes()
    with patch.object(DataFrameWriter, "parquet", record_write):
        yield metrics
    metrics.shuffled = get_shuffle_write_bytes() - initial_bytes
