"""Helpers for running Python functions on size-limited batches of text in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starforge.llm.arrays import batch_by_weight
from starforge.llm.corpus import TEXT
from starforge.sources.files import write_bytes
from starforge.sources.scratch import get_application_folder

# Small enough for a slice's per-character arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_folder(spark)}/library-{uuid.uuid4().hex}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch whole texts into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return batch_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to output columns using ``func``. ``text`` must be non-null."""
    ship_library(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], max_bytes):
                if output_columns := list(func(batch[row_slice])):
                    yield pa.record_batch(output_columns, schema=schema)

    return df.mapInArrow(process_batches, output_ddl)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], return_type: str
) -> Column:
    """Apply ``func`` to batches of ``text`` as an Arrow UDF. It must return one value per text."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in slice_texts(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return text_udf(expr(TEXT))


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return texts as UTF-8 bytes without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()
