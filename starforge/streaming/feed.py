"""Structured Streaming file source for events."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starforge.sources.files import literally
from starforge.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet file or folder in place as a stream of events."""
    schema = SCHEMAS["raw_events"]
    path = str(path).rstrip("/")
    files = map(unquote, spark.read.schema(schema).parquet(path).inputFiles())
    # Spark 4.1 reads files with glob characters in their names repeatedly if they share a batch.
    if any(file != literally(file) for file in files):
        files_per_batch = 1
    reader = spark.readStream.schema(schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    parent, separator, name = path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all new files, checkpoint the progress, and stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
