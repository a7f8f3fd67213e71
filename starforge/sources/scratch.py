"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.files import ManagedFolder

# Disabling dictionary encoding speeds up writes and keeps file size closer to in-memory size.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# For wide tables that are never broadcast. The lowest compression level is the fastest to write.
COMPRESSED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), which is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, which is deleted when the application exits."""
    parent = get_checkpoint_folder(spark)
    if parent not in _application_folders:
        folder = ManagedFolder(spark, parent, "starforge")
        folder.remove_on_exit()
        _application_folders[parent] = folder.path
    return _application_folders[parent]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, valid until the ``scratch_scope`` or the application exits."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit so that they do not accumulate across loads."""
    folder = ManagedFolder(spark, get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning, and joins get accurate size estimates. Avoid ``compact`` for tables that might
    be broadcast, because the compressed files are far smaller than the data in memory.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(
        **TEMP_WRITE_OPTIONS, **(COMPRESSED_WRITE_OPTIONS if compact else {})
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
