"""Helpers for metadata files and managed directories on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for ``path``. PySpark has no public API for these."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Local checksums are stored in a sidecar file that cannot be renamed atomically with the data.
    is_local = fs.getUri().getScheme() == "file"
    return fs.getRawFileSystem() if is_local else fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of each data file in a table."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.drop("content")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate subdirectories of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().toString() for entry in entries if entry.isDirectory()]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, note: Any) -> None:
    """Write JSON metadata via a temp file and rename, so an interruption keeps the old value."""
    temp_path = f"{path}.draft"
    write_bytes(spark, temp_path, json.dumps(note).encode())
    (fs, source), (_, target) = _get_fs_and_path(spark, temp_path), _get_fs_and_path(
        spark, path
    )
    if fs.getUri().getScheme() == "file":
        if not fs.rename(source, target):
            raise OSError(f"could not rename {temp_path}")
        return
    # On non-local file systems, only the FileContext API can rename over an existing file.
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(source, target, options)


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read JSON metadata, returning None if the file is missing and raising if it is corrupt."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A new directory with a random name. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
