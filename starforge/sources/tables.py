"""Plain Parquet tables with full and partition-level overwrites that are safe to retry.

A table is an ordinary Parquet folder that any tool can read. Concurrent writers are not supported,
and external readers may see a mix of old and new partitions during a write.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starforge.concurrency import run_concurrently
from starforge.functions.text import quoted
from starforge.operators.rows import union_all
from starforge.sources.files import ManagedFolder, read_metadata, write_metadata
from starforge.sources.schemas import SchemaDifference, SchemaMismatch, validate_schema
from starforge.sources.scratch import COMPRESSED_WRITE_OPTIONS

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Optional column that assigns each row a zero-based output file number in a rewrite. Not persisted.
FILE_NUMBER_COLUMN = "_file_number"
# Limits on the rows that a task sorts without a shuffle, and on the number of such tasks.
_FEWEST_TASK_ROWS = 50_000
_MOST_TASK_ROWS = 1_000_000
_MAX_PARTITION_BINS = 128

WriteTransform = Callable[[DataFrame], DataFrame]


class IncompleteTable(RuntimeError):
    """Raised when a table is missing or its last write did not finish."""


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: a derived partition column and the sort order within partitions."""

    partition: str
    partition_value: str
    cluster_by: tuple[str, ...] = ()

    @property
    def partition_name(self) -> str:
        """SQL expression for a row's partition name."""
        return f"coalesce(CAST({self.partition} AS STRING), '{NULL_PARTITION}')"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the derived partition column."""
        return rows.withColumn(self.partition, expr(self.partition_value))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort for writing. Range partitioning splits large partitions across tasks."""
        sort_cols = (self.partition, *self.cluster_by)
        if FILE_NUMBER_COLUMN not in rows.columns:
            return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        (max_file_number,) = rows.selectExpr(
            f"coalesce(max({FILE_NUMBER_COLUMN}), 0)"
        ).first()
        repartitioned_df = rows.repartitionById(max_file_number + 1, FILE_NUMBER_COLUMN)
        return repartitioned_df.drop(FILE_NUMBER_COLUMN).sortWithinPartitions(
            *sort_cols
        )

    def group(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that each task handles few partitions and large ones span several tasks."""
        return rows.hint("rebalance", self.partition)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition names, one per partition folder that Spark lists."""
        return {
            name
            for (name,) in rows.selectExpr(self.partition_name).distinct().collect()
        }

    def within(self, rows: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter to the given partitions. Partition pruning applies when reading a stored table."""
        if not partitions:
            return rows.limit(0)
        return rows.filter(
            f"{self.partition_name} IN ({', '.join(map(quoted, partitions))})"
        )


@dataclass(frozen=True)
class _BinPackedLayout(Layout):
    """A layout that minimizes shuffling for data already partitioned on disk.

    Each bin in ``bundles`` is read and sorted by one task. The ``others`` are range-partitioned.
    """

    bundles: tuple[list[str], ...] = ()
    others: frozenset[str] = frozenset()

    def arrange(self, rows: DataFrame) -> DataFrame:
        sort_cols = (self.partition, *self.cluster_by)
        dfs = [
            self.within(rows, partition_bin).coalesce(1)
            for partition_bin in self.bundles
        ]
        if self.others:
            dfs.append(self.within(rows, self.others).repartitionByRange(*sort_cols))
        # Spark runs a union of only single-partition inputs as one task. An empty scan prevents that.
        return union_all([*dfs, self.within(rows, [""])]).sortWithinPartitions(
            *sort_cols
        )


def _bin_pack_partitions(
    layout: Layout, row_counts: Mapping[str, int], parallelism: int
) -> Layout:
    """Pack partitions that fit in a single task into bins balanced by row count."""
    target_size = min(
        max(sum(row_counts.values()) // parallelism + 1, _FEWEST_TASK_ROWS),
        _MOST_TASK_ROWS,
    )
    candidates = sorted(
        (name for name in row_counts if row_counts[name] <= target_size),
        key=row_counts.get,
        reverse=True,
    )
    num_bins = min(
        sum(row_counts[name] for name in candidates) // target_size + 1,
        len(candidates),
        _MAX_PARTITION_BINS,
    )
    bins = tuple([] for _ in range(num_bins))
    bin_sizes = [0] * num_bins
    for name in candidates:
        smallest_bin = bin_sizes.index(min(bin_sizes))
        if bin_sizes[smallest_bin] < target_size:
            bins[smallest_bin].append(name)
            bin_sizes[smallest_bin] += row_counts[name]
    unassigned = frozenset(row_counts).difference(*bins)
    return _BinPackedLayout(**vars(layout), bundles=bins, others=unassigned)


class Table:
    """A Parquet table at ``folder/name``, with an optional layout and schema contract.

    After each write, the schema is saved to a metadata file next to the data. This file marks the
    table as complete and preserves column tags and types even when the table is empty. A load can
    also save its ``progress`` there, which is committed atomically with the data. The optional
    ``screen`` transform is applied to all rows before they are staged or written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        layout: Layout | None = None,
        contract: StructType | None = None,
        screen: WriteTransform | None = None,
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self.contract = contract
        self.screen = screen
        self.path = f"{folder}/{name}"
        self.staging = f"{folder}/_staging/{name}"
        self._note = f"{self.path}/_table.json"
        self._pending_note = f"{self.staging}/pending.json"

    def is_complete(self) -> bool:
        """Return whether the table exists and its last write finished."""
        return not self._pending() and read_metadata(self.spark, self._note) is not None

    def read(self) -> DataFrame:
        """Read the table, including its partition column if it has one."""
        pending = self._pending()
        metadata = read_metadata(self.spark, self._note)
        if pending and pending["partitions"] is None:
            return self._staged_rows(pending)
        if pending or metadata is None:
            raise IncompleteTable(
                f"{self.path} is missing or half written; run its job again"
            )
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.path
        )

    def progress(self) -> dict:
        """Return the progress saved by the last completed load, or an empty dict if there is none."""
        return (read_metadata(self.spark, self._note) or {}).get("progress", {})

    def overwrite(self, rows: DataFrame, progress: dict | None = None) -> None:
        """Overwrite the table and its progress. If computing the rows fails, neither changes."""
        if self._pending() or self.is_complete():
            self.rewrite(rows, progress=progress or {})
            return
        rows = self._admit(rows)
        _overwrite(self.path, rows, self.layout, "static")
        self._finish(rows, progress or {})

    def append(self, rows: DataFrame, replace_partitions: bool = False) -> None:
        """Append rows to their partitions, or overwrite those partitions, without a shuffle."""
        self.recover()
        rows = self._admit(rows)
        writer = rows.write.partitionBy(self.layout.partition)
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite" if replace_partitions else "append").parquet(self.path)
        self._finish(rows, self.progress())

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        progress: dict | None = None,
        *,
        grouped: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with rows that may be derived from it.

        The rows are written to a staging folder first. A failure during staging leaves the table
        unchanged; after a later failure, ``recover`` completes the write from the staged data.

        Set ``grouped`` when each task holds rows from few partitions, as in a table scan. The rows
        are then staged by partition, and only partitions too large for one task are shuffled.
        """
        rows = self._admit(rows)
        if partitions is not None and not partitions:
            if progress is not None:
                self._finish(self.read(), progress)
            return
        staging_folder = ManagedFolder(self.spark, self.staging, "rows")
        grouped = grouped and partitions is not None
        writer = rows.write.options(**COMPRESSED_WRITE_OPTIONS).mode("append")
        try:
            (writer.partitionBy(self.layout.partition) if grouped else writer).parquet(
                staging_folder.path
            )
        except Exception:
            staging_folder.remove()
            raise
        pending = {
            "folder": staging_folder.path.rsplit("/", 1)[1],
            "schema": rows.schema.jsonValue(),
            "partitions": None if partitions is None else sorted(partitions),
            "grouped": grouped,
            "progress": self.progress() if progress is None else progress,
        }
        write_metadata(self.spark, self._pending_note, pending)
        self.recover()
        staging_folder.remove()

    def recover(self) -> None:
        """Complete a rewrite that was staged but not fully committed. Loads call this first."""
        pending = self._pending()
        if not pending:
            return
        rows = self._staged_rows(pending)
        if pending["partitions"] is None:
            _overwrite(self.path, rows, self.layout, "static")
        else:
            self._write_partitions(
                rows, set(pending["partitions"]), pending.get("grouped", False)
            )
        self._finish(rows.drop(FILE_NUMBER_COLUMN), pending["progress"])
        write_metadata(self.spark, self._pending_note, None)

    def _pending(self) -> dict | None:
        return read_metadata(self.spark, self._pending_note)

    def _staged_rows(self, pending: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(pending["schema"]))
        return reader.parquet(f"{self.staging}/{pending['folder']}")

    def _admit(self, rows: DataFrame) -> DataFrame:
        if self.contract is not None:
            validate_schema(self.name, rows.schema, self.contract)
        if self.screen is not None:
            rows = self.screen(rows)
        if self.layout is None:
            return rows
        if missing_cols := [
            name for name in self.layout.cluster_by if name not in rows.columns
        ]:
            raise SchemaMismatch(
                self.name, [SchemaDifference("missing_column", c) for c in missing_cols]
            )
        return self.layout.assign(rows)

    def _finish(self, rows: DataFrame, progress: dict) -> None:
        metadata = {"schema": rows.schema.jsonValue(), "progress": progress}
        write_metadata(self.spark, self._note, metadata)

    def _write_partitions(
        self, rows: DataFrame, partitions: set[str], grouped: bool
    ) -> None:
        layout = self.layout
        partition_col = self.layout.partition
        counts_df = (
            rows.groupBy(partition_col)
            .count()
            .selectExpr(layout.partition_name, "count")
        )
        row_counts = dict(counts_df.collect())
        if grouped:
            layout = _bin_pack_partitions(
                layout, row_counts, self.spark.sparkContext.defaultParallelism
            )
        _overwrite(self.path, rows, layout, "dynamic")

        # Dynamic overwrite skips partitions that no longer have rows, so truncate them explicitly.
        def truncate_partition(name: str) -> None:
            empty_df = rows.drop(partition_col, FILE_NUMBER_COLUMN).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{partition_col}={name}"
            )

        run_concurrently(self.spark, truncate_partition, partitions - row_counts.keys())


def _overwrite(path: str, rows: DataFrame, layout: Layout | None, mode: str) -> None:
    """Overwrite the whole folder (static mode) or only the partitions in ``rows`` (dynamic mode)."""
    writer = rows.write
    if layout:
        writer = (
            layout.arrange(rows)
            .write.options(**COMPRESSED_WRITE_OPTIONS)
            .partitionBy(layout.partition)
        )
    writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(path)
