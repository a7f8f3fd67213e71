"""Log-structured tables for updates that span all keys and cannot be isolated by partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starforge.sources.scratch import materialize
from starforge.sources.tables import Layout, WriteTransform, Table

RUN_COLUMN = "run"


class RunTable(Table):
    """A merge-on-read table that appends changed rows as a new run instead of updating in place.

    ``combine`` merges rows from several runs into the current records. The ``run`` column numbers
    the runs from oldest to newest. A new run is compacted with preceding runs up to twice its size,
    so the run count stays logarithmic and a small batch does not rewrite the large runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        cluster_by: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        screen: WriteTransform | None = None,
    ):
        super().__init__(
            spark,
            folder,
            name,
            Layout(RUN_COLUMN, RUN_COLUMN, tuple(cluster_by)),
            screen=screen,
        )
        self.combine = combine

    def current(self) -> DataFrame:
        """Return the current records, merged across all runs."""
        stored_df = self.read()
        return (self.combine(stored_df) if len(self._sizes()) > 1 else stored_df).drop(
            RUN_COLUMN
        )

    def add(self, df: DataFrame) -> None:
        """Write a batch as the newest run. Rows within the batch must already be combined."""
        self.recover()
        run_sizes = self._sizes()
        new_run_id = len(run_sizes)
        df = materialize(df).withColumn(RUN_COLUMN, lit(new_run_id))
        row_count = df.count()
        if not self.is_complete():
            self.overwrite(df, {"runs": [row_count]})
        elif row_count:
            while run_sizes and run_sizes[-1] <= 2 * row_count:
                row_count += run_sizes.pop()
            if len(run_sizes) < new_run_id:
                df = self.combine(
                    self.read()
                    .filter(f"{RUN_COLUMN} >= {len(run_sizes)}")
                    .unionByName(df)
                )
            partitions = [
                str(run_id)
                for run_id in range(len(run_sizes), max(new_run_id, len(run_sizes) + 1))
            ]
            self.rewrite(
                df.withColumn(RUN_COLUMN, lit(len(run_sizes))),
                partitions,
                {"runs": [*run_sizes, row_count]},
            )

    def consolidate(self) -> None:
        """Compact all runs into one so that the files contain only the current records."""
        self.recover()
        if len(run_sizes := self._sizes()) > 1:
            self.overwrite(
                self.current().withColumn(RUN_COLUMN, lit(0)),
                {"runs": [sum(run_sizes)]},
            )

    def _sizes(self) -> list[int]:
        return self.progress().get("runs", [])
