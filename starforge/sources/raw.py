"""Access to the raw source tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from starforge.functions.dates import timestamp_literal
from starforge.sources.files import list_files, literally
from starforge.sources.schemas import SCHEMAS, validate_schema


class Sources:
    """Raw tables accessed by name, each a ``<name>.parquet`` file or directory under ``folder``.

    If ``events_where`` is set, events are filtered by that SQL predicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        events_where: str | None = None,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.events_where = events_where
        self._given = overrides
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = (
                self._given[name]
                if name in self._given
                else self._read(name, self.path(name))
            )
            should_filter = name == "raw_events" and self.events_where
            self._tables[name] = df.filter(self.events_where) if should_filter else df
        return self._tables[name]

    def path(self, name: str) -> str:
        """Return the storage path of a raw table."""
        return f"{self.folder}/{name}.parquet"

    def replace(self, **tables: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Sources(
            self.spark, self.folder, self.events_where, **{**self._given, **tables}
        )

    def with_events_where(self, condition: str) -> Sources:
        """Return a copy with an additional SQL filter on events."""
        combined_filter = (
            f"({self.events_where}) AND ({condition})"
            if self.events_where
            else condition
        )
        return Sources(self.spark, self.folder, combined_filter, **self._given)

    def event_files(self) -> dict[int, str] | None:
        """Return event file paths keyed by a hash that changes whenever a file's events may have.

        Return None if the events were supplied as a DataFrame.
        """
        if "raw_events" in self._given:
            return None
        fingerprint = xxhash64(
            "path", "length", "modificationTime", lit(self.events_where)
        )
        files = list_files(self.spark, self.path("raw_events"))
        return dict(files.select(fingerprint, "path").collect())

    def with_event_files(self, paths: Collection[str]) -> Sources:
        """Return a copy that reads events only from the given files."""
        if not paths:
            return self.with_events_where("false")
        return self.replace(raw_events=self._read("raw_events", *map(literally, paths)))

    def _read(self, name: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def verify(self, name: str) -> None:
        """Validate a stored table's schema, raising on missing columns or type mismatches.

        Reading with the declared schema alone would silently fill missing columns with nulls.
        """
        actual_schema = self.spark.read.parquet(self.path(name)).schema
        validate_schema(name, actual_schema, SCHEMAS[name], allow_extra=True)


class Delivery(NamedTuple):
    """An incremental event batch, with its new events and all events received so far."""

    number: int
    arrived: Sources
    visible: Sources


def deliveries(sources: Sources, cutoffs: Sequence[datetime]) -> Iterator[Delivery]:
    """Split events into batches at each ``received_at`` cutoff; the last has no upper bound."""
    previous_filter = "false"
    cutoff_filters = [
        f"received_at < {timestamp_literal(cutoff)}" for cutoff in sorted(cutoffs)
    ]
    for batch_number, cumulative_filter in enumerate(
        [*cutoff_filters, "true"], start=1
    ):
        batch_sources = sources.with_events_where(
            f"{cumulative_filter} AND NOT {previous_filter}"
        )
        yield Delivery(
            batch_number, batch_sources, sources.with_events_where(cumulative_filter)
        )
        previous_filter = cumulative_filter
