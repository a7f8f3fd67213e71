"""Persistent journal of a build's inputs and progress."""

from datetime import date

from starforge.operators.audit import LoadMetadata
from starforge.plans.calendar import Period
from starforge.plans.models import Models
from starforge.sources.files import qualify_path, read_metadata, write_metadata
from starforge.sources.raw import Sources
from starforge.sources.tables import IncompleteTable
from starforge.warehouse.store import Warehouse


class BuildJournal:
    """Tracks a warehouse's build and run numbers, and which run completed each table.

    A resumed build keeps its number, so tables from older builds never count as completed.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._latest = self._read("build") or {"build": 0, "run": 0}

    @property
    def build_no(self) -> int:
        """The latest build number, or 0 if no build has started."""
        return self._latest["build"]

    def begin(self, models: Models, stamp: LoadMetadata, resume: bool) -> LoadMetadata:
        """Start another run of the latest build, or the first run of a new one.

        Returns the load metadata for writes. A resumed build keeps its original load number and ID.
        """
        if not (resume and self.build_no):
            load = {"load_no": stamp.load_no, "load_id": stamp.load_id}
            self._latest = {"build": self.build_no + 1, "run": 0, "load": load}
        self._latest["run"] += 1
        self._latest |= {
            "sources": qualify_path(self.warehouse.spark, models.sources.folder),
            "events_where": models.sources.events_where,
            "calendar": [str(models.calendar.first_day), str(models.calendar.last_day)],
        }
        write_metadata(self.warehouse.spark, self._path("build"), self._latest)
        return LoadMetadata(at=stamp.at, by=stamp.by, **self._latest["load"])

    def record(self, step: str) -> None:
        """Mark a step as completed by the current run."""
        entry = {"build": self.build_no, "run": self._latest["run"]}
        write_metadata(self.warehouse.spark, self._path(step), entry)

    def written_by_run(self, table_name: str) -> int | None:
        """Return which run of the latest build completed the table, or None if none has."""
        entry = self._read(table_name)
        if (
            entry
            and entry["build"] == self.build_no
            and self.warehouse.table(table_name).is_complete()
        ):
            return entry["run"]
        return None

    def models(self) -> Models:
        """Recreate the models from the latest build's raw sources and calendar."""
        if not self.build_no:
            raise IncompleteTable(f"no warehouse was built in {self.warehouse.folder}")
        latest = self._latest
        sources = Sources(
            self.warehouse.spark, latest["sources"], latest["events_where"]
        )
        return Models(sources, Period(*map(date.fromisoformat, latest["calendar"])))

    def _read(self, step: str) -> dict | None:
        return read_metadata(self.warehouse.spark, self._path(step))

    def _path(self, step: str) -> str:
        return f"{self.warehouse.folder}/_journal/{step}.json"
