"""Access to the issue tracker's source tables, each read with its declared schema."""

from __future__ import annotations

from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.database import Database
from leadline.sources.folder import Folder
from leadline.sources.schemas import TRACKER_SCHEMAS
from leadline.sources.store import Store
from leadline.sources.workspace import Workspace


def _table(name: str, description: str) -> property:
    return property(lambda tracker: tracker.table(name), doc=description)


class Tracker:
    """Loads each table lazily and only once, so that a run sees a consistent file listing.

    Database tables are snapshotted to the shared folder. The database is therefore queried once, and
    every pass and task retry reads the same snapshot.

    Keyword arguments override individual tables with a DataFrame or another store. Jobs assume that
    `issues.id`, `issues.key` and the first column of every lookup table except `fail_list` are unique.
    """

    issues = _table("issues", "The present state of each issue, epics included.")
    changelog = _table(
        "changelog", "One row per delivered change of a field; rows may repeat."
    )
    issue_updates = _table("issue_updates", "The raw feed of whole issue rows.")
    users = _table("tracker_users", "Accounts and their display names.")
    fail_list = _table(
        "fail_list", "Keys of the issues that people listed as failures."
    )
    components = _table("components", "Product areas; several ids may share a name.")
    component_teams = _table(
        "component_teams", "The team that owns each component name."
    )
    sprint_dates = _table("sprint_dates", "The first and last day of each sprint.")
    calendar = _table("work_calendar", "Working and non-working days.")

    def __init__(
        self,
        spark: SparkSession,
        store: Store | None = None,
        **tables: DataFrame | Store,
    ):
        if unknown_tables := tables.keys() - TRACKER_SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        self.spark = spark
        self._store = store
        self._tables = tables
        self._fetched: dict[tuple[str, str], tuple[Workspace, DataFrame]] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tracker:
        """Create a tracker from a folder path or store. An existing tracker is returned unchanged."""
        if isinstance(source, Tracker):
            return source
        return cls(
            spark,
            Folder(fspath(source)) if isinstance(source, str | PathLike) else source,
        )

    def table(self, name: str, predicate: str = "true") -> DataFrame:
        """Read a table by its physical name, filtered by a SQL predicate."""
        source = self._tables.get(name, self._store)
        if source is None:
            raise KeyError(
                f"the table {name} was not given, and there is no store to read"
            )
        if isinstance(source, Database):
            return self._fetch(source, name, predicate)
        if not isinstance(source, DataFrame):
            self._tables[name] = source.read(self.spark, name, TRACKER_SCHEMAS[name])
        return self._tables[name].where(predicate)

    def status_log(self) -> DataFrame:
        """Return the changelog's status rows without `loaded_at`. The filter is pushed down to databases."""
        return self.table("changelog", "field_id = 'status'").drop("loaded_at")

    def with_tables(self, **tables: DataFrame) -> Tracker:
        """Return a copy of this tracker with the given tables overridden."""
        new_tracker = Tracker(self.spark, self._store, **{**self._tables, **tables})
        new_tracker._fetched = self._fetched
        return new_tracker

    def _fetch(self, database: Database, name: str, predicate: str) -> DataFrame:
        workspace, df = self._fetched.get((name, predicate), (None, None))
        if workspace is None or not workspace.exists():
            workspace = Workspace(self.spark, name)
            df = database.fetch(
                self.spark, name, TRACKER_SCHEMAS[name], workspace, predicate
            )
            self._fetched[name, predicate] = workspace, df
        return df


Source = str | PathLike | Store | Tracker
"""A job's input: a folder of Parquet tables, a store, or an existing tracker."""
