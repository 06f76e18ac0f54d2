"""TOML deployment configuration: settings, table locations and manually maintained lookup tables."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

from leadline.settings import LoadRule, Settings, Workflow
from leadline.sources.database import Database
from leadline.sources.folder import Folder
from leadline.sources.schemas import TRACKER_SCHEMAS
from leadline.sources.store import Store
from leadline.sources.tracker import Tracker

StoreLocation = str | Mapping[str, Any]
"""A folder path, a JDBC URL, or a TOML table with the fields of a `Database`."""


@dataclass(frozen=True)
class Configuration:
    """The sections of the config file. Unknown sections or settings raise an error."""

    source: StoreLocation | None = None
    target: StoreLocation | None = None
    table_sources: Mapping[str, StoreLocation] = field(default_factory=dict)
    """Per-table overrides of `source`. For example, the calendar is often stored in the warehouse."""
    settings: Mapping[str, Any] = field(default_factory=dict)
    fail_list: list[str] | None = None
    component_teams: Mapping[str, str] | None = None

    @classmethod
    def load(cls, path: str | Path) -> Configuration:
        """Read a configuration file."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def to_settings(self) -> Settings:
        """Build `Settings`, overriding the defaults with the configured values."""
        values = dict(self.settings)
        if "workflow" in values:
            values["workflow"] = Workflow(**values["workflow"])
        if "excluded_types" in values:
            values["excluded_types"] = tuple(values["excluded_types"])
        for name in values.keys() & {"workload_rules", "five_type_rules"}:
            values[name] = tuple(LoadRule(**rule) for rule in values[name])
        return Settings(**values)

    def to_tracker(self, spark: SparkSession) -> Tracker:
        """Build a `Tracker` for the source, applying per-table overrides and tables defined inline."""
        if self.source is None:
            raise ValueError("no source is configured")
        tables = {
            name: open_store(location) for name, location in self.table_sources.items()
        }
        inline_tables = {}
        if self.fail_list is not None:
            inline_tables["fail_list"] = {"key": self.fail_list}
        if self.component_teams is not None:
            teams = self.component_teams
            inline_tables["component_teams"] = {
                "component": list(teams),
                "team": list(teams.values()),
            }
        for name, columns in inline_tables.items():
            tables[name] = spark.createDataFrame(
                pa.table(columns), TRACKER_SCHEMAS[name]
            )
        return Tracker(spark, open_store(self.source), **tables)


def open_store(location: StoreLocation) -> Store:
    """Return the `Folder` or `Database` for a location.

    A database's `options_from_env` maps JDBC options to the environment variables that hold them,
    which keeps passwords out of the config file.
    """
    if isinstance(location, str):
        return Database(location) if location.startswith("jdbc:") else Folder(location)
    fields = dict(location)
    secrets = {
        option: os.environ[env_var]
        for option, env_var in fields.pop("options_from_env", {}).items()
    }
    options = {
        option: str(value) for option, value in fields.pop("options", {}).items()
    }
    return Database(options=options | secrets, **fields)
