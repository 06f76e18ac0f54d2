"""Helpers for building small trackers from inline test data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadline import Tracker
from leadline.sources.schemas import TRACKER_SCHEMAS

TimestampLike = str | datetime | None

LOOKUP_TABLES = {
    "components": [
        {"id": 1, "name": "Platform"},
        {"id": 2, "name": "Shops"},
        {"id": 3, "name": "Markets"},
        {"id": 4, "name": "Misc"},
    ],
    "component_teams": [
        {"component": "Platform", "team": "core"},
        {"component": "Shops", "team": "sales"},
        {"component": "Markets", "team": "sales"},
    ],
}


def at(moment: TimestampLike) -> datetime | None:
    """Parse a string such as '2024-01-06 12:00' as a UTC timestamp; return other values unchanged."""
    return (
        datetime.fromisoformat(moment).replace(tzinfo=UTC)
        if isinstance(moment, str)
        else moment
    )


def make_issue(
    number: int,
    created: TimestampLike = "2024-01-01",
    done: TimestampLike = None,
    **overrides: object,
) -> dict:
    """Build an issue row, by default an in-scope task of the sales team."""
    project = overrides.get("project_key", "BC")
    defaults = {
        "id": number,
        "key": f"{project}-{number}",
        "project_key": project,
        "issue_type": "Задача",
        "status": "Done" if done else "In Progress",
        "summary": f"Issue {number}",
        "components": [2],
    }
    return {**defaults, "created": at(created), "done": at(done), **overrides}


def make_change(
    number: int,
    from_value: str | None,
    to_value: str | None,
    created: TimestampLike,
    field: str | None = "status",
    loaded: TimestampLike = None,
) -> dict:
    """Build a changelog row. The load time `loaded` defaults to `created`."""
    return {
        "issue_id": number,
        "field_id": field,
        "from_string": from_value,
        "to_string": to_value,
        "created": at(created),
        "loaded_at": at(loaded or created or "2024-01-01"),
    }


def make_message(
    seq: int, number: int | None, op: str | None = "upsert", **fields: object
) -> dict:
    """Build a row of the issue update feed."""
    return {
        "seq": seq,
        "op": op,
        "changed_at": at("2024-03-02"),
        "id": number,
        **fields,
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named tracker table's schema; missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(TRACKER_SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, spread over several partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_tracker(spark: SparkSession, **tables: Sequence[dict]) -> Tracker:
    """Create an in-memory tracker with the default lookup tables; other omitted tables are empty."""
    return Tracker(spark, _InMemoryStore({**LOOKUP_TABLES, **tables}))


def write_tracker(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all tracker tables to a folder as Parquet; omitted tables are empty."""
    for name in TRACKER_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class _InMemoryStore:
    def __init__(self, tables: dict[str, Sequence[dict]]) -> None:
        self._tables = tables

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return spark.createDataFrame(
            make_arrow_table(table, self._tables.get(table, [])), schema
        )
