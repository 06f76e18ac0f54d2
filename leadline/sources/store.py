"""The table storage interface used by jobs."""

from __future__ import annotations

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9_]*\.)?[A-Za-z][A-Za-z0-9_]*")


class Store(Protocol):
    """A table storage backend, such as a folder or a database."""

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table with the given schema."""

    def replace(self, rows: DataFrame, table: str) -> int:
        """Overwrite the table's schema and data, and return the number of rows written."""


def validate_table_name(name: str) -> str:
    """Reject anything but `table` or `schema.table`, since names are interpolated into paths and SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name
