"""The canonical sort order of an issue's changes, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

CHANGE_ORDER = ("created", "from_string", "to_string")
"""Ascending, nulls last. The from/to values break ties because the changelog has no sequence number."""


def sort_key(*col_names: str) -> Column:
    """Combine columns into a struct that sorts ascending with nulls last.

    Each column keeps its name as a struct field, so `max(sort_key(...))` holds the last row's values.
    """
    fields = (f"`{name}` is null as `no_{name}`, `{name}`" for name in col_names)
    return expr(f"struct({', '.join(fields)})")


def change_key() -> Column:
    """Return a struct that sorts changes by `CHANGE_ORDER`."""
    return sort_key(*CHANGE_ORDER)
