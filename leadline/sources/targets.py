"""Helpers for resolving job output targets and publishing tables to them."""

from __future__ import annotations

import uuid
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from leadline.sources.counting import log_rows_written
from leadline.sources.files import exists
from leadline.sources.folder import Folder
from leadline.sources.store import Store
from leadline.sources.workspace import Workspace, shared_folder

Location = str | PathLike | None
"""A job's output folder. None means a new folder under the shared folder."""
Target = Location | Store
"""A destination for published tables: a folder or a database."""


def resolve_output_folder(spark: SparkSession, location: Location, label: str) -> str:
    """Return the given folder path, or generate one unique to this run if it is None."""
    if not isinstance(location, Location):
        raise TypeError("this job keeps its output in a folder, not in a database")
    if location is not None:
        return fspath(location).rstrip("/")
    return f"{shared_folder(spark)}/leadline/{label}-{uuid.uuid4().hex}"


def open_target(spark: SparkSession, target: Target, label: str) -> Store:
    """Return the store for a target, defaulting to a new folder unique to this run."""
    if isinstance(target, Location):
        return Folder(resolve_output_folder(spark, target, label))
    return target


def publish_table(df: DataFrame, table: str, target: Target = None) -> DataFrame:
    """Overwrite a table, log its row count, and return the table read back from the target.

    New data is fully staged before an existing table is overwritten, so a failed computation leaves it intact.
    """
    spark = df.sparkSession
    store = open_target(spark, target, table)
    with Workspace(spark, table) as staging:
        # Database stores handle their own staging.
        if isinstance(store, Folder) and exists(spark, store.path(table)):
            df = staging.save("rows", df).rows
        log_rows_written(table, store.replace(df, table))
    return store.read(spark, table, df.schema)
