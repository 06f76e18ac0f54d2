"""Working tables in the cluster's shared folder, where they outlive any executor."""

from __future__ import annotations

import functools
import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from leadline.sources.files import exists, resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="leadline-"))
    return context.getCheckpointDir()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows on the executors during a block. What is lost is recomputed from its lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark free the shuffle files of the block's queries as they end, unless the user has chosen."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


class Saved(NamedTuple):
    """A working table, and the aggregates that were taken while it was written."""

    rows: DataFrame
    metrics: dict[str, Any]


class Workspace:
    """A new folder for one run's intermediate tables.

    Saving a table cuts its lineage, frees the shuffle files behind it and gives the optimizer its
    real size. The latest version of each table stays, for results that still read from it. Used in
    a `with` block, a workspace also holds those that are opened inside the block, and removes its
    folder at the end.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        parent = _enclosing_folder.get() or f"{shared_folder(spark)}/leadline"
        self._root = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._versions = itertools.count()
        self._paths: dict[str, str] = {}

    def save(
        self, name: str, rows: DataFrame, *, plain: bool = False, **metrics: Column
    ) -> Saved:
        """Write a table and read it back; `metrics` always includes `row_count`.

        Saving under the same name again removes the earlier version once the new one is whole.
        A `plain` table has no dictionaries or statistics: it is larger, but much quicker to write.
        """
        path = f"{self._root}/{name}-{next(self._versions)}"
        seen = Observation()
        aggregates = {"row_count": count("*"), **metrics}
        with _enable_shuffle_cleanup(rows.sparkSession):
            writer = rows.observe(
                seen, *(a.alias(n) for n, a in aggregates.items())
            ).write
            writer.options(**(_PLAIN_PARQUET_OPTIONS if plain else {})).parquet(path)
        if name in self._paths:
            self._remove(self._paths[name])
        self._paths[name] = path
        return Saved(self._spark.read.schema(rows.schema).parquet(path), seen.get)

    def exists(self) -> bool:
        """Whether a table has been saved, and no enclosing block has ended since."""
        return exists(self._spark, self._root)

    def __enter__(self) -> Self:
        self._entered = _enclosing_folder.set(self._root)
        return self

    def __exit__(self, *_: object) -> None:
        _enclosing_folder.reset(self._entered)
        self._remove(self._root)

    def _remove(self, own_path: str) -> None:
        file_system, location = resolve_hadoop_path(self._spark, own_path)
        file_system.delete(location, True)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job or an operator save its result, and then remove the working tables behind it."""

    @functools.wraps(job)
    def run(*arguments: Any, **named: Any) -> DataFrame:
        values = (*arguments, *named.values())
        given = next(
            value for value in values if isinstance(value, SparkSession | DataFrame)
        )
        spark = given if isinstance(given, SparkSession) else given.sparkSession
        result = Workspace(spark, job.__name__)
        with Workspace(spark, "working"):
            return result.save("result", job(*arguments, **named)).rows

    return run
