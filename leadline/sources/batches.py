"""Parquet tables written in numbered batches, for incremental and streaming jobs.

A batch writes only to directories tagged with its batch ID and reads only the output of earlier
batches, so retrying it after a failure is idempotent. It writes only the changed rows, not the
whole table. Each table supports one writer at a time.

Tables used for issue lookups are sorted by ID and written with small Parquet pages, so that a
lookup skips all files, row groups and pages that do not contain the requested IDs.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import BooleanType, StructType

from leadline.functions.times import utc_month
from leadline.operators.joins import (
    prefilter_by_keys,
    deduplicate_by_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from leadline.sources.counting import write_and_count
from leadline.sources.files import glob_paths
from leadline.sources.schemas import LONG, TEXT, build_schema

_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "128",
    "parquet.page.size.row.check.min": "128",
}
_MAX_RANGES = 128
_ALL_BATCHES = range(2**63 - 1)


class UpsertTable:
    """A merge-on-read table in which a batch replaces all rows for the keys it contains.

    `full/batch=N` holds a full snapshot as of batch N, and `delta/batch=N` holds the changes from a
    later batch. A directory is visible only once it has a `_SUCCESS` marker, so batches commit
    atomically. After `max_deltas` deltas, the next batch compacts the table into a new snapshot;
    directories older than the last two snapshots are then no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_deltas: int = 32,
        order: Sequence[str] = (),
    ) -> None:
        self._order = list(order)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._max_deltas = max_deltas

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._complete("full") + self._complete("delta"))

    def read(
        self,
        before: float = inf,
        only: DataFrame | None = None,
        around: DataFrame | None = None,
        boxes: Sequence[Row] | None = None,
    ) -> DataFrame:
        """Read the table as of the last batch with an ID below `before`.

        `only` filters rows with a semi join, and its columns must be immutable for a given key. It is
        applied before versions are resolved, so a lookup shuffles only the matching rows. If it consists
        of the leading ID column of the table's `order`, predicate pushdown also skips most other data.
        Callers that already ran `compute_key_ranges` on those IDs can pass the result as `boxes`.

        `around` may contain any columns. It is an approximate filter (see `prefilter_by_keys`) that
        drops most non-matching rows before any shuffle, so an exact join must follow.
        """
        return self._read(*self._current(before), only, around, boxes)

    def read_since(self, batch: int) -> DataFrame:
        """Read the current rows written after `batch`, or all rows if a snapshot was written since."""
        snapshot_id, delta_ids = self._current(inf)
        if snapshot_id is None or snapshot_id > batch:
            return self._read(snapshot_id, delta_ids)
        new_ids = [delta_id for delta_id in delta_ids if delta_id > batch]
        return (
            self._newest(self._changes(new_ids), new_ids)
            if new_ids
            else _create_empty_df(self._spark, self._schema)
        )

    def upsert(
        self, batch: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> int:
        """Replace the rows of every key in `rows` or `cleared`; return the number of rows written."""
        changes = rows.select(*self._schema.names, lit(True).alias("present"))
        if cleared is not None:
            tombstones = cleared.select(*self._keys, lit(False).alias("present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        snapshot_id, delta_ids = self._current(batch)
        if snapshot_id is None:
            return self.replace(batch, rows)
        if len(delta_ids) < self._max_deltas:
            return self._write("delta", batch, changes)
        unchanged = null_safe_anti_join(
            self._read(snapshot_id, delta_ids), self._keys_of(changes), self._keys
        )
        return self.replace(batch, rows.select(*self._schema.names).union(unchanged))

    def replace(self, batch: int, rows: DataFrame) -> int:
        """Write `rows` as a full snapshot for this batch; return the number of rows written."""
        return self._write("full", batch, rows.select(*self._schema.names))

    def _complete(self, kind: str) -> list[int]:
        markers = glob_paths(self._spark, f"{self._path}/{kind}", "batch=*/_SUCCESS")
        return [
            int(re.search(r"batch=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        ]

    def _current(self, before: float) -> tuple[int | None, list[int]]:
        snapshot_id = max(
            (batch for batch in self._complete("full") if batch < before), default=None
        )
        if snapshot_id is None:
            return None, []
        return snapshot_id, [
            batch for batch in self._complete("delta") if snapshot_id < batch < before
        ]

    def _read(
        self,
        snapshot_id: int | None,
        delta_ids: list[int],
        only: DataFrame | None = None,
        around: DataFrame | None = None,
        boxes: Sequence[Row] | None = None,
    ) -> DataFrame:
        if snapshot_id is None:
            return _create_empty_df(self._spark, self._schema)
        is_sort_key_lookup = only is not None and only.columns == self._order[:1]
        pushdown_filter = (
            build_pushdown_filter(only, boxes) if is_sort_key_lookup else lit(True)
        )

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            if only is None:
                return rows
            return (
                rows.where(pushdown_filter)
                .join(only, only.columns, "semi")
                .select(*rows.columns)
            )

        def apply_prefilter(rows: DataFrame) -> DataFrame:
            return (
                rows
                if around is None
                else prefilter_by_keys(rows, around).select(*rows.columns)
            )

        snapshot = self._spark.read.schema(self._schema).parquet(
            f"{self._path}/full/batch={snapshot_id}"
        )
        snapshot = apply_prefilter(apply_key_filter(snapshot))
        if not delta_ids:
            return snapshot
        changes = apply_key_filter(self._changes(delta_ids))
        unchanged = null_safe_anti_join(snapshot, self._keys_of(changes), self._keys)
        return unchanged.union(apply_prefilter(self._newest(changes, delta_ids)))

    def _changes(self, delta_ids: list[int]) -> DataFrame:
        delta_dir = f"{self._path}/delta"
        schema = StructType(
            [*self._schema, *build_schema(present=BooleanType(), batch=LONG)]
        )
        reader = self._spark.read.schema(schema).option("basePath", delta_dir)
        return reader.parquet(*(f"{delta_dir}/batch={batch}" for batch in delta_ids))

    def _newest(self, changes: DataFrame, delta_ids: list[int]) -> DataFrame:
        if len(delta_ids) > 1:
            latest_versions = changes.groupBy(*self._keys).agg(
                F.max("batch").alias("batch")
            )
            changes = null_safe_semi_join(
                changes, latest_versions, latest_versions.columns
            )
        return changes.where("present").select(*self._schema.names)

    def _keys_of(self, changes: DataFrame) -> DataFrame:
        return changes.select(*self._keys).distinct()

    def _write(self, kind: str, batch: int, rows: DataFrame) -> int:
        if batch < max(self.batches(), default=batch):
            raise ValueError(
                f"{self._path} is already past batch {batch}; was a checkpoint lost?"
            )
        batch_dir = f"{self._path}/{kind}/batch={batch}"
        rows, options = (
            (rows.orderBy(*self._order), _SMALL_PAGE_OPTIONS)
            if self._order
            else (rows, {})
        )
        return write_and_count(
            rows, lambda df: df.write.options(**options).parquet(batch_dir, "overwrite")
        )


class MonthlyLog:
    """An append-only table partitioned as `month=YYYY-MM/batch=N`, by the month of `created`.

    A batch mostly contains recent changes, so looking up adjacent changes scans only a few monthly
    partitions, regardless of the log's size. Within a partition, rows are sorted by their first column.

    Every `merge_every` batches are compacted into a run stored next to the log, and every `merge_every`
    runs into a longer one, so the number of files read grows logarithmically with the batch count.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge_every: int = 32
    ) -> None:
        if merge_every < 2:
            raise ValueError(f"a run needs at least two batches, not {merge_every}")
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge_every = merge_every

    def append(
        self,
        batch: int,
        rows: DataFrame,
        in_ranges: bool = False,
        distinct: bool = False,
    ) -> None:
        """Append a batch's rows, overwriting the output of any earlier attempt at the same batch.

        Set `in_ranges` to skip the shuffle if the rows are already range-partitioned by month and
        first column. Set `distinct` to deduplicate rows within the batch.
        """
        # Spark would optimize a literal out of the sort order, then sort by the partition columns alone.
        batch_col = explode(lit([batch])).alias("batch")
        batch_df = rows.select(*self._schema.names, batch_col)
        writer = self._writer(batch_df, "batch", in_ranges=in_ranges, distinct=distinct)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )

        # Compact only earlier batches, since they will no longer be retried.
        run_length = self._merge_every
        while batch > 0 and batch % run_length == 0:
            run = range(batch - run_length, batch)
            if self._runs(run) != [run]:
                writer = self._writer(self.read(batches=run)).option(
                    "partitionOverwriteMode", "static"
                )
                writer.parquet(self._folder_of(run), mode="overwrite")
            run_length *= self._merge_every

    def read(
        self, months: Collection[str] | None = None, batches: range = _ALL_BATCHES
    ) -> DataFrame:
        """Read the given months and batches, or the whole log by default."""

        def list_month_dirs(parent: str) -> list[str]:
            paths = glob_paths(self._spark, parent, "month=*")
            return [
                path
                for path in paths
                if months is None or path.rpartition("=")[2] in months
            ]

        runs = self._runs(batches)
        input_dirs = [
            path for run in runs for path in list_month_dirs(self._folder_of(run))
        ]
        uncompacted = batches[sum(map(len, runs)) :]
        batch_glob = (
            "*"
            if len(uncompacted) > self._merge_every
            else f"{{{','.join(map(str, uncompacted))}}}"
        )
        for month_dir in list_month_dirs(self._path):
            batch_dirs = glob_paths(self._spark, month_dir, f"batch={batch_glob}")
            input_dirs += [
                path
                for path in batch_dirs
                if int(path.rpartition("=")[2]) in uncompacted
            ]
        if not input_dirs:
            return _create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*input_dirs)

    def _runs(self, batches: range) -> list[range]:
        """Return the fewest committed runs that cover a contiguous prefix of `batches`."""
        markers = glob_paths(self._spark, f"{self._path}_runs", "*/_SUCCESS")
        bounds = sorted(
            tuple(map(int, marker.split("/")[-2].split("-"))) for marker in markers
        )
        longest_by_start = {
            start: range(start, end + 1) for start, end in bounds if end in batches
        }
        runs, start = [], batches.start
        while start in longest_by_start:
            runs.append(longest_by_start[start])
            start = longest_by_start[start].stop
        return runs

    def _folder_of(self, run: range) -> str:
        return f"{self._path}_runs/{run[0]}-{run[-1]}"

    def _writer(
        self,
        rows: DataFrame,
        *subpartition_cols: str,
        in_ranges: bool = False,
        distinct: bool = False,
    ) -> DataFrameWriter:
        with_month = rows.select("*", month_partition("created"))
        order = ["month", *subpartition_cols, self._schema.names[0], "created"]
        if distinct:
            # Sort columns come first so that deduplication and the write share one shuffle and one sort.
            other_cols = [name for name in with_month.columns if name not in order]
            with_month = deduplicate_by_keys(
                with_month.repartitionByRange(*order), [*order, *other_cols]
            )
        sort = (
            with_month.sortWithinPartitions
            if in_ranges or distinct
            else with_month.orderBy
        )
        return (
            sort(*order)
            .write.options(**_SMALL_PAGE_OPTIONS)
            .partitionBy("month", *subpartition_cols)
        )


def compute_key_ranges(keys_df: DataFrame) -> list[Row]:
    """Return a bounded number of ID ranges, each with its time range, that cover `keys_df`.

    `keys_df` has an ID column and an optional timestamp. If there are few IDs, each gets its own range.
    """
    id_col, *time_cols = keys_df.columns
    values = [col(id_col), *map(unix_micros, time_cols)]
    bounds = [struct(F.min(value), F.max(value)) for value in values]
    non_null_df = keys_df.dropna()
    (min_id, max_id), id_count = non_null_df.agg(
        bounds[0], approx_count_distinct(id_col)
    ).first()
    if min_id is None:
        return []
    bucket_width = (
        1 if id_count <= _MAX_RANGES else (max_id - min_id) // _MAX_RANGES + 1
    )
    return (
        non_null_df.groupBy(expr(f"{id_col} div {bucket_width}")).agg(*bounds).collect()
    )


def build_pushdown_filter(
    keys_df: DataFrame, boxes: Sequence[Row] | None = None
) -> Column:
    """Build a predicate that lets a scan skip pages while keeping all rows that match `keys_df`.

    It tests the ranges from `compute_key_ranges`, limited to the columns present in `keys_df`. Pass
    precomputed ranges as `boxes` to avoid scanning `keys_df` again.
    """
    id_col, *time_cols = keys_df.columns
    boxes = compute_key_ranges(keys_df) if boxes is None else boxes

    def build_range_predicate(
        id_range: tuple[int, int], *time_ranges: tuple[int, int]
    ) -> str:
        conditions = [f"{id_col} >= {id_range[0]}L and {id_col} <= {id_range[1]}L"]
        for name, (start, end) in zip(time_cols, time_ranges):
            conditions.append(
                f"{name} >= timestamp_micros({start}L) and {name} <= timestamp_micros({end}L)"
            )
        return " and ".join(conditions)

    return expr(
        " or ".join(build_range_predicate(*key_range[1:]) for key_range in boxes)
        or "false"
    )


def month_partition(timestamp_col: str) -> Column:
    """Derive the `month` partition column from a timestamp column."""
    return utc_month(timestamp_col).alias("month")


def collect_month_partitions(rows: DataFrame) -> set[str]:
    """Collect the distinct month partitions of the rows' `created` timestamps."""
    return {
        row.month
        for row in rows.select(month_partition("created")).distinct().collect()
    }


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).where(lit(False))
