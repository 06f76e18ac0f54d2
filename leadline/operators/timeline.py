"""Ordered per-key window operations that stay parallel under key skew.

A window partitioned by issue sends all of an issue's rows to one task, and an issue that a bot
updates continuously can account for a third of the changelog. A `Timeline` splits each skewed key
into consecutive slices and partitions its windows by key and slice. Other keys are not split.

Every slice boundary is the sort position of an actual row: the first row of the next slice. The
last row of a slice can therefore get its lead value without a second shuffle. Ranks and running
aggregates are offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from leadline.operators import tuning
from leadline.operators.cuts import NEXT_BOUNDARY, SLICE, RangeBoundaries
from leadline.operators.joins import broadcast_if_small, prefilter_by_keys

COPY_COUNT_COLUMN = "copies"
"""Column holding the number of identical input rows that a timeline row represents."""


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over the current row and all preceding rows with the same key."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum that defaults to 0 when there are no values."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_max(value: Column) -> RunningAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with `of`, chain transformations, then read `rows`."""

    rows: DataFrame
    _cuts: RangeBoundaries
    _ties: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties: Sequence[str] = (),
        descending: bool = False,
    ) -> Timeline:
        """Order the rows of each non-null key by `order_by`, then `ties`, with nulls as largest.

        Rows with equal `order_by` values stay in the same slice. If a key has many duplicate rows
        at one sort position, its duplicates are collapsed before the shuffle and counted in
        `COPY_COUNT_COLUMN`; other keys are shuffled as is. `df` is sampled eagerly, so it should
        come from a scan or a cache.
        """
        boundaries = RangeBoundaries.plan(df, keys, order_by, descending)
        counted_df = df.withColumn(COPY_COUNT_COLUMN, lit(1))
        if boundaries.crowded:
            collapsed_df = (
                df.where(boundaries.is_crowded)
                .groupBy(*df.columns)
                .agg(count("*").alias(COPY_COUNT_COLUMN))
            )
            counted_df = counted_df.where(~boundaries.is_crowded).union(collapsed_df)
        return cls(boundaries.place(counted_df), boundaries, list(ties))

    @property
    def partition_columns(self) -> list[str]:
        """The shuffle partitioning columns. Grouping by them requires no additional shuffle."""
        return [*self._cuts.keys, SLICE] if self._is_cut else self._cuts.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice. It does not cross slice boundaries."""
        return self._window_by([*self._cuts.order, *self._ties])

    @property
    def peers(self) -> WindowSpec:
        """The window over all rows with the same key and `order_by` values as the current row."""
        return _restrict_to_peers(self._window_by(self._cuts.order))

    @property
    def follows_cut(self) -> Column:
        """Whether a slice boundary separates the current row from the previous one."""
        if not self._is_cut:
            return lit(False)
        return (col(SLICE) > 1) & (row_number().over(self.window) == 1)

    def narrowed_to(self, keys_df: DataFrame | None) -> Timeline:
        """Prefilter to the keys in `keys_df` before the shuffle. A few false positives may remain."""
        return (
            self
            if keys_df is None
            else replace(self, rows=prefilter_by_keys(self.rows, keys_df))
        )

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Call `with_next` first if the dropped rows supply the interval end values."""
        return replace(self, rows=self.rows.where(condition))

    def with_next(self, **columns: str) -> Timeline:
        """Add the lead value of the given `order_by` columns, or null for the last row of a key.

        These columns must precede any `order_by` column that contains long strings.
        """
        lead_columns = {}
        for name, source_column in columns.items():
            boundary_value = (
                col(f"{NEXT_BOUNDARY}.{source_column}") if self._is_cut else lit(None)
            )
            lead_columns[name] = call_function(
                "lead", col(source_column), lit(1), boundary_value
            ).over(self.window)
        return replace(self, rows=self.rows.withColumns(lead_columns))

    def without_repeats(self) -> Timeline:
        """Deduplicate on the key, `order_by` and `ties` columns, keeping the last row.

        Duplicates are adjacent after the sort, so no additional shuffle is needed.
        """
        sort_key = struct(*self._cuts.order, *self._ties)
        flagged_df = self.rows.withColumn(
            "_repeated", lead(sort_key).over(self.window).eqNullSafe(sort_key)
        )
        return replace(self, rows=flagged_df.where("not _repeated").drop("_repeated"))

    def with_running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add running aggregates that span all slices of each key."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        if not self._is_cut:
            return replace(self, rows=df)
        # Safe to broadcast: with one row per slice, this is as small as the boundary table.
        df = df.join(
            broadcast(self._earlier_slices(aggregates)), self.partition_columns, "left"
        )
        merged_columns = {
            name: agg.merge(col(_preceding_column_name(name)), col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self,
            rows=df.withColumns(merged_columns).drop(
                *map(_preceding_column_name, aggregates)
            ),
        )

    def with_rank(self, name: str, within: str) -> Timeline:
        """Add the SQL rank, ordered by `order_by` and partitioned by the key and `within`."""
        window = self._window_by(self._cuts.order, within)
        if self._cuts.crowded:
            rank = (
                F.sum(COPY_COUNT_COLUMN).over(window)
                - F.sum(COPY_COUNT_COLUMN).over(_restrict_to_peers(window))
                + 1
            )
        else:
            rank = F.rank().over(window).cast("long")
        df = self.rows.withColumn(name, rank)
        if self._is_cut:
            # Wrap the join key in a struct to make the join null-safe.
            group_key = {"_within": struct(within)}
            keyed_timeline = replace(self, rows=self.rows.withColumns(group_key))
            offsets_df = keyed_timeline._earlier_slices(
                {name: running_sum(col(COPY_COUNT_COLUMN))}, *group_key
            )
            df = (
                df.withColumns(group_key)
                .join(
                    broadcast_if_small(offsets_df),
                    [*self.partition_columns, *group_key],
                    "left",
                )
                .withColumn(name, col(name) + zeroifnull(_preceding_column_name(name)))
                .drop(_preceding_column_name(name), *group_key)
            )
        return replace(self, rows=df)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> Timeline:
        """Join `lookup_df` on the keys, sharing a shuffle with the windows.

        The join is salted by replicating a skewed key's lookup rows once per slice. No slice is
        empty, so salting adds no extra rows to an outer join on an unfiltered timeline.
        """
        salted_df = self._cuts.repeat_per_slice(lookup_df)
        return replace(
            self, rows=self.rows.join(salted_df, self.partition_columns, how)
        )

    def every_copy(self, **next_columns: str) -> DataFrame:
        """Expand collapsed duplicates back into individual rows, in chunks spread across tasks.

        Pass the same columns as to `with_next`: every copy except the last takes its lead value
        from the row itself.
        """
        if not self._cuts.crowded:
            return self.rows
        copy_count = coalesce(
            COPY_COUNT_COLUMN, lit(1)
        )  # May be null after an outer join.
        chunk_size = ceil(sqrt(copy_count))
        repartition_columns = [*self._cuts.keys, *self._cuts.order, "_first"]
        expanded_df = (
            self.rows.withColumn(
                "_first", explode(sequence(lit(1), copy_count, chunk_size))
            )
            .repartition(tuning.SHUFFLE_PARTITIONS.of(self.rows), *repartition_columns)
            .withColumn(
                "_copy",
                explode(
                    sequence(
                        "_first", least(col("_first") + chunk_size - 1, copy_count)
                    )
                ),
            )
        )
        is_last = col("_copy") == copy_count
        lead_columns = {
            name: when(is_last, col(name)).otherwise(col(source_column))
            for name, source_column in next_columns.items()
        }
        return expanded_df.withColumns(lead_columns).drop("_first", "_copy")

    @property
    def _is_cut(self) -> bool:
        return self._cuts.table is not None

    def _window_by(self, order_by: Sequence[str], *within: str) -> WindowSpec:
        direction = desc_nulls_first if self._cuts.descending else asc_nulls_last
        return Window.partitionBy(*self.partition_columns, *within).orderBy(
            *map(direction, order_by)
        )

    def _earlier_slices(
        self, aggregates: dict[str, RunningAggregate], *within: str
    ) -> DataFrame:
        """Return the aggregates over all preceding slices for each slice of a skewed key."""
        slice_totals_df = (
            self.rows.where(self._cuts.is_cut & (col(SLICE) > 0))
            .groupBy(*self.partition_columns, *within)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        preceding_window = Window.partitionBy(*self._cuts.keys, *within).orderBy(SLICE)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_columns = [
            agg.aggregate(col(name))
            .over(preceding_window)
            .alias(_preceding_column_name(name))
            for name, agg in aggregates.items()
        ]
        return slice_totals_df.select(
            *self.partition_columns, *within, *preceding_columns
        )


def _preceding_column_name(name: str) -> str:
    return f"_earlier_{name}"


def _restrict_to_peers(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.currentRow, Window.currentRow)
