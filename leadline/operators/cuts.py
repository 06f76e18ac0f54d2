"""Detect hot keys that are too large for one task and split their rows into ordered slices.

As in a range partitioner, boundaries are chosen from a bounded sample. They only affect how work
is distributed: every row is assigned to a slice, and results are the same for any boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from leadline.functions.ordering import sort_key
from leadline.operators import tuning
from leadline.sources.workspace import cached

SLICE = "_slice"
"""Column holding the 1-based slice number within a hot key, or 0 for all other keys."""
NEXT_BOUNDARY = "_next_cut"
"""Column holding the sort key at which the next slice starts; null in a key's last slice."""

_BOUNDARIES = "_cuts"
# Slices are hash-partitioned, so it takes many small slices to balance the partitions.
_SLICES_PER_PARTITION = 32
_MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 8
_MAX_BOUNDARY_CHARS = 64


@dataclass(frozen=True)
class RangeBoundaries:
    """Range boundaries that split the rows of each hot key into slices."""

    keys: list[str]
    order: list[str]
    descending: bool
    table: DataFrame | None = None
    """One row per hot key with its sorted boundaries, or None if no key is split. The total is capped
    at about `_MAX_SLICES` boundaries regardless of input size, so the table is safe to broadcast."""
    longest: int = 0
    is_cut: Column | None = None
    """Predicate matching the rows of split keys, in a form that can be pushed down to a scan."""
    is_crowded: Column | None = None
    """The equivalent predicate for keys where more rows tie on one sort key than a slice should hold."""

    @property
    def crowded(self) -> bool:
        """Whether any key has more rows tied on one sort key than a slice should hold."""
        return self.is_crowded is not None

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool
    ) -> RangeBoundaries:
        """Find the keys that fill at least two slices and choose evenly spaced boundaries for them.

        The input is scanned once, sampled at a rate high enough for the minimum slice size. The sample
        size estimates the table size, which determines how much to downsample before grouping.
        """
        keys = list(keys)
        order = list(order)
        min_slice_rows = tuning.MIN_SLICE_ROWS.of(df)
        stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
        max_slices = min(
            _SLICES_PER_PARTITION * tuning.SHUFFLE_PARTITIONS.of(df), _MAX_SLICES
        )
        is_bigint_key = len(keys) == 1 and dict(df.dtypes)[keys[0]] == "bigint"
        key_expr = keys[0] if is_bigint_key else f"xxhash64({', '.join(keys)})"
        sample = _truncate_string_columns(
            df.select(*keys, *order).sample(stride / min_slice_rows, seed=0), order
        )
        with cached(sample):
            sample_size = sample.count()
            if sample_size < 2 * stride:
                return cls(keys, order, descending)
            hot_keys = (
                sample.sample(min(stride * max_slices / sample_size, 1.0), seed=1)
                .groupBy(*keys)
                .agg(
                    sort_array(
                        collect_list(sort_key(*order)), asc=not descending
                    ).alias("seen")
                )
                .where(f"size(seen) >= {2 * stride} and {key_expr} is not null")
                .selectExpr(
                    *keys,
                    f"array_distinct(filter(seen, (position, index) -> index % {stride} = 0)) as starts",
                    f"slice(starts, 2, size(starts)) as {_BOUNDARIES}",
                    "size(starts) - 1 as cut_count",
                    f"size(starts) < ceil(size(seen) / {stride}) as crowded",
                    f"{key_expr} as tag",
                )
                .drop("starts")
            )
            # Collect to the driver so that every plan branch and task retry sees the same boundaries.
            collected = hot_keys.toArrow()

        def build_key_filter(flag_col: str) -> Column | None:
            literals = [
                f"{tag}L"
                for tag, flag in zip(collected["tag"], collected[flag_col].to_pylist())
                if flag
            ]
            return (
                expr(
                    f"{key_expr} is not null and {key_expr} in ({', '.join(literals)})"
                )
                if literals
                else None
            )

        max_boundaries = max(collected["cut_count"].to_pylist(), default=0)
        if not max_boundaries:
            return cls(keys, order, descending, is_crowded=build_key_filter("crowded"))
        table = df.sparkSession.createDataFrame(collected, hot_keys.schema).select(
            *keys, _BOUNDARIES
        )
        return cls(
            keys,
            order,
            descending,
            table,
            max_boundaries,
            build_key_filter("cut_count"),
            build_key_filter("crowded"),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add `SLICE` and `NEXT_BOUNDARY` by binary search over the boundaries; a no-op if no key is split."""
        if self.table is None:
            return df
        row_sort_key = when(col(_BOUNDARIES).isNotNull(), sort_key(*self.order))
        search_df = self._with_cuts(df).withColumns(
            {"_position": row_sort_key, "_passed": lit(0)}
        )
        comparison_op = ">=" if self.descending else "<="
        for power in reversed(range(self.longest.bit_length())):
            step = 2**power
            increment = f"if(get({_BOUNDARIES}, _passed + {step - 1}) {comparison_op} _position, {step}, 0)"
            search_df = search_df.withColumn("_passed", expr(f"_passed + {increment}"))
        # Emit the slice through a generator so the optimiser cannot inline the search into downstream
        # filters and joins, where the expression would double in size with every step.
        slice_struct = struct(
            expr(f"if({_BOUNDARIES} is null, 0, _passed + 1)").alias(SLICE),
            get(_BOUNDARIES, "_passed").alias(NEXT_BOUNDARY),
        )
        return search_df.select(*df.columns, inline(array(slice_struct)))

    def repeat_per_slice(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per `SLICE` of its key. The sort columns are not required."""
        if self.table is None:
            return lookup
        slice_ids = expr(
            f"if({_BOUNDARIES} is null, array(0), sequence(1, size({_BOUNDARIES}) + 1))"
        )
        return (
            self._with_cuts(lookup)
            .withColumn(SLICE, explode(slice_ids))
            .drop(_BOUNDARIES)
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.table), self.keys, "left")


def _truncate_string_columns(sample: DataFrame, order: list[str]) -> DataFrame:
    """Truncate string sort columns to limit boundary size. Rows are still compared on their full values.

    A truncated boundary sorts just before its source row and still matches it on all preceding columns.
    """
    string_cols = [
        name for name, dtype in sample.dtypes if name in order and dtype == "string"
    ]
    return sample.withColumns(
        {name: substring(name, 1, _MAX_BOUNDARY_CHARS) for name in string_cols}
    )
