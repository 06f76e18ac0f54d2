"""Exact percentiles and ranks for groups that may be too large for one task.

Spark's exact `percentile` holds all distinct values of a group in one task's memory, and the data
is skewed: a few groups hold nearly all issues. Values are therefore pre-aggregated into counts,
which are materialised. The built-in function is used only if the counts fit in memory. Otherwise
they are ranked with a `Timeline`, which distributes a large group across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, try_divide, when

from leadline.operators.timeline import Timeline, running_sum
from leadline.operators.tuning import MAX_ROWS_IN_MEMORY
from leadline.sources.workspace import Workspace


class Percentile(NamedTuple):
    """The linearly interpolated value at index `fraction * (n - 1)` of a column's n sorted values."""

    column: str
    fraction: float = 0.5


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, Percentile]
) -> DataFrame:
    """Return one row per group with its `row_count` and a named column for each requested percentile.

    Null keys are grouped like any other value. Each percentile ignores nulls in its own column and
    is null if there are no non-null values.
    """
    columns = list(
        dict.fromkeys(percentile.column for percentile in percentiles.values())
    )
    value_exprs = ", ".join(f"double(`{name}`)" for name in columns)
    counts = (
        df.select(*keys, expr(f"posexplode(array({value_exprs})) as (series, value)"))
        .groupBy(*keys, "series", "value")
        .agg(expr("count(*) as weight"))
    )
    counts, stats = Workspace(df.sparkSession, "percentiles").save("counts", counts)
    if stats["row_count"] <= MAX_ROWS_IN_MEMORY.of(df):
        percentile_fn = _percentile_in_memory
    else:
        counts, percentile_fn = (
            _with_cumulative_counts(counts, [*keys, "series"]),
            _percentile_by_rank,
        )
    return counts.groupBy(*keys).agg(
        expr("sum(weight) filter (where series = 0) as row_count"),
        *(
            percentile_fn(columns.index(p.column), p.fraction).alias(name)
            for name, p in percentiles.items()
        ),
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with its `row_count` and each column's median under the same name."""
    return exact_percentiles(df, keys, {name: Percentile(name) for name in columns})


def with_percentile_rank(
    df: DataFrame,
    population: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add to each row the fraction of its group's population with a strictly smaller `value_col`.

    The rank is null if the group has no population, or if the row has a null key or value.
    """

    def with_weight(source_df: DataFrame, weight: int) -> DataFrame:
        return source_df.select(
            *keys, col(value_col).alias("value"), lit(weight).alias("weight")
        )

    counts = (
        with_weight(population, 1)
        .union(with_weight(df, 0))
        .groupBy(*keys, "value")
        .agg(expr("sum(weight) as weight"), expr("any(weight = 0) as probed"))
    )
    counts = Workspace(df.sparkSession, "ranks").save("counts", counts).rows
    ranks = (
        _with_cumulative_counts(counts, keys)
        .where("probed")
        .select(
            *keys,
            col("value").alias(value_col),
            try_divide("below", "total").alias(output_col),
        )
    )
    return df.join(ranks, [*keys, value_col], "left")


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the count of smaller values in the group (`below`) and the group's non-null count (`total`)."""
    # Wrap the keys in a struct to make the join null-safe.
    packed = counts.withColumn("group", struct(*keys)).drop(*keys)
    totals = packed.groupBy("group").agg(
        expr("sum(if(value is null, 0, weight)) as total")
    )
    timeline = Timeline.of(packed, ["group"], ["value"])
    ranked = timeline.with_running(up_to=running_sum(col("weight"))).join(totals).rows
    return ranked.selectExpr("group.*", "*", "up_to - weight as below")


def _percentile_in_memory(series: int, fraction: float) -> Column:
    return expr(
        f"percentile(value, {fraction}D, weight) filter (where series = {series})"
    )


def _percentile_by_rank(series: int, fraction: float) -> Column:
    target_rank = f"({fraction}D * (total - 1))"

    def value_at_rank(rank: str) -> Column:
        contains_rank = f"{rank} between below and below + weight - 1"
        return expr(f"max(value) filter (where series = {series} and {contains_rank})")

    low = value_at_rank(f"floor{target_rank}")
    high = value_at_rank(f"ceil{target_rank}")
    fractional_part = expr(f"max({target_rank} % 1) filter (where series = {series})")
    return when(low == high, low).otherwise(
        low * (1 - fractional_part) + high * fractional_part
    )
