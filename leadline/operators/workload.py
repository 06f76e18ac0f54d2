"""Allocation of in-progress days to load types (categories of work)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from leadline.functions.numbers import round_scaled, sum_days
from leadline.settings import LoadRule

MONTH_COLUMNS = ("year_created", "month_created")
UNCLASSIFIED = ""
"""Load type for issue types with no rule. It counts toward the monthly total as a separate group."""

_DAYS_COLUMN = "in_progress_days"


def select_team_rows(df: DataFrame, team: str) -> DataFrame:
    """Filter to one team and select the columns needed to compute its workload."""
    team_df = df.where(col("team") == team)
    return team_df.select(
        "key", "epic", "issue_type", *MONTH_COLUMNS, "team", "in_progress_days"
    )


def apply_load_rules(df: DataFrame, rules: Sequence[LoadRule]) -> DataFrame:
    """Explode each row into one row per rule for its `issue_type`, adding `load_type` and `weight`."""

    def build_allocation(load_type: str, weight: float) -> Column:
        return struct(
            lit(load_type).alias("load_type"), lit(float(weight)).alias("weight")
        )

    allocations_by_type = defaultdict(list)
    for rule in rules:
        allocations_by_type[rule.issue_type].append(
            build_allocation(rule.load_type, rule.weight)
        )
    matched_allocations = coalesce(
        *(
            when(col("issue_type") == issue_type, array(*allocations))
            for issue_type, allocations in allocations_by_type.items()
        ),
        array(build_allocation(UNCLASSIFIED, 1)),
    )
    return df.select("*", inline(matched_allocations))


def sum_days_by_type(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact sum of `in_progress_days` per creation month and issue type, or 0 if all null.

    Rows with no creation month are excluded.
    """
    dated_df = df.where(col("year_created").isNotNull())
    return dated_df.groupBy(*by, *MONTH_COLUMNS, "issue_type").agg(
        sum_days(_DAYS_COLUMN).alias(_DAYS_COLUMN)
    )


def sum_effort_by_month(
    df: DataFrame, rules: Sequence[LoadRule], by: Sequence[str] = ()
) -> DataFrame:
    """Return the weighted sum of `in_progress_days` per creation month and load type.

    Days are pre-aggregated by issue type, so the rules apply to a few rows per month instead of to
    every issue. Each weight is applied unrounded to an exact sum, and the products are added in
    ascending order, so the result does not depend on row order.
    """
    allocated_df = apply_load_rules(sum_days_by_type(df, by), rules).repartition(
        *by, *MONTH_COLUMNS
    )
    days_by_weight_df = allocated_df.groupBy(
        *by, *MONTH_COLUMNS, "load_type", "weight"
    ).agg(sum_days(_DAYS_COLUMN).alias(_DAYS_COLUMN))
    weighted_days = sort_array(collect_list(col(_DAYS_COLUMN) * col("weight")))
    total = aggregate(weighted_days, lit(0.0), lambda acc, x: acc + x)
    return days_by_weight_df.groupBy(*by, *MONTH_COLUMNS, "load_type").agg(
        total.alias(_DAYS_COLUMN)
    )


def with_month_total(effort_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the monthly total to each row as `in_progress_days_month`."""
    month_window = Window.partitionBy(*by, *MONTH_COLUMNS).orderBy("load_type")
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return effort_df.withColumn(
        "in_progress_days_month", F.sum(_DAYS_COLUMN).over(full_month_window)
    )


def month_share() -> Column:
    """Return a row's fraction of its monthly total, or null if the total is zero."""
    return try_divide("in_progress_days", "in_progress_days_month")


def with_percentage(effort_df: DataFrame) -> DataFrame:
    """Add the monthly total and each load type's `percentage`. Rounded values may not sum to 100."""
    return with_month_total(effort_df).withColumn(
        "percentage", round_scaled(100 * month_share(), 2)
    )
