"""Spike detection for daily issue intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    get,
    lit,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from leadline.functions.times import utc_date
from leadline.operators.issues import with_component_names
from leadline.operators.joins import broadcast_if_small
from leadline.sources.tracker import Source, Tracker

_SERIES_KEYS = ["project_key", "component"]


def intake_spikes(
    spark: SparkSession,
    source: Source,
    comparable_days: int = 20,
    factor: float = 2,
    margin: float = 3,
) -> DataFrame:
    """Count new issues per project, component and day, flagging spikes that suggest an outage or surge.

    `usual_issues` is the median over the previous `comparable_days` calendar days of the same day
    type, counting days without issues as 0. It is null if the calendar has too few such days.
    `spike` is true when the count exceeds `factor * usual_issues + margin`. An issue is counted once
    per component name, or under a null component if it has none.
    """
    tracker = Tracker.open(spark, source)
    issue_components = tracker.issues.where("created is not null").select(
        "id",
        "project_key",
        utc_date("created").alias("dt"),
        explode_outer("components").alias("component_id"),
    )
    daily_counts = (
        with_component_names(issue_components, tracker.components)
        .groupBy("id", "project_key", "dt")
        .agg(explode_outer(collect_set("component")).alias("component"))
        .groupBy(*_SERIES_KEYS, "dt")
        .agg(count("*").alias("issues"))
    )
    # Partitions of both windows below stay small, with at most one row per date.
    day_number = row_number().over(Window.partitionBy("day_type").orderBy("dt"))
    calendar = tracker.calendar.where("day_type is not null").select(
        "dt", "day_type", day_number.alias("nth")
    )
    lookback = (
        Window.partitionBy(*_SERIES_KEYS, "day_type")
        .orderBy("nth")
        .rangeBetween(-comparable_days, -1)
    )
    prior_counts = sort_array(
        collect_list(when(col("nth") > 0, col("issues"))).over(lookback), asc=False
    )
    # The array is sorted descending and omits days without issues, so an out-of-bounds index means 0.
    upper, lower = (
        zeroifnull(get("seen", (comparable_days - offset) // 2)) for offset in (1, 0)
    )
    median = when(col("nth") > comparable_days, (upper + lower) / 2)
    is_spike = coalesce(col("issues") > factor * median + margin, lit(False))
    daily_stats = daily_counts.join(
        broadcast_if_small(calendar), "dt", "left"
    ).withColumn("seen", prior_counts)
    return daily_stats.select(
        *_SERIES_KEYS,
        "dt",
        "issues",
        median.alias("usual_issues"),
        is_spike.alias("spike"),
    )
