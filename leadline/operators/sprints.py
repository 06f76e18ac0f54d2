"""Sprint membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
)


def zip_components_and_sprints(issues: DataFrame) -> DataFrame:
    """Pair the n-th `component_id` with the n-th `sprint`, padding the shorter array with nulls."""
    pairs = arrays_zip(
        coalesce("components", array()).alias("component_id"),
        coalesce("sprints", array()).alias("sprint"),
    )
    return issues.select("*", inline(pairs)).drop("components", "sprints")


def find_sprint_positions(issues: DataFrame, sprint: str) -> DataFrame:
    """Return one row per occurrence of `sprint` in `sprints`, with the component at the same index."""
    sprint_issues = issues.where(array_contains("sprints", sprint))
    return zip_components_and_sprints(sprint_issues).where(col("sprint") == sprint)


def explode_sprints(issues: DataFrame) -> DataFrame:
    """Explode `sprints` into one row per issue and distinct non-null `sprint`."""
    exploded = issues.withColumn("sprint", explode(array_distinct("sprints"))).drop(
        "sprints"
    )
    return exploded.where(col("sprint").isNotNull())


def get_dated_sprints(sprint_dates: DataFrame) -> DataFrame:
    """Return `sprint`, `start_dt` and `end_dt` for the sprints that have both dates."""
    return sprint_dates.dropna(subset=["start_dt", "end_dt"]).withColumnRenamed(
        "name", "sprint"
    )
