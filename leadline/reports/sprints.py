"""Sprint reports. A sprint includes every project issue that lists it, regardless of status or type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_first,
    desc_nulls_last,
    explode_outer,
    expr,
    split,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from leadline.functions.numbers import sum_or_zero
from leadline.functions.sizes import points_or_zero
from leadline.functions.times import utc_date
from leadline.operators.calendar import join_calendar_days, is_working_day
from leadline.operators.history import field_changes
from leadline.operators.issues import in_project, with_component_names
from leadline.operators.joins import broadcast_if_small
from leadline.operators.sprints import explode_sprints, get_dated_sprints
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker


def sprint_burndown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the remaining issues and points at the end of each sprint day, with the ideal burndown.

    The ideal burndown decreases linearly over working days and is flat on non-working days.
    """
    tracker = Tracker.open(spark, source)
    totals_by_done_date = (
        explode_sprints(_get_issues_with_points(tracker, settings))
        .groupBy("sprint", col("done_on").alias("dt"))
        .agg(count("*").alias("issues"), F.sum("points").alias("points"))
    )
    sprints = get_dated_sprints(tracker.sprint_dates)
    sprint_days = join_calendar_days(sprints, "start_dt", "end_dt", tracker.calendar)
    sprint_days = sprint_days.select(
        "sprint", "dt", is_working_day().cast("int").alias("working")
    )

    # Sort by date descending with open issues (null date) first. Each calendar row precedes the issues
    # completed that day, so they are not counted as remaining.
    sprint_window = Window.partitionBy("sprint")
    remaining_window = sprint_window.orderBy(
        desc_nulls_first("dt"), desc_nulls_last("working")
    )
    remaining_window = remaining_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_remaining(column: str) -> Column:
        return zeroifnull(F.sum(column).over(remaining_window))

    total = F.sum("points").over(sprint_window)
    burndown = sprint_days.unionByName(
        totals_by_done_date, allowMissingColumns=True
    ).select(
        "sprint",
        "dt",
        total.alias("total_points"),
        sum_remaining("issues").alias("remaining_issues"),
        sum_remaining("points").alias("remaining_points"),
        try_divide(
            total * sum_remaining("working"), F.sum("working").over(sprint_window)
        ).alias("ideal_points"),
        "working",
    )
    return burndown.where("working is not null and total_points is not null").drop(
        "working"
    )


def sprint_velocity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    averaged_sprints: int = 3,
) -> DataFrame:
    """Return planned, completed and carried-in work per sprint, with the board's rolling average velocity."""
    tracker = Tracker.open(spark, source)
    sprint_issues = explode_sprints(_get_issues_with_points(tracker, settings))
    sprint_issues = sprint_issues.join(
        broadcast_if_small(get_dated_sprints(tracker.sprint_dates)), "sprint"
    )
    sprint_issues = sprint_issues.withColumn(
        "first_start", F.min("start_dt").over(Window.partitionBy("id"))
    )
    is_completed = expr("done_on between start_dt and end_dt")
    board = substring_index("sprint", ".", 1).alias("board")
    sprint_totals = sprint_issues.groupBy("sprint", board, "start_dt").agg(
        count("*").alias("issues"),
        F.sum("points").alias("points"),
        count_if(is_completed).alias("completed_issues"),
        sum_or_zero(when(is_completed, col("points"))).alias("completed_points"),
        expr("count_if(first_start < start_dt) as carried_in"),
    )
    board_window = Window.partitionBy("board").orderBy("start_dt", "sprint")
    velocity = avg("completed_points").over(
        board_window.rowsBetween(1 - averaged_sprints, 0)
    )
    return sprint_totals.withColumn("velocity", velocity).drop("start_dt")


def sprint_component_load(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate issues and points by sprint and component, splitting points evenly across components.

    Issues without a known component are grouped under a null component, so no points are lost.
    """
    tracker = Tracker.open(spark, source)
    planned_issues = _get_issues_with_points(tracker, settings).where(
        array_size("sprints") > 0
    )
    issue_components = planned_issues.withColumn(
        "component_id", explode_outer("components")
    )
    # collect_set drops nulls, so wrap the name in a struct to count a null component too.
    issues = (
        with_component_names(issue_components, tracker.components)
        .groupBy("id", "sprints", "points")
        .agg(collect_set(struct("component")).alias("names"))
    )
    allocations = explode_sprints(issues).selectExpr(
        "sprint", "points / size(names) as part", "inline(names)"
    )
    return allocations.groupBy("sprint", "component").agg(
        count("*").alias("issues"), F.sum("part").alias("points")
    )


def sprint_scope_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the issues added, removed, or both, in each sprint after its first day."""
    tracker = Tracker.open(spark, source)
    sprints = get_dated_sprints(tracker.sprint_dates)

    def parse_sprint_names(column: str) -> Column:
        return coalesce(split(trim(column), " *, *"), array())

    sprint_changes = field_changes(tracker.changelog, "sprint").select(
        "issue_id",
        utc_date("created").alias("day"),
        parse_sprint_names("from_string").alias("before"),
        parse_sprint_names("to_string").alias("after"),
    )
    scope_changes = sprint_changes.selectExpr(
        "issue_id",
        "day",
        "stack(2, true, array_except(after, before), false, array_except(before, after))"
        " as (added, sprints)",
    )
    issue_flags = (
        explode_sprints(scope_changes)
        .join(broadcast_if_small(sprints), "sprint")
        .where("day > start_dt and day <= end_dt")
        .groupBy("sprint", "issue_id")
        .agg(expr("any(added) as added"), expr("any(not added) as removed"))
    )
    counts = issue_flags.groupBy("sprint").agg(
        count_if("added").alias("added_issues"),
        count_if("removed").alias("removed_issues"),
        expr("count_if(added and removed) as churned_issues"),
    )
    return sprints.select("sprint").join(counts, "sprint", "left").fillna(0)


def _get_issues_with_points(tracker: Tracker, settings: Settings) -> DataFrame:
    return tracker.issues.where(in_project(settings)).select(
        "id",
        "sprints",
        "components",
        points_or_zero(settings).alias("points"),
        utc_date("done").alias("done_on"),
    )
