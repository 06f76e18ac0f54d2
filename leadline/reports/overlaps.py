"""Reports on overlapping intervals: an assignee's concurrent issues and an issue's blockers.

Both reports use a sweep line over interval endpoints to avoid joining intervals pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from leadline.functions.times import micros_between, sum_micros_as_days
from leadline.operators import history
from leadline.operators.issues import done_or_now
from leadline.operators.joins import look_up
from leadline.operators.timeline import Timeline, running_sum
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result

_UNPIVOT_ENDPOINTS_EXPR = "stack(2, created, 1, ended, -1) as (moment, step)"


@leaves_only_result
def shared_effort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute person-days per issue, splitting an assignee's time evenly across their in-progress issues.

    `unassigned_days` is the part of `in_progress_days` with no assignee and adds nothing to
    `effort_days`. `peak_parallel` is the most issues an assignee had in progress at once while
    working on this one, or 0 if no effort was allocated to it.
    """
    workspace = Workspace(spark, "shared-effort")
    intervals = history.in_progress_intervals_by_assignee(
        Tracker.open(spark, source).changelog, settings.workflow
    )
    intervals = workspace.save("spans", intervals).rows
    duration = micros_between("created", "ended")
    totals = intervals.groupBy("issue_id").agg(
        sum_micros_as_days(duration).alias("in_progress_days"),
        sum_micros_as_days(when(isnull("assignee_key"), duration).otherwise(0)).alias(
            "unassigned_days"
        ),
    )
    effort = _allocate_effort(intervals.where("assignee_key is not null"), workspace)
    return totals.join(effort, "issue_id", "left").fillna(
        0, ["effort_days", "peak_parallel"]
    )


@leaves_only_result
def blocked_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the days each issue was blocked by open issues, and how many of those it was in progress.

    A link blocks from its creation until either issue is done, or until `settings.as_of` if both are
    still open. Links involving a cancelled issue are ignored, and overlapping time is counted once.
    `main_blocker` is the blocker with the longest blocking interval.
    """
    tracker = Tracker.open(spark, source)
    workspace = Workspace(spark, "blocked-time")
    issues = tracker.issues.where(~col("status").eqNullSafe(settings.workflow.canceled))
    issues = issues.select("id", "key", done_or_now(settings).alias("end"))
    raw_links = history.field_changes(
        tracker.changelog, "blocked_by"
    ).withColumnRenamed("to_string", "blocker")
    links = raw_links.groupBy("issue_id", "blocker").agg(
        F.min("created").alias("created")
    )
    links = workspace.save("links", links).rows
    blockers = issues.toDF("blocker_id", "blocker", "lifted")
    blocked = issues.toDF("issue_id", "key", "end")
    blocks = look_up(links, blockers, "blocker", how="inner", spread_by=["issue_id"])
    blocks = look_up(
        blocks, blocked, "issue_id", how="inner", like=links, spread_by=["blocker"]
    )
    blocks = blocks.selectExpr(
        "issue_id", "key", "blocker", "created", "least(`end`, lifted) as ended"
    )
    blocks = workspace.save(
        "links", blocks.where("key != blocker and created < ended")
    ).rows

    in_progress = history.in_progress_intervals(
        tracker.status_log(), settings.workflow, blocks.select("issue_id")
    ).rows
    events = blocks.selectExpr(
        "issue_id", _UNPIVOT_ENDPOINTS_EXPR, "true as blocks"
    ).union(in_progress.selectExpr("issue_id", _UNPIVOT_ENDPOINTS_EXPR, "false"))
    deltas = events.groupBy("issue_id", "moment").agg(
        expr("sum(if(blocks, step, 0)) as block_step"),
        expr("sum(if(blocks, 0, step)) as work_step"),
    )
    timeline = (
        Timeline.of(workspace.save("steps", deltas).rows, ["issue_id"], ["moment"])
        .with_next(until="moment")
        .with_running(
            blockers=running_sum(col("block_step")),
            working=running_sum(col("work_step")),
        )
    )
    duration = micros_between("moment", "until")
    totals = (
        timeline.rows.where("blockers > 0")
        .groupBy("issue_id")
        .agg(
            sum_micros_as_days(duration).alias("blocked_days"),
            sum_micros_as_days(duration * col("working")).alias(
                "blocked_in_progress_days"
            ),
        )
    )
    longest_first = struct(micros_between("ended", "created"), "blocker")
    main_blockers = blocks.groupBy("issue_id", "key").agg(
        min_by("blocker", longest_first).alias("main_blocker")
    )
    return main_blockers.join(totals, "issue_id").select(
        "key", *totals.columns[1:], "main_blocker"
    )


def _allocate_effort(intervals: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute `effort_days` and `peak_parallel` for each issue.

    Each assignee's timeline is split into numbered periods of constant concurrency. These are
    pre-aggregated into segment tree nodes covering 1, 2, 4, ... periods, so an interval spanning
    m periods joins at most 2 log m rows.
    """
    deltas = intervals.selectExpr("assignee_key", _UNPIVOT_ENDPOINTS_EXPR).groupBy(
        "assignee_key", "moment"
    )
    deltas = workspace.save("steps", deltas.agg(F.sum("step").alias("step"))).rows
    periods = (
        Timeline.of(deltas, ["assignee_key"], ["moment"])
        .with_next(until="moment")
        .with_running(load=running_sum(col("step")), number=running_sum(lit(1)))
    )
    effort_share = try_divide(micros_between("moment", "until"), "load").alias("share")
    periods = periods.rows.select(
        "assignee_key", "moment", "number", "load", effort_share
    )
    periods = workspace.save("steps", periods).rows
    for time_col, index_col in (("created", "first"), ("ended", "beyond")):
        indices = periods.select(
            "assignee_key",
            col("moment").alias(time_col),
            col("number").alias(index_col),
        )
        intervals = intervals.join(indices, ["assignee_key", time_col]).drop(time_col)
    intervals, metrics = workspace.save(
        "numbered", intervals, longest=expr("max(beyond - first)")
    )

    levels_expr = (
        f"explode(sequence(0, {(metrics['longest'] or 1).bit_length() - 1})) as level"
    )
    tree_nodes = (
        periods.selectExpr("*", levels_expr)
        .groupBy("assignee_key", "level", expr("shiftright(number, level) as run"))
        .agg(F.sum("share").alias("share"), F.max("load").alias("load"))
    )
    # At each level, keep the first and last node inside the interval, unless its parent is also inside.
    covering_nodes = (
        intervals.selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "shiftright(first - 1, level) + 1 as low",
            "shiftright(beyond, level) - 1 as high",
        )
        .where("low <= high")
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, null), if(high % 2 = 0, high, null))) as run",
        )
    )
    return (
        covering_nodes.join(
            workspace.save("runs", tree_nodes).rows, ["assignee_key", "level", "run"]
        )
        .groupBy("issue_id")
        .agg(
            sum_micros_as_days("share").alias("effort_days"),
            F.max("load").alias("peak_parallel"),
        )
    )
