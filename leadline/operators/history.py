"""Derive status intervals and per-issue totals from the changelog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    year,
)

from leadline.functions.numbers import TICKS_PER_DAY, to_ticks
from leadline.functions.ordering import CHANGE_ORDER, change_key
from leadline.functions.times import day_start, days_between, utc_date
from leadline.operators.timeline import COPY_COUNT_COLUMN, Timeline, running_max
from leadline.settings import Workflow

CHANGE_DEDUP_KEYS = ("issue_id", "field_id", "from_string", "to_string", "created")
"""Rows that match on these columns are duplicates of the same change."""


def field_changes(changelog: DataFrame, field_id: str) -> DataFrame:
    """Return `issue_id`, `created`, `from_string` and `to_string` for the changes to one field."""
    return changelog.where(col("field_id") == field_id).select(
        "issue_id", *CHANGE_ORDER
    )


def timed_status_changes(changelog: DataFrame) -> DataFrame:
    """Return the status changes with a non-null timestamp."""
    return field_changes(changelog, "status").where(col("created").isNotNull())


def select_with_issue_id(issues: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns, plus `id` aliased to the changelog join key `issue_id`."""
    return issues.select(col("id").alias("issue_id"), *columns)


def change_timeline(changes: DataFrame, latest_first: bool = False) -> Timeline:
    """Build an ordered timeline of each issue's changes, keeping those with equal timestamps together."""
    return Timeline.of(
        changes, ["issue_id"], CHANGE_ORDER[:1], CHANGE_ORDER[1:], latest_first
    )


def status_intervals(changes: DataFrame, wanted: DataFrame | None = None) -> Timeline:
    """Convert each change to an interval in status `to_string` from `created` to `ended` (null if open).

    Duplicate rows produce zero-length intervals, so durations can be summed without deduplication.
    Issues whose `issue_id` is not in `wanted` may be filtered out.
    """
    return change_timeline(changes).narrowed_to(wanted).with_next(ended="created")


def with_status_history(
    df: DataFrame, changelog: DataFrame, how: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Join `df` to all status changes on `issue_id`, using an `inner` or `left` join.

    Each change is an interval from `log_created` to `status_ended`, with its `rank` among the issue's
    transitions out of the same `from_string`.
    """
    ranked = status_intervals(field_changes(changelog, "status"), wanted).with_rank(
        "rank", within="from_string"
    )
    joined = ranked.join(df, {"inner": "inner", "left": "right"}[how]).every_copy(
        ended="created"
    )
    return joined.withColumnsRenamed(
        {"created": "log_created", "ended": "status_ended"}
    )


def closed_status_intervals(changelog: DataFrame) -> Timeline:
    """Return the deduplicated status intervals that have ended."""
    deduplicated = status_intervals(timed_status_changes(changelog)).without_repeats()
    return deduplicated.where(col("ended").isNotNull())


def in_progress_intervals(
    changelog: DataFrame, workflow: Workflow, wanted: DataFrame
) -> Timeline:
    """Return closed in-progress intervals of positive duration, for at least the issues in `wanted`."""
    is_work_interval = (col("to_string") == workflow.in_progress) & (
        col("ended") > col("created")
    )
    return status_intervals(timed_status_changes(changelog), wanted).where(
        is_work_interval
    )


def in_progress_intervals_by_assignee(
    changelog: DataFrame, workflow: Workflow
) -> DataFrame:
    """Split closed in-progress intervals into `created` to `ended` spans with one nullable `assignee_key`.

    Status and assignee changes share one timeline, on which both fields are forward-filled. This
    avoids a range join between two sets of intervals.
    """
    changes = changelog.where(
        "field_id in ('status', 'assignee') and created is not null"
    )
    changes = changes.select(
        "issue_id", *CHANGE_ORDER, (col("field_id") == "status").alias("is_status")
    )
    status_changes_by_issue = changes.where("is_status").groupBy("issue_id")
    timeline = (
        Timeline.of(changes, ["issue_id"], CHANGE_ORDER, ties=["is_status"])
        .with_next(ended="created")
        .with_running(
            status=running_max(when(col("is_status"), change_key())),
            holder=running_max(when(~col("is_status"), change_key())),
        )
        .where(col("status.to_string") == workflow.in_progress)
        .join(status_changes_by_issue.agg(F.max("created").alias("last_move")))
    )
    closed_intervals = timeline.rows.where("created < ended and ended <= last_move")
    return closed_intervals.selectExpr(
        "issue_id", "holder.to_string as assignee_key", "created", "ended"
    )


def split_intervals_by_month(intervals: DataFrame) -> DataFrame:
    """Split each interval from `created` to a later `ended` into one row per UTC month it overlaps.

    `month_start` is the first day of the row's month.
    """
    intervals = intervals.withColumn(
        "_last", timestamp_micros(unix_micros("ended") - 1)
    )
    first_month = trunc(utc_date("created"), "month")
    last_date = utc_date("_last")
    month_diff = (
        (year(last_date) - year(first_month)) * 12
        + month(last_date)
        - month(first_month)
    )
    months = intervals.withColumn("_nth", explode(sequence(lit(0), month_diff)))
    months = months.withColumn("month_start", add_months(first_month, "_nth")).drop(
        "_last", "_nth"
    )
    return months.withColumns(
        {
            "created": greatest("created", day_start("month_start")),
            "ended": least("ended", day_start(add_months("month_start", 1))),
        }
    )


def cycle_start(workflow: Workflow) -> Column:
    """Return an aggregate for when an issue first left the backlog. Re-entering does not reset it."""
    left_backlog_at = when(col("from_string") == workflow.backlog, col("created"))
    return F.min(left_backlog_at).alias("cycle_started")


def cycle_starts(changelog: DataFrame, workflow: Workflow) -> DataFrame:
    """Return `issue_id` and `cycle_started` without a sort, for jobs that do not need status intervals."""
    backlog_exits = field_changes(changelog, "status").where(
        col("from_string") == workflow.backlog
    )
    return backlog_exits.groupBy("issue_id").agg(cycle_start(workflow))


def interval_ticks(
    start: Column | str = "created", end: Column | str = "ended"
) -> Column:
    """Return an interval's duration in ticks, or 0 if it is still open or a timestamp is missing."""
    return coalesce(to_ticks(days_between(start, end)), lit(0))


def ticks_by_status(workflow: Workflow) -> dict[str, Column]:
    """Return per-status sums of `ticks`, keyed by mart column; null for a status never entered."""
    return {
        column: F.sum(when(col("to_string") == workflow.tracked[column], col("ticks")))
        for column in workflow.day_columns
    }


def aggregate_status_history(
    changelog: DataFrame, workflow: Workflow, wanted: DataFrame | None = None
) -> DataFrame:
    """Return one row per `issue_id` with `cycle_started`, days in each timed status and `status_rows`.

    The changelog is shuffled once and aggregated before it is joined to issues or their
    components, so those joins do not fan out by the length of an issue's history.
    """
    changes = field_changes(changelog, "status")
    intervals = status_intervals(changes, wanted).rows.withColumn(
        "ticks", interval_ticks()
    )
    return intervals.groupBy("issue_id").agg(
        cycle_start(workflow),
        F.sum(COPY_COUNT_COLUMN).alias("status_rows"),
        *(
            (ticks / TICKS_PER_DAY).alias(name)
            for name, ticks in ticks_by_status(workflow).items()
        ),
    )
