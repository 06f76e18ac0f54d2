"""Flow reports: throughput, work in progress and issue status over time."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    expr,
    isnull,
    lead,
    least,
    lit,
    max_by,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from leadline.functions import times
from leadline.functions.numbers import sum_or_zero
from leadline.functions.ordering import change_key
from leadline.functions.sizes import points_or_zero
from leadline.operators import history
from leadline.operators.calendar import join_calendar_days
from leadline.operators.distributions import with_percentile_rank
from leadline.operators.durations import with_history
from leadline.operators.issues import issue_teams, scoped_issues
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import leaves_only_result

MID_2023 = datetime(2023, 7, 1, tzinfo=UTC)


def weekly_throughput(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count created and completed issues per project and week, with a running total of open issues."""
    issues = scoped_issues(
        Tracker.open(spark, source).issues, settings.for_all_projects()
    )
    events = issues.where(col("created").isNotNull()).select(
        "project_key",
        points_or_zero(settings).alias("points"),
        expr("stack(2, created, false, done, true) as (at, finishes)"),
    )
    weekly_totals = (
        events.where(col("at").isNotNull())
        .withColumn("day", times.utc_date("at"))
        .groupBy("project_key", times.year_week_label("day").alias("year_week"))
        .agg(
            expr("count_if(not finishes) as created_issues"),
            count_if("finishes").alias("done_issues"),
            expr("sum(if(finishes, points, 0)) as done_points"),
        )
    )
    window = Window.partitionBy("project_key").orderBy("year_week")
    return weekly_totals.withColumn(
        "open_issues", expr("sum(created_issues - done_issues)").over(window)
    )


def cumulative_flow(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count issues per project and status at the end of each calendar day.

    Each status interval contributes +1 on its start date and -1 on its end date. The deltas are
    aggregated before the calendar join, so individual issues are never expanded to one row per day.
    """
    tracker = Tracker.open(spark, source)
    group_keys = ["project_key", "status"]
    start_date = times.utc_date("created")
    end_date = times.utc_date("ended")
    overnight_intervals = (
        history.status_intervals(history.timed_status_changes(tracker.status_log()))
        .where(col("to_string").isNotNull() & ~start_date.eqNullSafe(end_date))
        .join(history.select_with_issue_id(tracker.issues, "project_key"))
    )
    deltas = overnight_intervals.rows.select(
        "project_key",
        col("to_string").alias("status"),
        stack(lit(2), start_date, lit(1), end_date, lit(-1)).alias("day", "step"),
    )
    deltas_by_day = deltas.where(col("day") <= lit(settings.today)).groupBy(
        *group_keys, "day"
    )
    window = Window.partitionBy(*group_keys).orderBy("day")
    running_counts = deltas_by_day.agg(F.sum("step").alias("step")).withColumns(
        {
            "issues": F.sum("step").over(window),
            "until": least(date_sub(lead("day").over(window), 1), lit(settings.today)),
        }
    )
    daily_counts = join_calendar_days(
        running_counts.where("issues > 0"), "day", "until", tracker.calendar
    )
    return daily_counts.select("project_key", "dt", "status", "issues")


def board_as_of(
    spark: SparkSession, source: Source, at: datetime = MID_2023
) -> DataFrame:
    """Return each issue's status and assignee as of the timestamp `at`.

    The changelog does not record a field's initial value. It is taken from the old value of the
    first change after `at`, or from the issue's current value if the field never changed.
    """
    tracker = Tracker.open(spark, source)
    is_past = col("created") <= times.timestamp_literal(at)
    changes = tracker.changelog.where(
        "field_id in ('status', 'assignee') and created is not null"
    )
    changes = changes.select(
        "issue_id", "field_id", is_past.alias("past"), change_key().alias("change")
    )

    def nearest_change_aggs(field: str) -> list[Column]:
        return [
            expr(
                f"max(change) filter (where field_id = '{field}' and past) as {field}_before"
            ),
            expr(
                f"min(change) filter (where field_id = '{field}' and not past) as {field}_after"
            ),
        ]

    def value_as_of(field: str, current_col: str) -> Column:
        before = col(f"{field}_before")
        after = col(f"{field}_after")
        logged = when(before.isNotNull(), before.to_string).when(
            after.isNotNull(), after.from_string
        )
        return logged.otherwise(col(current_col)).alias(current_col)

    nearest = changes.groupBy("issue_id").agg(
        *nearest_change_aggs("status"), *nearest_change_aggs("assignee")
    )
    return with_history(tracker.issues.where(is_past), nearest).select(
        "id",
        "key",
        value_as_of("status", "status"),
        value_as_of("assignee", "assignee_key"),
        coalesce("status_before.created", "created").alias("status_since"),
    )


@leaves_only_result
def aging_work(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each open issue's time in its current status and the percentile rank of that duration.

    `share_shorter` is the exact fraction of closed intervals for the same project and status that
    were shorter.
    """
    tracker = Tracker.open(spark, source)
    status_log = tracker.status_log()
    tracked_statuses = list(settings.workflow.tracked.values())
    closed_intervals = (
        history.closed_status_intervals(status_log)
        .where(col("to_string").isin(tracked_statuses))
        .join(history.select_with_issue_id(tracker.issues, "project_key"))
        .rows.withColumnRenamed("to_string", "status")
        .withColumn("micros", times.micros_between("created", "ended"))
    )
    changes_by_issue = history.timed_status_changes(status_log).groupBy(
        col("issue_id").alias("id")
    )
    age_micros = times.micros_between(
        F.max("created"), times.timestamp_literal(settings.as_of)
    )
    open_issues = tracker.issues.where(
        isnull("done") & col("status").isin(tracked_statuses)
    )
    open_issues = open_issues.join(
        changes_by_issue.agg(age_micros.alias("micros")), "id"
    )
    ranked = with_percentile_rank(
        open_issues,
        closed_intervals,
        ["project_key", "status"],
        "micros",
        "share_shorter",
    )
    age_days = (col("micros") / times.MICROS_PER_DAY).alias("age_days")
    return ranked.select("key", "project_key", "status", age_days, "share_shorter")


def backlog_wait(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each issue's initial backlog wait and the count and duration of its returns to the backlog.

    No status change marks the start of the initial wait, so it is measured from issue creation.
    """
    tracker = Tracker.open(spark, source)
    backlog_status = settings.workflow.backlog
    issues = scoped_issues(tracker.issues, settings)
    changes = history.timed_status_changes(tracker.status_log())
    intervals = history.status_intervals(
        changes, wanted=history.select_with_issue_id(issues)
    ).without_repeats()
    is_return = col("to_string") == backlog_status
    issue_stats = intervals.rows.groupBy("issue_id").agg(
        F.min(change_key()).alias("first_move"),
        count_if(is_return).alias("returns"),
        F.sum(when(is_return, times.micros_between("created", "ended"))).alias(
            "return_micros"
        ),
    )
    never_left_backlog = isnull("first_move") & (col("status") == backlog_status)
    wait_end = when(
        col("first_move.from_string") == backlog_status, col("first_move.created")
    )
    wait_end = wait_end.when(
        never_left_backlog, times.timestamp_literal(settings.as_of)
    )
    return with_history(issues, issue_stats).select(
        "key",
        times.days_between("created", wait_end).alias("first_wait_days"),
        zeroifnull("returns").alias("return_count"),
        (zeroifnull("return_micros") / times.MICROS_PER_DAY).alias("return_days"),
    )


def peak_parallel_work(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the peak count of concurrent in-progress issues per team and month, and when it first occurred.

    Concurrency is a running sum of +1/-1 deltas at interval starts and ends. It is computed in two
    stages, within each minute and then across the month's minutes, so that no single task processes
    all of a team's events.
    """
    tracker = Tracker.open(spark, source)
    group_keys = ["team", "month_start"]
    issues = scoped_issues(tracker.issues, settings)
    teams = issue_teams(issues, tracker.components, tracker.component_teams)
    issue_ids = history.select_with_issue_id(issues)
    intervals = history.in_progress_intervals(
        tracker.status_log(), settings.workflow, issue_ids
    )
    deltas = (
        history.split_intervals_by_month(
            intervals.join(history.select_with_issue_id(teams, "team")).rows
        )
        .selectExpr(*group_keys, "stack(2, created, 1, ended, -1) as (at, step)")
        .groupBy(*group_keys, "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", times.period_number("at", timedelta(minutes=1)))
    )

    def earliest_peak_aggs(value_col: str) -> list[Column]:
        highest_then_earliest = struct(value_col, -unix_micros("at"))
        return [
            F.max(value_col).alias(value_col),
            max_by("at", highest_then_earliest).alias("at"),
        ]

    minute_window = Window.partitionBy(*group_keys, "minute").orderBy("at")
    minute_stats = (
        deltas.withColumn("rise", F.sum("step").over(minute_window))
        .groupBy(*group_keys, "minute")
        .agg(sum_or_zero("step").alias("step"), *earliest_peak_aggs("rise"))
    )
    start_count = F.sum("step").over(
        Window.partitionBy(*group_keys).orderBy("minute")
    ) - col("step")
    minute_peaks = minute_stats.withColumn("peak_issues", start_count + col("rise"))
    return (
        minute_peaks.groupBy(*group_keys)
        .agg(*earliest_peak_aggs("peak_issues"))
        .withColumn("month", times.year_month_label("month_start"))
        .selectExpr("team", "month", "peak_issues", "at as peak_at")
    )
