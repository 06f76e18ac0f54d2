"""Alternative breakdowns of the in-progress days that the workload mart reports by work type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, try_divide, when

from leadline.functions.numbers import sum_days
from leadline.functions.times import (
    micros_between,
    sum_micros_as_days,
    year_month_label,
)
from leadline.operators import history, workload
from leadline.operators import issues as issue_ops
from leadline.operators.joins import broadcast_if_small
from leadline.plans import marts
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result

_TEAM_MONTH_KEYS = ["team", *workload.MONTH_COLUMNS]


def workload_five_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each team's monthly workload using the finer-grained `settings.five_type_rules`."""
    facts = marts.load_team_facts(Tracker.open(spark, source), settings, failures=True)
    relabeled_facts = issue_ops.relabel_failures(facts, settings)
    effort = workload.sum_effort_by_month(
        relabeled_facts, settings.five_type_rules, by=["team"]
    )
    totals = workload.with_month_total(effort, by=["team"])
    return totals.withColumn("share", workload.month_share())


def workload_by_requester(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each team's monthly effort, split between business and internal requesters.

    A requester is internal if at least one issue in the project is assigned to them.
    """
    tracker = Tracker.open(spark, source)
    effort_by_reporter = _aggregate_effort_by(
        _load_dated_facts(tracker, settings), "reporter_key"
    )
    assignees = tracker.issues.where(issue_ops.in_project(settings))
    assignees = assignees.selectExpr(
        "assignee_key as reporter_key", "true as takes_issues"
    ).distinct()
    requester_type = (
        when(isnull("reporter_key"), "unknown")
        .when(col("takes_issues"), "internal")
        .otherwise("business")
    )
    effort = (
        effort_by_reporter.join(assignees, "reporter_key", "left")
        .groupBy(*_TEAM_MONTH_KEYS, requester_type.alias("requester"))
        .agg(
            F.sum("issues").alias("issues"),
            sum_days("in_progress_days").alias("in_progress_days"),
        )
    )
    month_total = F.sum("in_progress_days").over(Window.partitionBy(*_TEAM_MONTH_KEYS))
    return effort.withColumn("share", try_divide("in_progress_days", month_total))


@leaves_only_result
def workload_by_epic(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each team's monthly effort by epic. Issues without an epic are grouped under null."""
    tracker = Tracker.open(spark, source)
    facts = _load_dated_facts(tracker, settings).withColumnRenamed("epic", "parent")
    epics = issue_ops.select_epics(tracker.issues, settings)
    effort = (
        _aggregate_effort_by(facts, "parent")
        .join(epics, col("parent") == col("epic"), "left")
        .groupBy(*_TEAM_MONTH_KEYS, "epic", "epic_name")
        .agg(
            F.sum("issues").alias("issues"),
            sum_days("in_progress_days").alias("in_progress_days"),
        )
    )
    # The number of epics per month is unbounded, so join the monthly total instead of using a window.
    effort = Workspace(spark, "epic-workload").save("load", effort).rows
    totals = effort.groupBy(*_TEAM_MONTH_KEYS).agg(
        sum_days("in_progress_days").alias("month_total")
    )
    share = try_divide("in_progress_days", "month_total").alias("share")
    return effort.join(broadcast_if_small(totals), _TEAM_MONTH_KEYS).select(
        *effort.columns, share
    )


def workload_by_month_worked(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return in-progress days by team, issue type and the month in which the work took place."""
    tracker = Tracker.open(spark, source)
    scoped_issues = issue_ops.scoped_issues(tracker.issues, settings)
    issue_ids = history.select_with_issue_id(scoped_issues)
    intervals = history.in_progress_intervals(
        tracker.status_log(), settings.workflow, issue_ids
    )
    monthly_intervals = history.split_intervals_by_month(intervals.rows)
    monthly_durations = monthly_intervals.groupBy(
        col("issue_id").alias("id"), "month_start"
    ).agg(F.sum(micros_between("created", "ended")).alias("micros"))
    teams = issue_ops.issue_teams(
        scoped_issues, tracker.components, tracker.component_teams, "issue_type"
    )
    return (
        monthly_durations.join(teams, "id")
        .groupBy("team", "issue_type", year_month_label("month_start").alias("month"))
        .agg(
            sum_micros_as_days(col("micros") * col("team_components")).alias(
                "in_progress_days"
            ),
            count("*").alias("issues"),
        )
    )


def assignee_progress_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute in-progress days to the issue's assignee at the time; null means unassigned."""
    tracker = Tracker.open(spark, source)
    intervals = history.in_progress_intervals_by_assignee(
        tracker.changelog, settings.workflow
    )
    totals = intervals.groupBy("assignee_key").agg(
        sum_micros_as_days(micros_between("created", "ended")).alias(
            "in_progress_days"
        ),
        count_distinct("issue_id").alias("issues"),
    )
    with_names = totals.join(
        tracker.users.withColumnRenamed("key", "assignee_key"), "assignee_key", "left"
    )
    return with_names.select("assignee_key", "name", "in_progress_days", "issues")


def _load_dated_facts(tracker: Tracker, settings: Settings) -> DataFrame:
    return marts.load_team_facts(tracker, settings, only=col("created").isNotNull())


def _aggregate_effort_by(facts: DataFrame, column: str) -> DataFrame:
    """Pre-aggregate issue counts and days by team, month and `column`, ahead of a lookup join on it."""
    return facts.groupBy(*_TEAM_MONTH_KEYS, column).agg(
        count_distinct("id").alias("issues"),
        sum_days("in_progress_days").alias("in_progress_days"),
    )
