"""Standalone queries for each step of the mart build, for tracing the lineage of published values.

Each query runs the same operators as the marts and stops after the step it is named for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from leadline.functions.numbers import round_scaled
from leadline.functions.sizes import size_points
from leadline.functions.times import days_between, parse_timestamp, utc_date
from leadline.operators import durations, history, sprints, workload
from leadline.operators import issues as issue_ops
from leadline.operators.distributions import exact_medians
from leadline.operators.joins import look_up
from leadline.operators.timeline import Timeline
from leadline.plans import marts
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import WORKLOAD_MART_SCHEMA, conform_to_schema
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import leaves_only_result

# Steps that expand issues to one row per issue and component.


def issue_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the issues in scope for the marts."""
    return issue_ops.scoped_issues(Tracker.open(spark, source).issues, settings)


def user_names(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the display names of each issue's assignee and reporter."""
    tracker = Tracker.open(spark, source)
    issues_df = issue_scope(spark, tracker, settings)
    enriched_df = issue_ops.with_user_names(
        issues_df, tracker.users, issue_ops.IssueProfile(issues_df, settings)
    )
    return enriched_df.select(
        "key", "assignee_key", "assignee", "reporter_key", "reporter"
    )


def epic_names(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the title of each issue's epic."""
    tracker = Tracker.open(spark, source)
    issues_df = issue_scope(spark, tracker, settings)
    epics_df = issue_ops.select_epics(tracker.issues, settings)
    enriched_df = issue_ops.with_epic_names(
        issues_df, epics_df, issue_ops.IssueProfile(issues_df, settings)
    )
    return enriched_df.select("key", "epic", "epic_name")


def story_points(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the story points derived from each issue's labels."""
    points = size_points(settings).alias("sp")
    return issue_scope(spark, source, settings).select("key", "labels", points)


def effective_end(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the end timestamp used to measure each issue's durations."""
    end_time = issue_ops.done_or_now(settings).alias("done_or_now")
    return issue_scope(spark, source, settings).select("key", "done", end_time)


def lead_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each issue's lead time: days from creation to its effective end."""
    days = durations.lead_days(settings).alias("lt_days")
    return issue_scope(spark, source, settings).select("key", days)


def coerce_timestamp(spark: SparkSession, source: Source) -> DataFrame:
    """Return each creation time in the raw feed as both the original string and a parsed timestamp."""
    updates_df = Tracker.open(spark, source).issue_updates.withColumnRenamed(
        "created", "created_text"
    )
    return updates_df.select(
        "seq", "created_text", parse_timestamp("created_text").alias("created")
    )


def timestamps_to_dates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each issue's creation and completion dates in UTC."""
    dated_df = issue_ops.truncate_timestamps_to_utc_dates(
        issue_scope(spark, source, settings)
    )
    return dated_df.select("key", "created", "done")


def calendar_labels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reporting week, month and year of each issue."""
    issues_df = issue_scope(spark, source, settings)
    dated_df = issues_df.select("key", utc_date("created").alias("issue_created"))
    return issue_ops.with_calendar_labels(dated_df)


def explode_components(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each issue's component list into one row per element."""
    exploded_df = issue_ops.explode_component_ids(issue_scope(spark, source, settings))
    return exploded_df.select("key", "component_id")


def component_names(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the name for each of an issue's component IDs."""
    tracker = Tracker.open(spark, source)
    component_ids_df = explode_components(spark, tracker, settings)
    return issue_ops.with_component_names(component_ids_df, tracker.components).select(
        *component_ids_df.columns, "component"
    )


def distinct_issue_rows(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per issue and component name, which is the grain of the detailed mart."""
    tracker = Tracker.open(spark, source)
    issue_components_df = issue_ops.by_component(
        issue_scope(spark, tracker, settings), tracker.components
    )
    return issue_components_df.select("key", "component")


def team_assignment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the team assigned to each issue and component."""
    tracker = Tracker.open(spark, source)
    issue_components_df = distinct_issue_rows(spark, tracker, settings)
    return issue_ops.with_teams(issue_components_df, tracker.component_teams).select(
        "key", "component", "team"
    )


def zip_components_sprints(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Zip the component and sprint lists of the project's issues by position."""
    issues_df = Tracker.open(spark, source).issues.where(issue_ops.in_project(settings))
    return sprints.zip_components_and_sprints(issues_df).select(
        "key", "component_id", "sprint"
    )


def sprint_filter(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the zipped component and sprint pairs that match `settings.sprint`."""
    issues_df = Tracker.open(spark, source).issues.where(issue_ops.in_project(settings))
    return sprints.find_sprint_positions(issues_df, settings.sprint).select(
        "key", "component_id", "sprint"
    )


# Steps that aggregate the changelog to per-issue totals.


def status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the changelog rows for the status field."""
    return history.field_changes(Tracker.open(spark, source).status_log(), "status")


def issue_changes_join(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status changes of in-scope issues, joined to their issue keys."""
    tracker = Tracker.open(spark, source)
    issue_keys_df = history.select_with_issue_id(
        issue_scope(spark, tracker, settings), "key"
    )
    changes_df = look_up(
        status_changes(spark, tracker),
        issue_keys_df,
        "issue_id",
        how="inner",
        spread_by=["created"],
    )
    return changes_df.select("key", "from_string", "to_string", "created")


def transition_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank status changes by time within each issue and source status."""
    timeline = history.change_timeline(status_changes(spark, source))
    ranked_df = timeline.with_rank("rank", within="from_string").every_copy()
    return ranked_df.select("issue_id", "from_string", "to_string", "created", "rank")


def status_end(spark: SparkSession, source: Source) -> DataFrame:
    """Return each status change with the timestamp of the issue's next status change."""
    intervals_df = _load_status_intervals(spark, source).every_copy(ended="created")
    return intervals_df.select(
        "issue_id", "from_string", "to_string", "created", "ended"
    )


def tracked_intervals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the intervals spent in tracked statuses."""
    is_tracked = col("to_string").isin(*settings.workflow.tracked.values())
    intervals_df = (
        _load_status_intervals(spark, source)
        .where(is_tracked)
        .every_copy(ended="created")
    )
    return intervals_df.select("issue_id", "to_string", "created", "ended")


def interval_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each tracked interval's duration in days to four decimals, or null if it is still open."""
    days = round_scaled(days_between("created", "ended"), 4)
    return tracked_intervals(spark, source, settings).withColumn("days", days)


def status_days(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the total days each issue spent in each tracked status."""
    totals_df = history.aggregate_status_history(
        Tracker.open(spark, source).status_log(), settings.workflow
    )
    return totals_df.select("issue_id", *settings.workflow.day_columns)


def first_backlog_exit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time each issue first left the backlog."""
    return history.cycle_starts(
        Tracker.open(spark, source).changelog, settings.workflow
    )


# Steps that join issues with their status history.


def cycle_time(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each issue's cycle time: days from first leaving the backlog to its effective end."""
    tracker = Tracker.open(spark, source)
    cycle_starts_df = first_backlog_exit(spark, tracker, settings)
    metrics_df = durations.with_durations(
        issue_scope(spark, tracker, settings), cycle_starts_df, settings
    )
    return metrics_df.select("key", "ct_days")


def issue_history_join(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join issues to their status intervals. An issue with no history gets one row with nulls."""
    tracker = Tracker.open(spark, source)
    issues_df = history.select_with_issue_id(
        issue_scope(spark, tracker, settings), "key", "status"
    )
    joined_df = history.with_status_history(issues_df, tracker.status_log(), "left")
    return joined_df.select(
        "key",
        "status",
        "from_string",
        "to_string",
        "log_created",
        "rank",
        "status_ended",
    )


def attach_issue_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each issue's cycle time and days per status, repeated for each of its components."""
    tracker = Tracker.open(spark, source)
    issue_components_df = issue_ops.by_component(
        marts.build_issue_metrics(tracker, settings), tracker.components
    )
    return issue_components_df.select(
        "key", "component", "ct_days", *settings.workflow.day_columns
    )


def mart_projection(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the facts to keys and measures, dropping arrays, helper columns and display names."""
    tracker = Tracker.open(spark, source)
    facts_df = marts.build_component_facts(
        marts.build_issue_metrics(tracker, settings), tracker
    )
    measure_columns = ["sp", "ct_days", "lt_days", *settings.workflow.day_columns]
    return facts_df.select("key", "component", "team", "issue_type", *measure_columns)


# Steps that build the median mart from the facts.


def recent_issues(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the input rows of the median mart."""
    facts_df = marts.load_recent_team_facts(Tracker.open(spark, source), settings)
    output_columns = [
        "key",
        "component",
        "team",
        "issue_type",
        "issue_created",
        *marts.MEDIAN_COLUMNS,
    ]
    return facts_df.select(*output_columns)


@leaves_only_result
def median_by_team_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all-time medians by team and issue type, for comparison with the recent medians."""
    facts_df = marts.load_team_facts(Tracker.open(spark, source), settings)
    return exact_medians(facts_df, ["team", "issue_type"], marts.MEDIAN_COLUMNS)


# Steps that build the workload mart from the facts.


def override_issue_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each issue's type before and after the fail list is applied."""
    tracker = Tracker.open(spark, source)
    issues_df = issue_scope(spark, tracker, settings).withColumn(
        "original_type", col("issue_type")
    )
    flagged_df = issue_ops.with_fail_list_flag(issues_df, tracker.fail_list)
    return issue_ops.relabel_failures(flagged_df, settings).select(
        "key", "original_type", "issue_type"
    )


def team_slice(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the input rows of the workload mart."""
    facts_df = marts.load_workload_facts(Tracker.open(spark, source), settings)
    return workload.select_team_rows(
        issue_ops.relabel_failures(facts_df, settings), settings.workload_team
    )


def split_rows_by_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode the team's rows into one row per allocated load type."""
    allocated_df = workload.apply_load_rules(
        team_slice(spark, source, settings), settings.workload_rules
    )
    return allocated_df.select(
        "key", "issue_type", "in_progress_days", "load_type", "weight"
    )


def classify_load_type(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count issues by issue type and load type, which reveals the issue types that have no rule."""
    grouped_by_type = override_issue_type(spark, source, settings).groupBy("issue_type")
    allocated_df = workload.apply_load_rules(
        grouped_by_type.agg(count("*").alias("issues")), settings.workload_rules
    )
    return allocated_df.select("issue_type", "load_type", "issues")


def weighted_effort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weighted days that each of the team's rows contributes to each load type."""
    allocated_df = workload.apply_load_rules(
        team_slice(spark, source, settings), settings.workload_rules
    )
    return allocated_df.select(
        "key", "load_type", expr("in_progress_days * weight as effort_days")
    )


def monthly_load(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the team's in-progress days per creation month and load type."""
    return _compute_monthly_effort(spark, source, settings)


def monthly_total(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the team's total in-progress days per creation month."""
    grouped_by_month = _compute_monthly_effort(spark, source, settings).groupBy(
        *workload.MONTH_COLUMNS
    )
    return grouped_by_month.agg(
        F.sum("in_progress_days").alias("in_progress_days_month")
    )


def attach_month_total(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each load type's in-progress days along with the monthly total."""
    return workload.with_month_total(_compute_monthly_effort(spark, source, settings))


def load_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each load type's percentage of the monthly total."""
    percentages_df = workload.with_percentage(
        _compute_monthly_effort(spark, source, settings)
    )
    return percentages_df.select(*workload.MONTH_COLUMNS, "load_type", "percentage")


def conform_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the workload conformed to the mart schema, exactly as it would be published."""
    return conform_to_schema(
        workload.with_percentage(_compute_monthly_effort(spark, source, settings)),
        WORKLOAD_MART_SCHEMA,
    )


def _load_status_intervals(spark: SparkSession, source: Source) -> Timeline:
    return history.status_intervals(status_changes(spark, source))


def _compute_monthly_effort(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return workload.sum_effort_by_month(
        team_slice(spark, source, settings), settings.workload_rules
    )
