"""The per-component fact table and the three delivery marts derived from it.

    issues ---- names ---+                            +-- median mart (original issue types)
                         +-- metrics ---- facts ------+
    changelog -- totals -+   per issue    per         +-- relabel --+-- detailed mart
                                          component                 +-- workload mart

The grain is one row per issue and component name. An issue therefore counts twice for a team that
owns two of its components, and is excluded if it has no components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadline.functions.sizes import size_points
from leadline.functions.times import day_start
from leadline.operators import issues as issue_ops
from leadline.operators import workload
from leadline.operators.distributions import exact_medians
from leadline.operators.durations import with_durations
from leadline.operators.history import aggregate_status_history, select_with_issue_id
from leadline.operators.joins import will_be_broadcast
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import (
    MEDIAN_MART_SCHEMA,
    WORKLOAD_MART_SCHEMA,
    conform_to_schema,
    build_detailed_mart_schema,
)
from leadline.sources.tracker import Source, Tracker

MEDIAN_COLUMNS = ("ct_days", "in_progress_days", "lt_days")


def build_issue_metrics(
    tracker: Tracker,
    settings: Settings,
    *,
    only: Column | None = None,
    names: bool = False,
    failures: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return one row per in-scope issue with its story points and durations, partitioned by `id`.

    `only` is an additional filter pushed down to the scan. `names` adds user and epic names, and
    `failures` adds the `listed` flag; both are opt-in because the optimizer would keep their joins
    even when the columns are unused. `history` replaces the full status totals per `issue_id`.
    """
    issues_df = issue_ops.scoped_issues(tracker.issues, settings)
    if only is not None:
        issues_df = issues_df.where(only)
    profile = issue_ops.IssueProfile(tracker.issues, settings)
    if history is None:
        # Prefiltering the changelog costs more than it saves when most issues are in scope.
        skip_prefilter = names and only is None and profile.mostly_in_scope
        issue_ids_df = None if skip_prefilter else select_with_issue_id(issues_df)
        history = aggregate_status_history(
            tracker.status_log(), settings.workflow, issue_ids_df
        )
    issues_df = issues_df.withColumn("sp", size_points(settings)).drop(
        "summary", "sprints", "labels"
    )
    # Each lookup join may shuffle the issues, so run the ones that add the fewest bytes first.
    if failures:
        issues_df = issue_ops.with_fail_list_flag(issues_df, tracker.fail_list)
    if names:
        issues_df = issue_ops.with_user_names(issues_df, tracker.users, profile)
        issues_df = issue_ops.with_epic_names(
            issues_df, issue_ops.select_epics(tracker.issues, settings), profile
        )
    return with_durations(issues_df.repartition("id"), history, settings)


def build_component_facts(metrics_df: DataFrame, tracker: Tracker) -> DataFrame:
    """Expand issue metrics to one row per component name, adding team, dates and calendar labels."""
    dated_df = issue_ops.truncate_timestamps_to_utc_dates(
        metrics_df.withColumnRenamed("created", "issue_created")
    )
    issue_components_df = issue_ops.by_component(dated_df, tracker.components)
    return issue_ops.with_calendar_labels(
        issue_ops.with_teams(issue_components_df, tracker.component_teams)
    )


def build_team_facts(metrics_df: DataFrame, tracker: Tracker) -> DataFrame:
    """Return the component facts that have a team assigned."""
    return build_component_facts(metrics_df, tracker).where(col("team").isNotNull())


def load_team_facts(
    tracker: Tracker,
    settings: Settings,
    *,
    team: str | None = None,
    only: Column | None = None,
    failures: bool = False,
) -> DataFrame:
    """Load the facts for one team or all teams, prefiltering the status history before its shuffle."""
    team_filter = lit(True) if team is None else col("team") == team
    issues_df = issue_ops.scoped_issues(tracker.issues, settings).where(
        lit(True) if only is None else only
    )
    # With few issues, filtering them by team takes longer than shuffling their history.
    if not will_be_broadcast(select_with_issue_id(issues_df)):
        issue_teams_df = issue_ops.join_component_teams(
            issues_df, tracker.components, tracker.component_teams
        )
        issues_df = issue_teams_df.where(team_filter)
    history_df = aggregate_status_history(
        tracker.status_log(), settings.workflow, select_with_issue_id(issues_df)
    )
    metrics_df = build_issue_metrics(
        tracker, settings, only=only, failures=failures, history=history_df
    )
    return build_team_facts(metrics_df, tracker).where(team_filter)


def load_recent_team_facts(tracker: Tracker, settings: Settings) -> DataFrame:
    """Load the team facts in the lookback period, using a date filter that supports predicate pushdown."""
    is_recent = col("created") >= day_start(lit(settings.lookback_start))
    return load_team_facts(tracker, settings, only=is_recent)


def load_workload_facts(tracker: Tracker, settings: Settings) -> DataFrame:
    """Load the facts for the workload mart's team, including the `listed` flag."""
    return load_team_facts(
        tracker, settings, team=settings.workload_team, failures=True
    )


def detailed_mart(facts_df: DataFrame, settings: Settings) -> DataFrame:
    """Return all metrics per issue and component, with issues on the fail list relabelled."""
    relabelled_df = issue_ops.relabel_failures(facts_df, settings)
    return conform_to_schema(
        relabelled_df, build_detailed_mart_schema(settings.workflow)
    )


def median_mart(facts_df: DataFrame, settings: Settings) -> DataFrame:
    """Return exact median durations of recent issues, open or finished, by team and original type."""
    recent_df = issue_ops.filter_to_lookback(facts_df, settings).where(
        col("team").isNotNull()
    )
    return conform_to_schema(
        exact_medians(recent_df, ["team", "issue_type"], MEDIAN_COLUMNS),
        MEDIAN_MART_SCHEMA,
    )


def workload_mart(facts_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one team's in-progress days broken down by creation month and load type."""
    team_df = workload.select_team_rows(
        issue_ops.relabel_failures(facts_df, settings), settings.workload_team
    )
    effort_df = workload.sum_effort_by_month(team_df, settings.workload_rules)
    return conform_to_schema(workload.with_percentage(effort_df), WORKLOAD_MART_SCHEMA)


def issue_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return story points, team, calendar labels and all durations per issue and component.

    This is the detailed mart before failures are relabelled.
    """
    tracker = Tracker.open(spark, source)
    facts_df = build_component_facts(
        build_issue_metrics(tracker, settings, names=True), tracker
    )
    return conform_to_schema(facts_df, build_detailed_mart_schema(settings.workflow))
