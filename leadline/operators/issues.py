"""Filter issues and enrich them with names, components, teams and calendar labels.

Lookup tables are broadcast only after a size check. Users and epics grow with the tracker; once they
are too large to broadcast, hot keys such as bot accounts and catch-all epics are salted instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.types import TimestampType

from leadline.functions import times
from leadline.operators.joins import (
    broadcast_if_small,
    hint_shuffle_hash_if_small,
    approx_hot_keys,
    deduplicate_by_keys,
    salted_join,
    will_be_broadcast,
)
from leadline.settings import Settings


def in_project(settings: Settings) -> Column:
    """Return a predicate for issues in the configured project, or all issues if none is set."""
    return (
        lit(True)
        if settings.project is None
        else col("project_key") == settings.project
    )


def in_scope(settings: Settings) -> Column:
    """Return a predicate for the project's deliverable work, excluding cancelled issues, epics and stories.

    Issues with a null status or type are out of scope.
    """
    return (
        in_project(settings)
        & (col("status") != settings.workflow.canceled)
        & col("issue_type").isNotNull()
        & ~col("issue_type").isin(*settings.excluded_types)
    )


def scoped_issues(issues: DataFrame, settings: Settings) -> DataFrame:
    """Return the issues that match `in_scope`."""
    return issues.where(in_scope(settings))


def select_epics(issues: DataFrame, settings: Settings) -> DataFrame:
    """Return `epic` and `epic_name` for every epic, regardless of project or status."""
    return issues.where(col("issue_type") == settings.epic_type).selectExpr(
        "key as epic", "summary as epic_name"
    )


def child_issues(issues: DataFrame, settings: Settings) -> DataFrame:
    """Return the issues that have a parent `epic`, excluding cancelled issues and self-references."""
    not_canceled = col("status") != settings.workflow.canceled
    return issues.where(not_canceled & (col("epic") != col("key")))


def done_or_now(settings: Settings) -> Column:
    """Return an issue's `done` timestamp, falling back to the run's `as_of` time for open issues."""
    return coalesce("done", times.timestamp_literal(settings.as_of))


class IssueProfile:
    """Issue statistics used for query planning, computed lazily in a single pass."""

    def __init__(self, issues: DataFrame, settings: Settings) -> None:
        self._issues, self._settings = issues, settings

    @cached_property
    def _statistics(self) -> Row:
        hot_key_aggs = (
            approx_hot_keys(name).alias(name)
            for name in ("assignee_key", "reporter_key", "epic")
        )
        is_mostly_in_scope = 2 * count_if(in_scope(self._settings)) > count("*")
        return self._issues.agg(
            *hot_key_aggs, is_mostly_in_scope.alias("mostly_in_scope")
        ).first()

    @property
    def mostly_in_scope(self) -> bool:
        """Whether more than half of all issues are in scope."""
        return self._statistics.mostly_in_scope

    def look_up(self, df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        """Left join on an account or epic key, salting hot keys such as bots and catch-all epics."""
        hot_keys = None if will_be_broadcast(lookup_df) else self._statistics[join_key]
        return salted_join(
            df, lookup_df, join_key, heavy=hot_keys, spread_by=["key"], unique=True
        )


def with_user_names(
    issues: DataFrame, users: DataFrame, profile: IssueProfile
) -> DataFrame:
    """Add the display names `assignee` and `reporter`; null for an unknown account."""
    for role in ("assignee", "reporter"):
        names = users.selectExpr(f"key as {role}_key", f"name as {role}")
        issues = profile.look_up(issues, names, f"{role}_key")
    return issues


def with_epic_names(
    df: DataFrame, epics: DataFrame, profile: IssueProfile
) -> DataFrame:
    """Add `epic_name` from the output of `select_epics`; null if the parent is missing or not an epic."""
    return profile.look_up(df, epics, "epic")


def explode_component_ids(issues: DataFrame) -> DataFrame:
    """Explode `components` into one row per `component_id`, dropping issues without components."""
    return issues.withColumn("component_id", explode("components")).drop("components")


def with_component_names(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` name for `component_id`; null for an unknown id."""
    names = components.selectExpr("id as component_id", "name as component")
    return df.join(broadcast_if_small(names), "component_id", "left")


def by_component(issues: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row per issue and distinct `component` name; unknown ids collapse into one null name.

    This needs no shuffle if the issues are already partitioned by `id`.
    """
    issue_components = with_component_names(explode_component_ids(issues), components)
    return deduplicate_by_keys(
        issue_components.drop("component_id"), ["id", "component"]
    )


def with_teams(df: DataFrame, component_teams: DataFrame) -> DataFrame:
    """Add the `team` that owns `component`; null if it has no owner."""
    return df.join(broadcast_if_small(component_teams), "component", "left")


def issue_teams(
    issues: DataFrame,
    components: DataFrame,
    component_teams: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Return one row per issue `id` and `team`, with its `team_components` count and `extra_cols`."""
    joined = join_component_teams(issues, components, component_teams).select(
        "id", "team", "component", *extra_cols
    )
    by_team = joined.repartition("id").groupBy("id", "team", *extra_cols)
    return by_team.agg(count_distinct("component").alias("team_components"))


def single_team_issues(
    issues: DataFrame, components: DataFrame, component_teams: DataFrame
) -> DataFrame:
    """Return `id` and `team` for the issues whose components belong to exactly one team."""
    by_issue = join_component_teams(issues, components, component_teams).groupBy("id")
    min_max_teams = by_issue.agg(
        F.min("team").alias("team"), F.max("team").alias("last_team")
    )
    return min_max_teams.where("team = last_team").select("id", "team")


def with_fail_list_flag(issues: DataFrame, fail_list: DataFrame) -> DataFrame:
    """Add `listed`, true if the issue's exact key appears in the fail list at least once."""
    listed_keys = hint_shuffle_hash_if_small(
        fail_list.select("key").distinct().withColumn("listed", lit(True))
    )
    return issues.join(listed_keys, "key", "left").withColumn(
        "listed", col("listed").isNotNull()
    )


def relabel_failures(df: DataFrame, settings: Settings) -> DataFrame:
    """Replace `issue_type` with the configured failure type for `listed` issues."""
    issue_type = when(col("listed"), settings.fail_type).otherwise(col("issue_type"))
    return df.withColumn("issue_type", issue_type)


def truncate_timestamps_to_utc_dates(df: DataFrame) -> DataFrame:
    """Truncate every timestamp column to its UTC date."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: times.utc_date(name) for name in timestamp_cols})


def with_calendar_labels(df: DataFrame) -> DataFrame:
    """Add week, month, year and year-week labels for the `issue_created` date."""
    return df.withColumns(
        {
            "week_created": times.week_label("issue_created"),
            "month_created": times.month_label("issue_created"),
            "year_created": times.year_label("issue_created"),
            "year_week_created": times.year_week_label("issue_created"),
        }
    )


def filter_to_lookback(df: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows with `issue_created` on or after the lookback start, including dates after `as_of`."""
    return df.where(col("issue_created") >= lit(settings.lookback_start))


def join_component_teams(
    issues: DataFrame, components: DataFrame, component_teams: DataFrame
) -> DataFrame:
    """Return one row per issue and `components` entry that a `team` owns. This needs no shuffle."""
    issue_components = with_component_names(explode_component_ids(issues), components)
    return with_teams(issue_components, component_teams).where(col("team").isNotNull())
