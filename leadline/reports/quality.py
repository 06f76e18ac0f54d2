"""Data quality reports on the source tables and the impact of defects on the marts."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    lag,
    lead,
    lit,
    lower,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from leadline.functions.numbers import sum_or_zero
from leadline.functions.ordering import CHANGE_ORDER
from leadline.functions.times import (
    MICROS_PER_HOUR,
    day_start,
    micros_between,
    to_micros,
    utc_date,
)
from leadline.operators import history
from leadline.operators import issues as issue_ops
from leadline.operators.joins import look_up
from leadline.operators.timeline import COPY_COUNT_COLUMN, Timeline, running_max
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result


def source_quality_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the source rows affected by each defect that silently drops or distorts mart rows.

    Rows are pre-aggregated before the lookups so that hot keys, such as bot accounts and catch-all
    epics, do not skew the joins.
    """
    tracker = Tracker.open(spark, source)
    issues = tracker.issues

    def build_lookup(df: DataFrame, key: str, column: str) -> DataFrame:
        return df.selectExpr(f"{key} as {column}", f"1 as {column}_found")

    def unmatched_expr(column: str) -> str:
        return f"({column} is not null and {column}_found is null)"

    exploded_components = (
        issues.groupBy("components")
        .count()
        .withColumn("id", explode_outer("components"))
    )
    component_counts = exploded_components.join(
        build_lookup(tracker.components, "id", "id"), "id", "left"
    )
    component_counts = component_counts.groupBy("components", "count").agg(
        count("id_found").alias("found")
    )
    user_counts = issues.groupBy("assignee_key", "reporter_key").count()
    for user_col in ("assignee_key", "reporter_key"):
        user_counts = look_up(
            user_counts,
            build_lookup(tracker.users, "key", user_col),
            user_col,
            like=issues,
        )
    epics = issue_ops.select_epics(issues, settings)
    epic_counts = (
        issues.groupBy("epic")
        .count()
        .join(build_lookup(epics, "epic", "epic"), "epic", "left")
    )
    issue_lookup = issues.selectExpr(
        "id as issue_id", "created as issue_created", "1 as issue_id_found"
    )
    change_counts = tracker.changelog.groupBy(*history.CHANGE_DEDUP_KEYS).count()

    check_results = [
        _summarise_checks(
            issues.withColumn("count", lit(1)),
            "issues",
            no_status_or_type=_row_count_if("status is null or issue_type is null"),
            no_created=_row_count_if("created is null"),
            done_before_created=_row_count_if("done < created"),
            no_components=_row_count_if("components is null or size(components) = 0"),
        ),
        _summarise_checks(
            component_counts,
            "issues",
            unknown_component=_row_count_if("found < array_size(components)"),
        ),
        _summarise_checks(
            user_counts,
            "issues",
            unknown_user=_row_count_if(
                f"{unmatched_expr('assignee_key')} or {unmatched_expr('reporter_key')}"
            ),
        ),
        _summarise_checks(
            epic_counts, "issues", bad_epic=_row_count_if(unmatched_expr("epic"))
        ),
        _summarise_checks(
            look_up(change_counts, issue_lookup, "issue_id", like=tracker.changelog),
            "changelog",
            unknown_issue=_row_count_if(unmatched_expr("issue_id")),
            no_time=_row_count_if("created is null"),
            before_creation=_row_count_if("created < issue_created"),
            repeat=col("count") - 1,
        ),
    ]
    return reduce(DataFrame.union, check_results)


def _row_count_if(condition: str) -> Column:
    return when(expr(condition), col("count"))


def _summarise_checks(
    counts: DataFrame, table_name: str, **checks: Column
) -> DataFrame:
    """Return one summary row per check, where each input row represents `count` source rows."""
    check_aggs = (
        sum_or_zero(bad_count).alias(name) for name, bad_count in checks.items()
    )
    totals = counts.agg(sum_or_zero("count").alias("total_rows"), *check_aggs)
    results = totals.unpivot("total_rows", list(checks), "check_name", "bad_rows")
    return results.select(
        lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
    )


def mart_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count issues by reason for exclusion from the median mart, using the first rule each one fails."""
    tracker = Tracker.open(spark, source)
    scoped = issue_ops.scoped_issues(tracker.issues, settings)
    issues_with_team = issue_ops.issue_teams(
        scoped, tracker.components, tracker.component_teams
    )
    issues_with_team = issues_with_team.selectExpr("id", "true as has_team").distinct()
    reason = (
        when(~issue_ops.in_project(settings), "other_project")
        .when(expr("status is null or issue_type is null"), "no_status_or_type")
        .when(col("status") == settings.workflow.canceled, "canceled")
        .when(col("issue_type").isin(*settings.excluded_types), "epic_or_story")
        .when(expr("components is null or size(components) = 0"), "no_components")
        .when(col("has_team").isNull(), "no_team")
        .when(col("created").isNull(), "no_created")
        .when(col("created") < day_start(lit(settings.lookback_start)), "too_old")
        .otherwise("counted")
    )
    counts = (
        tracker.issues.join(issues_with_team, "id", "left")
        .groupBy(reason.alias("reason"))
        .agg(count("*").alias("issues"), count_if(isnull("done")).alias("open_issues"))
    )
    return counts.withColumn(
        "share", col("issues") / tracker.issues.agg(count("*")).scalar()
    )


@leaves_only_result
def history_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find status changes that start from a status the issue was not in, which suggests missing rows.

    Changes with the same timestamp have no defined order. A change is therefore not reported if its
    old status matches the new status of any change at the issue's previous timestamp, or of another
    change at the same timestamp.
    """
    changes = history.timed_status_changes(Tracker.open(spark, source).status_log())
    timeline = history.change_timeline(changes, latest_first=True)
    timeline = timeline.with_next(preceded_at="created").without_repeats()
    matches_previous = (
        lead(array("to_string")).over(timeline.window).eqNullSafe(array("from_string"))
    )
    previous_at = expr("max(nullif(preceded_at, created))").over(timeline.peers)
    is_tied = count("*").over(timeline.peers) > 1
    precedes_tie = lag("created", 1).over(timeline.window) == lag("created", 2).over(
        timeline.window
    )
    flagged = timeline.rows.select(
        "issue_id",
        *CHANGE_ORDER,
        previous_at.alias("previous_at"),
        (previous_at.isNotNull() & ~matches_previous).alias("suspect"),
        (is_tied | precedes_tie | timeline.follows_cut).alias("unseen"),
    )
    # Nearly all changes match the adjacent row. The rest can only match a row the window did not compare
    # them with: one at or just before a tied timestamp, or one across a window partition boundary.
    candidates = (
        Workspace(spark, "chain-breaks")
        .save("rows", flagged.where("suspect or unseen"))
        .rows
    )
    breaks = candidates.where("suspect")
    other_changes = candidates.where("unseen").selectExpr(
        "issue_id as other_issue",
        "created as other_at",
        "from_string as other_from",
        "to_string as other_to",
    )
    is_predecessor = expr("other_issue = issue_id and other_to <=> from_string")
    is_same_change = expr("other_from <=> from_string and other_to <=> to_string")
    breaks = breaks.join(
        other_changes, is_predecessor & expr("other_at = previous_at"), "anti"
    )
    breaks = breaks.join(
        other_changes,
        is_predecessor & expr("other_at = created") & ~is_same_change,
        "anti",
    )
    return breaks.drop("suspect", "unseen")


def status_snapshot_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find issues whose current status matches none of the statuses logged at their latest status change."""
    tracker = Tracker.open(spark, source)
    latest_per_status = (
        history.timed_status_changes(tracker.status_log())
        .where(col("to_string").isNotNull())
        .groupBy(col("issue_id").alias("id"), "to_string")
        .agg(F.max("created").alias("entered"))
    )
    latest_then_smallest = struct(-unix_micros("entered"), "to_string")
    comparison = (
        latest_per_status.join(tracker.issues, "id")
        .groupBy("id", "key", "status")
        .agg(
            min_by("to_string", latest_then_smallest).alias("logged_status"),
            F.max("entered").alias("last_changed"),
            expr("max(entered) filter (where to_string = status) as own_entry"),
        )
    )
    return comparison.where("not own_entry <=> last_changed").drop("own_entry")


def late_change_profile(
    spark: SparkSession, source: Source, on_time: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Summarise late-arriving and out-of-order changelog rows per load date.

    This shows the lookback window that an incremental refresh based on event time would need.
    """
    changes = Tracker.open(spark, source).changelog.select(
        "issue_id", "loaded_at", "created"
    )
    # Rows within a load are sorted by `created`, so a newer change can only come from an earlier load.
    timeline = Timeline.of(changes, ["issue_id"], ["loaded_at", "created"])
    with_running_max = timeline.with_running(newest=running_max(col("created"))).rows
    delay = micros_between("created", "loaded_at")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col(COPY_COUNT_COLUMN)))

    return with_running_max.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.sum(COPY_COUNT_COLUMN).alias("row_count"),
        count_rows_where(isnull("created")).alias("untimed_rows"),
        count_rows_where(delay > to_micros(on_time)).alias("late_rows"),
        (F.max(delay) / MICROS_PER_HOUR).alias("max_delay_hours"),
        count_rows_where(col("newest") > col("created")).alias("out_of_order_rows"),
    )


def fail_list_review(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the manually maintained fail list with project issues whose summary has the fail marker."""
    tracker = Tracker.open(spark, source)
    has_marker = contains(lower("summary"), lit(settings.fail_marker.lower()))
    is_marked = (issue_ops.in_project(settings) & has_marker).eqNullSafe(True)
    issues = tracker.issues.select("key", "summary", is_marked.alias("marked"))
    joined = issues.join(tracker.fail_list.groupBy("key").count(), "key", "full")
    verdict = (
        when(isnull("marked"), "unknown_key")
        .when(~col("marked"), "not_marked")
        .when(isnull("count"), "not_listed")
        .otherwise("confirmed")
    )
    return joined.where("marked or count is not null").select(
        "key",
        verdict.alias("verdict"),
        zeroifnull("count").alias("times_listed"),
        "summary",
    )
