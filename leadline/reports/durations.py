"""Duration reports: trends, estimates versus actuals, and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    lit,
    product,
    rank,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    try_divide,
    when,
)

from leadline.functions.numbers import floor_divide, sum_or_zero, to_ticks
from leadline.functions.times import MICROS_PER_DAY, micros_between, year_month_label
from leadline.operators.calendar import to_working_time
from leadline.operators.distributions import (
    Percentile,
    exact_medians,
    exact_percentiles,
)
from leadline.operators.durations import with_history
from leadline.operators.history import cycle_starts
from leadline.operators.issues import done_or_now, relabel_failures, scoped_issues
from leadline.operators.joins import broadcast_if_small, deduplicate_by_keys
from leadline.plans import marts
from leadline.settings import DEFAULTS, Settings
from leadline.sources.counting import log_rows_written
from leadline.sources.folder import Folder, safe_partition_value
from leadline.sources.targets import Location, resolve_output_folder
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result


@leaves_only_result
def all_project_medians(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: Location = None,
) -> DataFrame:
    """Publish the median mart for all projects in one run, as a single table partitioned by project."""
    facts_df = marts.load_recent_team_facts(
        Tracker.open(spark, source), settings.for_all_projects()
    )
    medians_df = exact_medians(
        facts_df, ["project_key", "team", "issue_type"], marts.MEDIAN_COLUMNS
    )
    output_df = medians_df.withColumn(
        "project", safe_partition_value(col("project_key"))
    )
    folder = Folder(resolve_output_folder(spark, target, "medians"))
    table_name = "all_project_medians"
    log_rows_written(
        table_name, folder.replace(output_df, table_name, partition_by=["project"])
    )
    return folder.read(spark, table_name, output_df.schema).drop("project")


@leaves_only_result
def rolling_medians(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return medians over the lookback period preceding the first of each month, up to the run date.

    Durations are computed as of the run time, not as of each report date.
    """
    tracker = Tracker.open(spark, source)
    facts_df = marts.load_team_facts(tracker, settings)
    days_back = explode(sequence(lit(1), lit(settings.lookback_days)))
    lookback_dates_df = (
        tracker.calendar.where(
            (dayofmonth("dt") == 1) & (col("dt") <= lit(settings.today))
        )
        .select("dt", days_back.alias("days_back"))
        .selectExpr("dt as report_date", "date_sub(dt, days_back) as issue_created")
    )
    report_facts_df = facts_df.join(
        broadcast_if_small(lookback_dates_df), "issue_created"
    )
    return exact_medians(
        report_facts_df, ["report_date", "team", "issue_type"], marts.MEDIAN_COLUMNS
    )


def working_day_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lead and cycle time of each in-scope issue, counting only time on working days."""
    tracker = Tracker.open(spark, source)
    cycle_starts_df = cycle_starts(tracker.changelog, settings.workflow)
    issues_df = with_history(scoped_issues(tracker.issues, settings), cycle_starts_df)
    timestamps_df = issues_df.select(
        "key", "created", "cycle_started", done_or_now(settings).alias("ended")
    )
    working_time_df = to_working_time(
        timestamps_df, ["created", "cycle_started", "ended"], tracker.calendar
    )
    return working_time_df.select(
        "key",
        (expr("ended - created") / MICROS_PER_DAY).alias("lt_work_days"),
        (expr("ended - cycle_started") / MICROS_PER_DAY).alias("ct_work_days"),
    )


@leaves_only_result
def size_calibration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return in-progress and cycle time percentiles of finished issues by team and story points."""
    percentile_specs = {
        "progress_p50": Percentile("in_progress_days", 0.5),
        "progress_p85": Percentile("in_progress_days", 0.85),
        "cycle_p50": Percentile("ct_days", 0.5),
        "cycle_p85": Percentile("ct_days", 0.85),
    }
    finished_df = _get_finished_issues_by_team(Tracker.open(spark, source), settings)
    percentiles_df = exact_percentiles(finished_df, ["team", "sp"], percentile_specs)
    return percentiles_df.withColumnRenamed("row_count", "issues")


def effort_per_point_fit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a least-squares regression of in-progress days on story points, per team and issue type.

    The slope and intercept are null when all issues in a group have the same story points.
    """
    finished_df = _get_finished_issues_by_team(Tracker.open(spark, source), settings)
    sizes_differ = F.min("sp") < F.max("sp")
    return (
        finished_df.where("sp is not null and in_progress_days is not null")
        .groupBy("team", "issue_type")
        .agg(
            count("*").alias("issues"),
            when(sizes_differ, regr_slope("in_progress_days", "sp")).alias(
                "days_per_point"
            ),
            when(sizes_differ, regr_intercept("in_progress_days", "sp")).alias(
                "base_days"
            ),
            avg("sp").alias("mean_points"),
            avg("in_progress_days").alias("mean_days"),
        )
    )


def slowest_issues(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, places: int = 10
) -> DataFrame:
    """Return the top issues by cycle time per team and completion month, with their longest status.

    Spark limits each group to its top `places` rows within each task before the shuffle.
    """
    finished_df = _get_finished_issues_by_team(Tracker.open(spark, source), settings)
    tracked_statuses = settings.workflow.tracked
    max_days = greatest(*tracked_statuses)
    longest_status = coalesce(
        *(when(col(c) == max_days, status) for c, status in tracked_statuses.items())
    )
    rank_window = Window.partitionBy("team", "done_month").orderBy(
        desc("ct_days"), "key"
    )
    return (
        finished_df.where(col("ct_days").isNotNull())
        .withColumns(
            {"done_month": year_month_label("done"), "longest_status": longest_status}
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "team",
            "done_month",
            "place",
            "key",
            "issue_type",
            "ct_days",
            "longest_status",
        )
    )


@leaves_only_result
def cycle_time_outliers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return finished issues whose cycle time exceeds the upper Tukey fence for their team and type."""
    tracker = Tracker.open(spark, source)
    group_columns = ["team", "issue_type"]
    cycle_starts_df = cycle_starts(tracker.changelog, settings.workflow)
    # Use whole hundredths of a day so the quartiles and fence are exact and floating-point error
    # cannot turn a value equal to the fence into an outlier.
    cycle_times_df = (
        _get_finished_issues_by_team(tracker, settings, cycle_starts_df)
        .where(col("ct_days").isNotNull())
        .selectExpr(
            *group_columns, "key", "ct_days", "rint(ct_days * 100) as hundredths"
        )
    )
    cycle_times_df = (
        Workspace(spark, "outliers").save("cycle_times", cycle_times_df).rows
    )
    quartiles = {
        "q1": Percentile("hundredths", 0.25),
        "q3": Percentile("hundredths", 0.75),
    }
    fences_df = exact_percentiles(cycle_times_df, group_columns, quartiles).selectExpr(
        *group_columns, "q3 + 1.5D * (q3 - q1) as fence"
    )
    outliers_df = cycle_times_df.join(
        broadcast_if_small(fences_df), group_columns
    ).where("hundredths > fence")
    return outliers_df.selectExpr(
        "team", "key", "issue_type", "ct_days", "fence / 100 as limit_days"
    )


def delivery_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the detailed mart's totals and flow efficiency by team, type and year, with subtotals.

    `level` is the grouping ID bitmask: 4, 2 and 1 for a rolled-up team, type and year. The cube
    runs on pre-aggregated sums rather than raw rows. Distinct issue counts are also additive: only
    the team varies within an issue, so it is enough to count each issue's first row overall and
    its first row in each team.
    """
    tracker = Tracker.open(spark, source)
    dimensions = ["team", "issue_type", "year_created"]
    facts_df = marts.build_component_facts(
        marts.build_issue_metrics(tracker, settings, failures=True), tracker
    )
    issue_window = Window.partitionBy("id").orderBy("team")
    ranked_df = relabel_failures(facts_df, settings).withColumns(
        {
            "nth": row_number().over(issue_window),
            "team_starts_at": rank().over(issue_window),
        }
    )
    has_completed_cycle = expr("done is not null and ct_days > 0")
    preaggregated_df = ranked_df.groupBy(*dimensions).agg(
        count("*").alias("row_count"),
        expr("count_if(nth = 1) as first_rows"),
        expr("count_if(nth = team_starts_at) as first_rows_in_team"),
        F.sum("lt_days").alias("lead_days"),
        count("lt_days").alias("lead_rows"),
        sum_or_zero(when(has_completed_cycle, to_ticks("in_progress_days"))).alias(
            "worked"
        ),
        F.sum(when(has_completed_cycle, to_ticks("ct_days"))).alias("elapsed"),
    )
    cube_df = preaggregated_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("row_count").alias("row_count"),
        expr(
            "if(grouping(team) = 1, sum(first_rows), sum(first_rows_in_team)) as issues"
        ),
        try_divide(F.sum("lead_days"), F.sum("lead_rows")).alias("mean_lt_days"),
        try_divide(F.sum("worked"), F.sum("elapsed")).alias("flow_efficiency"),
    )
    return cube_df.select(
        "level", *dimensions, "row_count", "issues", "mean_lt_days", "flow_efficiency"
    )


def lead_time_survival(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the Kaplan-Meier probability that an issue is still open at each age, per project and type.

    Open issues are right-censored: they count as at risk up to their current age, so they are
    neither excluded from the estimate nor treated as finished.
    """
    issues_df = scoped_issues(
        Tracker.open(spark, source).issues, settings.for_all_projects()
    )
    group_columns = ["project_key", "issue_type"]
    age_days = floor_divide(
        micros_between("created", done_or_now(settings)), MICROS_PER_DAY
    )
    counts_by_age_df = (
        issues_df.withColumn("age_days", age_days)
        .where("age_days >= 0")
        .groupBy(*group_columns, "age_days")
        .agg(count("done").alias("finished"), count("*").alias("leaving"))
    )
    group_window = Window.partitionBy(*group_columns)
    conditional_survival = 1 - col("finished") / col("at_risk")
    return (
        counts_by_age_df.withColumn(
            "at_risk", F.sum("leaving").over(group_window.orderBy(desc("age_days")))
        )
        .where("finished > 0")
        .withColumn(
            "still_open",
            product(conditional_survival).over(group_window.orderBy("age_days")),
        )
        .drop("leaving")
    )


def _get_finished_issues_by_team(
    tracker: Tracker, settings: Settings, history: DataFrame | None = None
) -> DataFrame:
    """Return one row per finished in-scope issue and team that owns any of its components."""
    is_finished = col("done").isNotNull()
    metrics_df = marts.build_issue_metrics(
        tracker, settings, only=is_finished, history=history
    )
    return deduplicate_by_keys(
        marts.build_team_facts(metrics_df, tracker).drop("component"), ["id", "team"]
    )
