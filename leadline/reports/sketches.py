"""Approximate reports built on compact, mergeable sketches with known error bounds."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from leadline.functions.times import days_between, utc_date, year_month_label
from leadline.operators.history import closed_status_intervals, select_with_issue_id
from leadline.sources.targets import Target, publish_table
from leadline.sources.tracker import Source, Tracker

_PERCENTILE_ACCURACY = 1_000  # Rank error of at most 0.1%.
_KLL_K = 800  # Rank error of about 0.4%; about 20 KB per sketch.
_HLL_LG_K = 14  # Standard error of 0.8%; at most 16 KB per sketch.
_MERGE_FAN_IN = 1_000


def approx_stay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p85 and p95 duration of closed status intervals per project and status."""
    tracker = Tracker.open(spark, source)
    intervals = (
        closed_status_intervals(tracker.status_log())
        .where(col("to_string").isNotNull())
        .join(select_with_issue_id(tracker.issues, "project_key"))
    )
    duration_days = days_between("created", "ended")
    summary = intervals.rows.groupBy(
        "project_key", col("to_string").alias("status")
    ).agg(
        count("*").alias("stays"),
        percentile_approx(duration_days, [0.5, 0.85, 0.95], _PERCENTILE_ACCURACY).alias(
            "days"
        ),
    )
    percentile_exprs = (
        "days[0] as p50_days",
        "days[1] as p85_days",
        "days[2] as p95_days",
    )
    return summary.selectExpr("project_key", "status", "stays", *percentile_exprs)


def build_monthly_lead_time_sketches(issues: DataFrame) -> DataFrame:
    """Build one KLL sketch of lead times per project and completion month."""
    month = trunc(utc_date("done"), "month").alias("month_start")
    sketch = kll_sketch_agg_double(days_between("created", "done"), _KLL_K)
    completed_by_month = issues.where("done >= created").groupBy("project_key", month)
    return completed_by_month.agg(count("*").alias("issues"), sketch.alias("sketch"))


def estimate_rolling_lead_times(sketches: DataFrame, months: int) -> DataFrame:
    """Estimate lead-time percentiles over a trailing window of `months` by merging monthly sketches."""
    merged = (
        _explode_period_offsets(sketches, months)
        .groupBy(
            "project_key", add_months("month_start", "periods_on").alias("month_start")
        )
        .agg(
            F.min("periods_on").alias("nearest"),
            F.sum("issues").alias("issues"),
            kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
        )
    )
    return merged.where("nearest = 0").select(
        "project_key",
        year_month_label("month_start").alias("month"),
        "issues",
        kll_sketch_get_quantile_double("sketch", lit(0.5)).alias("p50_days"),
        kll_sketch_get_quantile_double("sketch", lit(0.85)).alias("p85_days"),
    )


def approx_rolling_lead_times(
    spark: SparkSession, source: Source, target: Target = None, months: int = 6
) -> DataFrame:
    """Publish monthly lead-time sketches and estimate rolling percentiles from the published table."""
    sketches = build_monthly_lead_time_sketches(Tracker.open(spark, source).issues)
    return estimate_rolling_lead_times(
        publish_table(sketches, "lead_time_sketches", target), months
    )


def build_daily_activity_sketches(changelog: DataFrame, issues: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of changed issue IDs per project and day."""
    timestamped_changes = changelog.where(col("created").isNotNull())
    daily_change_counts = timestamped_changes.groupBy(
        "issue_id", utc_date("created").alias("dt")
    ).count()
    return (
        daily_change_counts.join(
            select_with_issue_id(issues, "project_key"), "issue_id"
        )
        .groupBy("project_key", "dt")
        .agg(
            F.sum("count").alias("row_count"),
            hll_sketch_agg("issue_id", _HLL_LG_K).alias("sketch"),
        )
    )


def estimate_rolling_activity(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct changed issues per day and over a trailing window of `days` from daily sketches."""
    is_same_day = col("periods_on") == 0
    merged = (
        _explode_period_offsets(sketches, days)
        .groupBy("project_key", date_add("dt", "periods_on").alias("dt"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("active_1d"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"active_{days}d"),
        )
    )
    return merged.where(col("row_count").isNotNull())


def approx_active_issues(
    spark: SparkSession, source: Source, target: Target = None, days: int = 28
) -> DataFrame:
    """Publish daily activity sketches and estimate active issue counts from the published table."""
    tracker = Tracker.open(spark, source)
    sketches = build_daily_activity_sketches(tracker.changelog, tracker.issues)
    return estimate_rolling_activity(
        publish_table(sketches, "activity_sketches", target), days
    )


def approx_dominant_keys(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: issue, epic and user keys exceeding `share` of their column's non-null rows.

    Keys below half that share are never reported. Each column is scanned once into a fixed-size
    frequent-items sketch, so its values are never shuffled. The per-task sketches are merged in
    two stages.
    """
    tracker = Tracker.open(spark, source)
    # With m counters, the error is at most 3.5 / m of the row count, here under a fifth of `share`.
    num_counters = math.ceil(20 / share)
    top_k = math.ceil(2 / share)

    def find_heavy_hitters(table_name: str, column: str) -> DataFrame:
        non_null_rows = tracker.table(table_name).where(col(column).isNotNull())
        sketch = expr(f"approx_top_k_accumulate({column}, {num_counters}) as sketch")
        top_items = expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        )
        return (
            non_null_rows.withColumn(
                "merger", floor(spark_partition_id() / _MERGE_FAN_IN)
            )
            .groupBy("merger")
            .agg(sketch, count("*").alias("counted"))
            .groupBy(lit(f"{table_name}.{column}").alias("source"))
            .agg(top_items.alias("top"), F.sum("counted").alias("total_rows"))
            .select("source", inline("top"), "total_rows")
            .where(col("count") >= 0.75 * share * col("total_rows"))
            .select(
                "source",
                col("item").cast("string").alias("value"),
                col("count").alias("estimated_rows"),
                "total_rows",
            )
        )

    heavy_hitters = [
        find_heavy_hitters("changelog", "issue_id"),
        *(
            find_heavy_hitters("issues", column)
            for column in ("epic", "assignee_key", "reporter_key")
        ),
    ]
    return reduce(DataFrame.union, heavy_hitters)


def _explode_period_offsets(sketches: DataFrame, num_periods: int) -> DataFrame:
    return sketches.withColumn(
        "periods_on", explode(sequence(lit(0), lit(num_periods - 1)))
    )
