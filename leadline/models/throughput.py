"""Forecast each project's weekly throughput of finished issues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from leadline.functions.numbers import floor_divide
from leadline.functions.times import utc_date
from leadline.models.training import ModelRun
from leadline.sources.targets import Location
from leadline.sources.tracker import Source, Tracker

FIRST_FORECAST_WEEK = date(2024, 1, 1)


def throughput_forecast(
    spark: SparkSession,
    source: Source,
    target: Location = None,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 8,
    half_life_weeks: float = 9,
) -> DataFrame:
    """Forecast each project's finished issues per week starting at `first_week`, alongside the actuals.

    The forecast is a weighted linear regression over the project's full history, where weeks without
    finished issues count as 0. Weights decay exponentially with age, halving every `half_life_weeks`.
    The slope is scaled by R-squared, so that noise in a small project is not mistaken for a trend.
    """
    run = ModelRun(spark, target, "throughput")
    week_offset = floor_divide(datediff(utc_date("done"), lit(first_week)), 7).cast(
        "int"
    )
    finished = Tracker.open(spark, source).issues.where(col("done").isNotNull())
    weekly_counts = run.store(
        finished.groupBy("project_key", week_offset.alias("week")).count(), "weeks"
    )

    def with_weekly_counts(
        projects: DataFrame, start_week: Column, end_week: int
    ) -> DataFrame:
        project_weeks = projects.withColumn(
            "week", explode(sequence(start_week, lit(end_week)))
        )
        return project_weeks.join(
            weekly_counts, ["project_key", "week"], "left"
        ).fillna({"count": 0})

    projects = (
        weekly_counts.where("week < 0")
        .groupBy("project_key")
        .agg(F.min("week").alias("began"))
    )
    history = with_weekly_counts(projects, col("began"), -1)
    weight = F.pow(2.0, col("week") / half_life_weeks)

    def weighted_mean(expr: str) -> Column:
        return F.sum(weight * F.expr(expr)) / F.sum(weight)

    def weighted_cov(a: str, b: str) -> Column:
        return weighted_mean(f"double({a}) * {b}") - weighted_mean(a) * weighted_mean(b)

    slope = try_divide(weighted_cov("count", "week"), weighted_cov("week", "week"))
    r_squared = try_divide(
        slope * weighted_cov("count", "week"), weighted_cov("count", "count")
    )
    # If the counts are constant, the slope and R-squared are just floating-point noise.
    trend = when(
        F.min("count") < F.max("count"), slope * least(F.abs(r_squared), lit(1.0))
    )
    coefficients = history.groupBy("project_key").agg(
        weighted_mean("week").alias("middle"),
        weighted_mean("count").alias("level"),
        zeroifnull(trend).alias("slope"),
    )
    forecast = with_weekly_counts(coefficients, lit(0), weeks - 1).select(
        "project_key",
        date_add(lit(first_week), col("week") * 7).alias("week_start"),
        col("count").alias("actual_issues"),
        F.expr("greatest(level + slope * (week - middle), 0) as predicted_issues"),
    )
    forecast = run.store(forecast)
    error = F.expr(
        "try_divide(sum(abs(predicted_issues - actual_issues)), sum(actual_issues))"
    )
    run.report(relative_error=forecast.agg(error).first()[0])
    return forecast
