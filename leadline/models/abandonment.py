"""Estimate the risk that open issues will never be completed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from leadline.functions.times import days_between, timestamp_literal
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker

# Lower bound of each age band, in days. An issue without a creation time belongs to no band.
_AGE_BANDS = (0, 1, 3, 7, 14, 30, 60, 120, 240)
_NO_BAND = -1


def is_open(as_of: datetime, settings: Settings) -> Column:
    """Return whether an issue was open at `as_of`. A closed issue with no close time counts as never open."""
    as_of_ts = timestamp_literal(as_of)
    workflow = settings.workflow
    has_closed_status = (
        col("status").isin(workflow.done, workflow.canceled).eqNullSafe(True)
    )
    was_created = coalesce(col("created") <= as_of_ts, lit(True))
    return was_created & coalesce(col("done") > as_of_ts, ~has_closed_status)


def with_historical_outcomes(
    rows: DataFrame, all_issues: DataFrame, settings: Settings
) -> DataFrame:
    """Add outcome rates for the cohort of issues that were open and in the same age band one lookback period ago.

    `precedents` is the cohort size. `closing_rate` is the fraction closed since then, or null for an
    empty cohort. `completion_rate` does not count cancelled issues as completed; for an empty cohort it
    falls back to the rate across all ages, and is null only if no issues were open at that time.
    """
    lookback_start = settings.as_of - timedelta(days=settings.lookback_days)
    is_closed = col("done") <= timestamp_literal(settings.as_of)
    is_completed = is_closed & ~col("status").eqNullSafe(settings.workflow.canceled)
    by_band = all_issues.where(is_open(lookback_start, settings)).groupBy(
        _age_band(lookback_start)
    )
    # Safe to collect: there is only one row per band.
    counts = by_band.agg(
        count("*"), count_if(is_closed), count_if(is_completed)
    ).collect()
    bands, totals, closures, completions = (
        [row[column] for row in counts] for column in range(4)
    )

    def lookup_by_band(values: list[int]) -> Column:
        band_map = map_from_arrays(
            lit(bands).cast("array<int>"), lit(values).cast("array<long>")
        )
        return try_element_at(band_map, _age_band(settings.as_of))

    pooled_rate = try_divide(lit(sum(completions)), lit(sum(totals)))
    return rows.withColumns(
        {
            "precedents": zeroifnull(lookup_by_band(totals)),
            "closing_rate": lookup_by_band(closures) / lookup_by_band(totals),
            "completion_rate": coalesce(
                lookup_by_band(completions) / lookup_by_band(totals), pooled_rate
            ),
        }
    )


def abandonment_risk(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each open issue's probability of staying open for another lookback period, for backlog triage.

    The risk is null if no issue in the same age band was open one lookback period ago.
    """
    issues = Tracker.open(spark, source).issues
    return with_historical_outcomes(
        issues.where(is_open(settings.as_of, settings)), issues, settings
    ).select(
        "key",
        "project_key",
        "status",
        days_between("created", timestamp_literal(settings.as_of)).alias("age_days"),
        "precedents",
        (1 - col("closing_rate")).alias("risk"),
    )


def _age_band(as_of: datetime) -> Column:
    age = days_between("created", timestamp_literal(as_of))
    return coalesce(
        *(when(age >= start, start) for start in reversed(_AGE_BANDS)), lit(_NO_BAND)
    )
