"""Lead time and cycle time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from leadline.functions.numbers import round_scaled
from leadline.functions.times import days_between
from leadline.operators.issues import done_or_now
from leadline.settings import Settings


def lead_days(settings: Settings) -> Column:
    """Return the days from creation to completion (or now), rounded to two decimals."""
    return round_scaled(days_between("created", done_or_now(settings)), 2)


def cycle_days(settings: Settings) -> Column:
    """Return the days from first leaving the backlog to completion (or now), rounded to two decimals."""
    return round_scaled(days_between("cycle_started", done_or_now(settings)), 2)


def with_history(issues: DataFrame, history_summary: DataFrame) -> DataFrame:
    """Left join a table with one row per `issue_id`; issues without history get nulls."""
    return issues.join(
        history_summary.withColumnRenamed("issue_id", "id"), "id", "left"
    )


def with_durations(
    issues: DataFrame, history_summary: DataFrame, settings: Settings
) -> DataFrame:
    """Join the per-issue history aggregates, replace `cycle_started` with `ct_days`, and add `lt_days`."""
    duration_cols = {"ct_days": cycle_days(settings), "lt_days": lead_days(settings)}
    return (
        with_history(issues, history_summary)
        .withColumns(duration_cols)
        .drop("cycle_started")
    )
