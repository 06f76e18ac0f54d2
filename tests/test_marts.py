"""Tests for the three marts, using fourteen issues with hand-computed results plus edge cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from leadline import Settings
from leadline.plans import marts
from leadline.settings import DEFAULTS
from tests.building import at, make_change, make_issue, make_tracker
from tests.comparing import collect_rows
from tests.worked_example import TABLES

DURATION_COLUMNS = ("ct_days", "lt_days", *DEFAULTS.workflow.day_columns)


@pytest.fixture(scope="module")
def example(spark):
    return make_tracker(spark, **TABLES)


def test_lookback_includes_boundary_day_only_when_as_of_is_midnight():
    assert Settings(as_of=at("2024-03-01 00:00:01")).lookback_start == date(2023, 9, 4)
    assert Settings(as_of=at("2024-03-01")).lookback_start == date(2023, 9, 3)


def test_settings_rejects_timezone_naive_as_of():
    with pytest.raises(ValueError, match="time zone"):
        Settings(as_of=datetime(2024, 3, 1))


def test_edge_case_timestamps_produce_negative_or_null_durations(spark):
    issues = [
        make_issue(1, "2024-01-05", "2024-01-03"),
        make_issue(2, None, "2024-01-03"),
        make_issue(
            3, datetime.fromisoformat("2024-01-01T01:00:00+03:00"), "2024-01-01 10:00"
        ),
    ]
    changes = [
        make_change(2, "Backlog", "To Do", "2024-01-02"),
        make_change(2, "Backlog", "In Progress", "2024-01-02"),
        make_change(2, "To Do", "In Review", None),
    ]
    times_df = marts.issue_times(
        spark, make_tracker(spark, issues=issues, changelog=changes)
    )
    assert set(
        collect_rows(times_df, "key", "year_week_created", *DURATION_COLUMNS)
    ) == {
        ("BC-1", "2024-00", None, -2.0, None, None, None, None),
        ("BC-2", None, 1.0, None, 0.0, 0.0, None, 0.0),
        ("BC-3", "2023-53", None, 0.5, None, None, None, None),
    }
