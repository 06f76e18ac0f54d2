"""Tests for the reports on small synthetic datasets with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from leadline import LoadRule, Settings
from leadline.catalog import BATCH_JOBS
from tests.building import at, make_change, make_issue, make_tracker
from tests.comparing import assert_same_rows, collect_rows

TASK = "Задача"
DOING = "In Progress"
REVIEW = "In Review"
S1, S2 = "Core.S1", "Core.S2"
JANUARY = "2024", "01"


def jan(day: float):
    return at("2024-01-01") + timedelta(days=day - 1)


# Issue 2 has two sales components: 3 points, 4 days in progress, cycle time 8, lead time 10.
# Issue 3 has one sales component: 5 points, 1 + 7 days in progress, 10 in review, cycle time 16, lead time 18.
# Issue 4 (core team) is open: cycle time 48.5, lead time 51.5, and its open in-progress interval counts as 0 days.
SMALL_ISSUE_FIELDS = {
    "components": [2, 3],
    "labels": ["M"],
    "sprints": [S1],
    "assignee_key": "ann",
    "reporter_key": "bob",
}
LARGE_ISSUE_FIELDS = {
    "labels": ["l", "S"],
    "sprints": [S1, S2],
    "reporter_key": "ann",
    "summary": "[ИССЛЕДОВАНИЕ] Outage",
}
TABLES = {
    "issues": [
        make_issue(1, issue_type="Epic", summary="Launch", components=[]),
        make_issue(2, jan(1), jan(11), epic="BC-1", **SMALL_ISSUE_FIELDS),
        make_issue(3, jan(2), jan(20), epic="BC-1", **LARGE_ISSUE_FIELDS),
        make_issue(
            4,
            jan(10),
            epic="BC-2",
            issue_type="Ad-hoc",
            status=REVIEW,
            components=[1],
            assignee_key="x",
        ),
        make_issue(5, jan(1), jan(3), project_key="OPS", components=[1]),
    ],
    "changelog": [
        make_change(2, "Backlog", DOING, jan(3)),
        make_change(2, DOING, "Done", jan(7), loaded="2024-02-05"),
        make_change(3, "Backlog", DOING, jan(4)),
        make_change(3, DOING, REVIEW, jan(5)),
        make_change(3, REVIEW, DOING, jan(15)),
        *[make_change(3, DOING, "Done", jan(22))] * 2,
        make_change(3, None, S1, jan(5), "sprint"),
        make_change(3, S1, f" {S2}", jan(6), "sprint", loaded="2024-02-05"),
        make_change(4, "To Do", "Backlog", jan(11)),
        make_change(4, "Backlog", DOING, jan(13)),
        make_change(99, None, "x", None, "labels", loaded=jan(1)),
    ],
    "tracker_users": [{"key": "ann", "name": "Ann"}, {"key": "bob", "name": "Bob"}],
    "fail_list": [{"key": "BC-4"}, {"key": "BC-4"}, {"key": "bc-2"}],
    "sprint_dates": [
        {"name": S1, "start_dt": date(2024, 1, 1), "end_dt": date(2024, 1, 14)},
        {"name": S2, "start_dt": date(2024, 1, 15), "end_dt": date(2024, 1, 28)},
    ],
    "work_calendar": [
        {"dt": jan(day).date(), "day_type": "working"} for day in (4, 14, 32)
    ],
}

EXPECTED_MEDIANS = [
    ("sales", TASK, 3, 8.0, 4.0, 10.0),
    ("core", "Ad-hoc", 1, 48.5, 0.0, 51.5),
]
EXPECTED_CUBE_CELLS = [
    ("sales", TASK, (3, 2, 38 / 3, 16 / 32)),
    ("core", "Fail", (1, 1, 51.5, None)),
]


def test_one_third_weights_preserve_total_days(spark):
    changes = [
        make_change(1, "To Do", DOING, jan(1)),
        make_change(1, DOING, "Done", jan(301)),
    ]
    settings = Settings(
        five_type_rules=tuple(LoadRule(TASK, name, 1 / 3) for name in "abc")
    )
    tracker = make_tracker(spark, issues=[make_issue(1)], changelog=changes)
    workload_df = BATCH_JOBS["workload_five_types"](spark, tracker, settings)
    assert (
        collect_rows(workload_df, "in_progress_days", "in_progress_days_month")
        == [(100.0, 300.0)] * 3
    )


def test_abandonment_risk_is_share_of_same_age_issues_still_open(spark):
    # At the start of the lookback window, the first four issues were ten days old, as the fifth is now. Cancelled counts as closed.
    outcomes = [
        ("2023-10-01", "Done"),
        ("2023-10-01", "Canceled"),
        ("2024-01-01", "Done"),
        (None, DOING),
    ]
    issues = [
        make_issue(issue_id, "2023-08-24", done, status=status)
        for issue_id, (done, status) in enumerate(outcomes)
    ]
    risk_df = BATCH_JOBS["abandonment_risk"](
        spark, make_tracker(spark, issues=[*issues, make_issue(4, "2024-02-20")])
    )
    assert sorted(collect_rows(risk_df, "key", "precedents", "risk")) == [
        ("BC-3", 0, None),
        ("BC-4", 4, 0.25),
    ]


def test_assignee_effort_is_split_across_concurrent_issues(spark):
    changes = []
    event_days = [(1, 1, 11), (3, 5, 9), (6, 1, 9), (11, 1, 12), (1, 3, 2)]
    for issue_id, (start_day, assigned_day, end_day) in enumerate(event_days, 1):
        changes += [
            make_change(issue_id, "To Do", DOING, jan(start_day)),
            make_change(issue_id, DOING, "Done", jan(end_day)),
        ]
        changes.append(
            make_change(issue_id, None, "ann", jan(assigned_day), "assignee")
        )
    assert_same_rows(
        collect_rows(
            BATCH_JOBS["shared_effort"](
                spark, make_tracker(spark, changelog=changes * 2)
            )
        ),
        [
            (1, 10.0, 0.0, 4 + 1 / 2 + 3 / 3 + 2, 3),
            (2, 6.0, 2.0, 1 / 2 + 3 / 3, 3),
            (3, 3.0, 0.0, 3 / 3, 3),
            (4, 1.0, 0.0, 1.0, 1),
            (5, 1.0, 1.0, 0.0, 0),
        ],
    )


def test_overlapping_blocked_intervals_are_counted_once(spark):
    issues = [
        make_issue(1),
        make_issue(2, done=jan(6)),
        make_issue(3, done=jan(8)),
        make_issue(4, status="Canceled"),
    ]
    link_day_by_blocker = {"BC-0": 1, "BC-1": 1, "BC-2": 2, "BC-3": 4, "BC-4": 1}
    changes = [
        make_change(1, None, blocker, jan(day), "blocked_by")
        for blocker, day in link_day_by_blocker.items()
    ]
    changes += [
        make_change(1, "To Do", DOING, jan(7)),
        make_change(1, DOING, REVIEW, jan(20)),
    ]
    blocked_df = BATCH_JOBS["blocked_time"](
        spark, make_tracker(spark, issues=issues, changelog=changes)
    )
    assert collect_rows(blocked_df) == [("BC-1", 6.0, 1.0, "BC-2")]


def test_spike_threshold_is_twice_the_day_type_median_plus_three(spark):
    calendar = [
        {"dt": jan(day).date(), "day_type": "off" if day == 21 else "working"}
        for day in range(1, 24)
    ]
    issue_count_by_day = {**dict.fromkeys(range(1, 11), 1), 21: 9, 22: 4, 23: 5, 24: 9}
    created_days = [
        day for day, count in issue_count_by_day.items() for _ in range(count)
    ]
    issues = [
        make_issue(issue_id, jan(day), components=[2, 2, 77])
        for issue_id, day in enumerate(created_days)
    ]
    spikes_df = BATCH_JOBS["intake_spikes"](
        spark, make_tracker(spark, issues=issues, work_calendar=calendar)
    )
    assert [row[1:] for row in sorted(collect_rows(spikes_df))[10:]] == [
        ("Shops", date(2024, 1, 21), 9, None, False),
        ("Shops", date(2024, 1, 22), 4, 0.5, False),
        ("Shops", date(2024, 1, 23), 5, 0.5, True),
        ("Shops", date(2024, 1, 24), 9, None, False),
    ]
