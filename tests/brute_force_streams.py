"""Plain-Python reference implementations that compute each streaming job's output from the full input."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import zip_longest

from leadline.operators.history import CHANGE_DEDUP_KEYS
from leadline.settings import DEFAULTS

Tables = dict[str, list[dict]]
DAY, HOUR = timedelta(days=1), timedelta(hours=1)
TRACKED_STATUSES = DEFAULTS.workflow.tracked


def _get_timestamped_changes(tables: Tables) -> set[tuple]:
    return {
        tuple(row[c] for c in CHANGE_DEDUP_KEYS)
        for row in tables["changelog"]
        if row["created"]
    }


def _get_status_intervals(tables: Tables) -> dict[int, list[tuple]]:
    """Return each issue's (from_status, to_status, start, end) intervals in chronological order."""
    transitions_by_issue = defaultdict(list)
    for issue_id, field, from_value, to_value, created in _get_timestamped_changes(
        tables
    ):
        if field == "status":
            transitions_by_issue[issue_id].append((from_value, to_value, created))
    for transitions in transitions_by_issue.values():
        transitions.sort(
            key=lambda t: (t[2], t[0] is None, t[0] or "", t[1] is None, t[1] or "")
        )
    return {
        issue_id: [
            (*current, following and following[2])
            for current, following in zip_longest(transitions, transitions[1:])
        ]
        for issue_id, transitions in transitions_by_issue.items()
    }


def changelog_ingest(tables: Tables) -> Iterator[tuple]:
    issue_keys = {row["id"]: row["key"] for row in tables["issues"]}
    return (
        (*row, issue_keys.get(row[0]))
        for row in _get_timestamped_changes(tables)
        if row[1] is not None
    )


def current_status(tables: Tables) -> Iterator[tuple]:
    for issue_id, intervals in _get_status_intervals(tables).items():
        from_status, to_status, start, _ = intervals[-1]
        yield issue_id, to_status, from_status, start, next(
            (i[2] for i in intervals if i[0] == "Backlog"), None
        )


def status_days(tables: Tables) -> Iterator[tuple]:
    for issue_id, intervals in _get_status_intervals(tables).items():
        days_by_status = defaultdict(float)
        for _, status, start, end in intervals:
            days_by_status[status] += round(((end or start) - start) / DAY * 1e4) / 1e4
        yield issue_id, *(
            days_by_status.get(TRACKED_STATUSES[column])
            for column in sorted(TRACKED_STATUSES)
        )


def daily_transitions(tables: Tables) -> Iterator[tuple]:
    project_keys = {row["id"]: row["project_key"] for row in tables["issues"]}
    transition_times = defaultdict(list)
    for issue_id, intervals in _get_status_intervals(tables).items():
        for _, status, start, _ in intervals:
            transition_times[project_keys.get(issue_id), start.date(), status].append(
                start
            )
    return (
        (*group_key, len(times), max(times))
        for group_key, times in transition_times.items()
    )


def edit_bursts(tables: Tables) -> Iterator[tuple]:
    bursts = []
    for row in sorted(
        _get_timestamped_changes(tables), key=lambda row: (row[0], row[4])
    ):
        previous = bursts[-1][-1] if bursts else None
        if previous is None or previous[0] != row[0] or row[4] - previous[4] > HOUR / 2:
            bursts.append([])
        bursts[-1].append(row)
    for rows in bursts:
        if len(rows) >= 3:
            yield rows[0][0], rows[0][4], rows[-1][4], len(rows), sum(
                r[1] == "status" for r in rows
            )


def review_to_done(tables: Tables) -> Iterator[tuple]:
    for issue_id, intervals in _get_status_intervals(tables).items():
        completions = [interval[2] for interval in intervals if interval[1] == "Done"]
        for review_at in {
            interval[2] for interval in intervals if interval[1] == "In Review"
        }:
            done_at = next(
                (
                    time
                    for time in completions
                    if review_at <= time <= review_at + 7 * DAY
                ),
                None,
            )
            yield issue_id, review_at, done_at, done_at and (done_at - review_at) / HOUR


def stuck_alerts(tables: Tables) -> Iterator[tuple]:
    for issue_id, intervals in _get_status_intervals(tables).items():
        for _, status, start, end in intervals:
            duration = (end or DEFAULTS.as_of) - start
            if status in TRACKED_STATUSES.values() and duration > 14 * DAY:
                yield issue_id, start, status, end, duration / DAY


def issue_versions(tables: Tables) -> Iterator[tuple]:
    by_seq = sorted({row["seq"]: row for row in tables["issue_updates"]}.items())
    valid_rows = [
        row
        for _, row in by_seq
        if row["id"] is not None and row["op"] in ("upsert", "delete")
    ]
    for next_index, row in enumerate(valid_rows, 1):
        next_update = next(
            (other for other in valid_rows[next_index:] if other["id"] == row["id"]), {}
        )
        if row["op"] == "upsert":
            values = (
                row[c]
                for c in ("seq", "id", "key", "status", "assignee_key", "changed_at")
            )
            yield *values, next_update.get("changed_at"), next_update.get("op")
