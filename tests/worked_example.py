"""Test data: fourteen synthetic issues that together cover each business rule of the marts."""

from tests.building import LOOKUP_TABLES, make_change, make_issue

_ISSUES = [
    # A cancelled epic from another project still provides the epic name for its child issues.
    make_issue(1, project_key="OT", issue_type="Epic", status="Canceled"),
    make_issue(
        2,
        "2024-01-06",
        "2024-01-10",
        issue_type="Ad-hoc",
        epic="OT-1",
        labels=["xl", "S"],
    ),
    # The parent is not an epic, and both components belong to the same team.
    make_issue(
        3, "2024-01-07", "2024-01-17", epic="BC-2", components=[2, 3], labels=["m"]
    ),
    make_issue(
        4, "2024-02-20 12:00", issue_type="Ошибка", components=[1], labels=["Xl"]
    ),
    make_issue(
        5,
        "2024-01-15",
        "2024-01-17",
        labels=["XS"],
        assignee_key="u1",
        reporter_key="u9",
    ),
    # Half-even rounding turns 1.125 days into 1.12.
    make_issue(
        6, "2024-01-20", "2024-01-21 03:00", issue_type="Подзадача", components=[3]
    ),
    make_issue(
        7, "2024-02-10 12:00", issue_type="Ошибка", status="Backlog", labels=["L"]
    ),
    make_issue(8, "2024-01-02", "2024-01-03", components=None),
    make_issue(9, "2024-01-02", status="Canceled", components=[1]),
    make_issue(10, "2024-01-02", "2024-01-04", components=[4, 98, 99]),
    # Created the day before the lookback window starts.
    make_issue(11, "2023-09-03 18:00", "2023-09-04 18:00", components=[1]),
    make_issue(12, "2024-01-02", "2024-01-03", issue_type="История"),
    make_issue(13, "2024-01-02", status=None),
    make_issue(14, "2024-01-02", "2024-01-03", project_key="OT"),
]
_SPRINTS = {2: ["S1"], 3: ["S1"], 4: ["S1", "S2"], 8: ["S1"], 9: ["S1"], 14: ["S1"]}

TABLES = {
    **LOOKUP_TABLES,
    "issues": [{**row, "sprints": _SPRINTS.get(row["id"], [])} for row in _ISSUES],
    "changelog": [
        make_change(2, "Backlog", "In Progress", "2024-01-07"),
        make_change(2, "u2", "u1", "2024-01-08", field="assignee"),
        make_change(2, "In Progress", "Done", "2024-01-10"),
        make_change(3, "Backlog", "To Do", "2024-01-08"),
        make_change(3, "To Do", "In Progress", "2024-01-09"),
        make_change(3, "In Progress", "Backlog", "2024-01-10"),
        make_change(3, "Backlog", "In Progress", "2024-01-12"),
        make_change(3, "In Progress", "In Review", "2024-01-13 12:00"),
        make_change(3, "In Review", "Reporter Review", "2024-01-15"),
        make_change(3, "Reporter Review", "Done", "2024-01-17"),
        make_change(4, "Backlog", "In Progress", "2024-02-25 12:00"),
        make_change(5, "To Do", "In Progress", "2024-01-16"),
        make_change(5, "In Progress", "Done", "2024-01-17"),
        make_change(6, "Backlog", "In Progress", "2024-01-20 03:00"),
        make_change(6, "In Progress", "Done", "2024-01-21 03:00"),
    ],
    "tracker_users": [{"key": "u1", "name": "Первый"}],
    "fail_list": [{"key": "BC-5"}, {"key": "BC-5"}, {"key": "BC-12"}, {"key": "bc-2"}],
}
