"""Generate synthetic tracker data with a high proportion of edge cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.building import at

_NUM_ISSUES = 160
_STATUSES = ["Backlog", "To Do", "In Progress", "In Review", "Reporter Review", "Done"]
_EDGE_CASE_STATUSES = [
    "Canceled",
    "in progress",
    "На паузе",
    "",
    "Ａ",
    "\U0001f525",
    None,
]
_TYPES = ["Ad-hoc", "Задача", "Ошибка", "Новый отчет"] * 3 + [
    "Epic",
    "Epic",
    "История",
    "Fail",
    "",
    None,
]
_PROJECTS = ["BC"] * 12 + ["bc", "BC ", "", "007", "a/b=c%20'" + "я" * 300]
_USERS = [f"u{number}" for number in range(14)] + ["Я", "", None]
_SPRINTS = [
    "Core.S10",
    "Core.S11",
    "Core.S12",
    "Ops",
    "Backwards.S1",
    "Later.S1",
    "core.s10",
    None,
]
_LABELS = ["XS", "s", "M", "l", "XL", "Xl", " M", "infra", None]
_SUMMARIES = [
    "[Исследование] отчет",
    "ИССЛЕДОВАНИЕ",
    "исследования",
    "Fix the 'feed'\n",
    "",
    None,
]
_BOUNDARY_TIMES = [
    "2023-07-01",
    "2023-09-04",
    "2024-01-01",
    "2024-02-01",
    "2024-02-15",
    "2024-03-01 12:00",
]
_GAPS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=3),
    timedelta(days=7),
    timedelta(days=14),
]

# Valid timestamps first, then deliberately malformed ones.
_TIMESTAMP_STRINGS = [
    "2024-03-04T09:15:30.117+03:00",
    "2024-02-29T23:59:59.999999-18:00",
    "1582-10-10T00:00:00Z",
    "0001-01-02T00:00:00.5+00:00",
    "2023-02-29T10:00:00Z",
    "2024-03-04T24:00:00Z",
    "2024-03-04T09:15:60Z",
    "2024-03-04T09:15:30+18:01",
    "2024-03-04T09:15:30.1234567Z",
    "2024-03-04 09:15:30Z",
    "2024-03-04T09:15:30",
    "2024-03-04T09:15:30Z\n",
    " 2024-03-04T09:15:30Z",
    "0000-01-01T00:00:00Z",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tracker tables. Issue 0 is a hot key with a third of the changelog and many duplicates."""
    rng = Random(seed)
    component_names = ["Shops", "Shops", "Markets", "Platform", "shops", None]
    teams = {"Shops": "sales", "Markets": "sales", "Platform": "core"}
    return {
        "issues": [_random_issue(rng, issue_id) for issue_id in range(_NUM_ISSUES)],
        "changelog": _generate_changelog(rng),
        "issue_updates": _generate_messages(rng),
        "tracker_users": [
            {"key": key, "name": rng.choice(["Sam", "Саша ", None])}
            for key in _USERS[3:-1]
        ],
        "fail_list": [{"key": _random_key(rng)} for _ in range(30)] + [{"key": "k-1"}],
        "components": [
            {"id": component_id, "name": name}
            for component_id, name in enumerate(component_names)
        ],
        "component_teams": [
            {"component": name, "team": team} for name, team in teams.items()
        ],
        "sprint_dates": [
            {
                "name": "Core.S10",
                "start_dt": date(2023, 12, 25),
                "end_dt": date(2024, 2, 1),
            },
            {
                "name": "Core.S11",
                "start_dt": date(2024, 2, 1),
                "end_dt": date(2024, 2, 15),
            },
            {
                "name": "Core.S12",
                "start_dt": date(2024, 2, 1),
                "end_dt": date(2030, 1, 1),
            },
            {"name": "Ops", "start_dt": date(2023, 7, 1), "end_dt": date(2023, 7, 1)},
            {
                "name": "Backwards.S1",
                "start_dt": date(2024, 2, 1),
                "end_dt": date(2023, 7, 1),
            },
            {"name": "Later.S1", "start_dt": date(2020, 1, 1), "end_dt": None},
        ],
        "work_calendar": _generate_calendar(rng),
    }


def _random_key(rng: Random) -> str:
    return f"K-{rng.randrange(_NUM_ISSUES + 10)}"


def _random_timestamp(rng: Random) -> datetime | None:
    """Return a nullable timestamp, usually at or near a business-rule boundary so that ties are common."""
    roll = rng.random()
    if roll < 0.06:
        return None
    if roll < 0.065:
        return at("1969-12-31 23:30")
    if roll < 0.35:
        return at("2023-06-01") + timedelta(days=rng.uniform(0, 290))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        at(rng.choice(_BOUNDARY_TIMES))
        + rng.choice(_GAPS) * rng.randint(-2, 2)
        + jitter
    )


def _random_status(rng: Random) -> str | None:
    return rng.choice(_STATUSES * 4 + _EDGE_CASE_STATUSES)


def _random_list(rng: Random, values: list) -> list | None:
    size = rng.choice([None, 0, 1, 1, 1, 2, 2, 3, 5])
    return None if size is None else rng.choices(values, k=size)


def _random_issue(rng: Random, issue_id: int) -> dict:
    row = {
        "id": issue_id,
        "key": f"K-{issue_id}",
        "project_key": rng.choice(_PROJECTS),
        "issue_type": rng.choice(_TYPES),
        "status": _random_status(rng),
        "summary": rng.choice(_SUMMARIES),
        "epic": rng.choice(
            [None, "K-1", f"K-{issue_id - 1}", _random_key(rng)] * 5 + [f"K-{issue_id}"]
        ),
        "assignee_key": rng.choice(_USERS[6:]),
        "reporter_key": rng.choice(_USERS),
        "components": _random_list(rng, [0, 1, 2, 3, 3, 4, 5, 98, 99, None]),
        "sprints": _random_list(rng, _SPRINTS),
        "labels": _random_list(rng, _LABELS),
        "created": _random_timestamp(rng),
        "done": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
    }
    in_scope_fields = {
        "project_key": "BC",
        "issue_type": "Ad-hoc",
        "status": "To Do",
        "components": [0, 2, 3],
    }
    return {**row, **in_scope_fields} if issue_id == 0 else row


def _random_change(rng: Random, issue_id: int) -> dict:
    field = rng.choice(
        ["status"] * 12 + ["assignee", "assignee", "sprint", "blocked_by", None]
    )

    def random_value() -> str | None:
        if field == "assignee":
            return rng.choice(_USERS[issue_id % 3 :: 3] + [None])
        if field == "sprint":
            sprint_names = _random_list(
                rng, _SPRINTS[:-1] + [" Core.S11 ", "\tCore.S10"]
            )
            return (
                None
                if sprint_names is None
                else rng.choice([",", ", "]).join(sprint_names)
            )
        return _random_key(rng) if field == "blocked_by" else _random_status(rng)

    return {
        "issue_id": issue_id,
        "field_id": field,
        "from_string": random_value(),
        "to_string": random_value(),
        "created": _random_timestamp(rng),
        "loaded_at": _random_timestamp(rng) or at("2024-02-15"),
    }


def _generate_changelog(rng: Random) -> list[dict]:
    rows = [
        _random_change(rng, rng.randrange(20, _NUM_ISSUES + 10)) for _ in range(1300)
    ]
    rows += [_random_change(rng, 0) for _ in range(500)]
    hot_row = {
        **rows[-1],
        "field_id": "status",
        "to_string": "In Progress",
        "created": at("2024-01-09"),
    }
    duplicates = rng.sample(rows, 150) + [hot_row] * 250
    rows += [
        {**row, "loaded_at": _random_timestamp(rng) or row["loaded_at"]}
        for row in duplicates
    ]
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: Random) -> list[dict]:
    rows = [
        {
            **_random_issue(rng, seq),
            "seq": seq,
            "op": rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT", None]),
            "changed_at": at("2024-03-02") + timedelta(days=rng.randrange(14)),
            "id": rng.choice([None, *[0] * 4, *rng.choices(range(130, 190), k=7)]),
            "created": rng.choice(_TIMESTAMP_STRINGS),
            "done": rng.choice(_TIMESTAMP_STRINGS[:4] * 5 + _TIMESTAMP_STRINGS),
        }
        for seq in range(-5, 400)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_calendar(rng: Random) -> list[dict]:
    days = (date(2023, 6, 25) + timedelta(days=offset) for offset in range(260))
    day_types = ["working"] * 5 + ["non-working", "Working", None]
    return [
        {"dt": day, "day_type": rng.choice(day_types)}
        for day in days
        if rng.random() < 0.9
    ]
