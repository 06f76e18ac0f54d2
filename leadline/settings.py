"""Run configuration: business rules and the as-of timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, time, timedelta


@dataclass(frozen=True)
class LoadRule:
    """Allocates the effort spent on an issue type to a work type, scaled by `weight`."""

    issue_type: str
    load_type: str
    weight: float = 1.0


# Allocation of issue types to the work types in the workload mart.
WORKLOAD_RULES = (
    LoadRule("Ad-hoc", "Ad-hoc и выгрузки", 0.91),
    LoadRule("Ad-hoc", "Бизнесовая операционка", 0.09),
    LoadRule("Задача", "Проекты развития"),
    LoadRule("Доработка отчета", "Проекты развития"),
    LoadRule("Новый отчет", "Проекты развития"),
    LoadRule("Ошибка", "Техническая операционка"),
    LoadRule("Fail", "Техническая операционка"),
)

# A finer-grained allocation that also splits tasks. The agreed task weights add up to 1.10.
FIVE_TYPE_RULES = (
    LoadRule("Ad-hoc", "Ad-hoc и выгрузки", 0.91),
    LoadRule("Ad-hoc", "Бизнесовая операционка", 0.09),
    LoadRule("Задача", "Бизнесовые проекты развития", 0.33),
    LoadRule("Задача", "Технические проекты развития", 0.77),
    LoadRule("Доработка отчета", "Бизнесовые проекты развития"),
    LoadRule("Новый отчет", "Бизнесовые проекты развития"),
    LoadRule("Ошибка", "Техническая операционка"),
    LoadRule("Fail", "Техническая операционка"),
)

# Story points for each T-shirt size label.
SIZE_POINTS = {"XS": 1, "S": 2, "M": 3, "L": 5, "XL": 8}


@dataclass(frozen=True)
class Workflow:
    """The tracker's status name for each workflow step."""

    backlog: str = "Backlog"
    to_do: str = "To Do"
    in_progress: str = "In Progress"
    in_review: str = "In Review"
    reporter_review: str = "Reporter Review"
    done: str = "Done"
    canceled: str = "Canceled"
    also_tracked: Mapping[str, str] = field(default_factory=dict)
    """Additional statuses whose duration is tracked, keyed by mart column name."""

    @property
    def tracked(self) -> dict[str, str]:
        """The statuses whose duration is tracked, keyed by mart column, in workflow order."""
        return {
            "to_do_days": self.to_do,
            "in_progress_days": self.in_progress,
            "in_review_days": self.in_review,
            "reporter_review_days": self.reporter_review,
            **self.also_tracked,
        }

    @property
    def day_columns(self) -> list[str]:
        """The status duration columns, in the order they appear in the marts."""
        return sorted(self.tracked)


@dataclass(frozen=True)
class Settings:
    """All parameters that determine a job's result, apart from its input tables."""

    as_of: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC)
    """The run's only source of the current time. Fixed by default for reproducible results."""
    project: str | None = "BC"
    """The project to report on, or None for all of them."""
    sprint: str = "Core.S10"
    workflow: Workflow = field(default_factory=Workflow)
    epic_type: str = "Epic"
    excluded_types: tuple[str, ...] = ("Epic", "История")
    size_points: Mapping[str, int] = field(default_factory=SIZE_POINTS.copy)
    lookback_days: int = 180
    fail_type: str = "Fail"
    fail_marker: str = "исследование"
    """The keyword in an issue title that marks a failure investigation."""
    workload_team: str = "sales"
    workload_rules: tuple[LoadRule, ...] = WORKLOAD_RULES
    five_type_rules: tuple[LoadRule, ...] = FIVE_TYPE_RULES

    def __post_init__(self) -> None:
        if self.as_of.utcoffset() is None:
            raise ValueError("as_of needs a time zone")
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")
        if not self.size_points:
            raise ValueError("size_points needs at least one size")

    @property
    def today(self) -> date:
        """The UTC date of `as_of`."""
        return self.as_of.astimezone(UTC).date()

    @property
    def lookback_start(self) -> date:
        """The first UTC date that starts within the lookback window."""
        start = self.as_of.astimezone(UTC) - timedelta(days=self.lookback_days)
        return (
            start.date()
            if start.time() == time.min
            else start.date() + timedelta(days=1)
        )

    def for_all_projects(self) -> Settings:
        """Return a copy of these settings without the project filter."""
        return replace(self, project=None)


DEFAULTS = Settings()
