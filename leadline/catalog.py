"""Registry of the batch and streaming jobs that the CLI can run, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leadline import streaming
from leadline.ingest import archive, feed, live_marts, refresh
from leadline.models import abandonment, epics, profiles, suggestions, throughput
from leadline.plans import extracts, marts, publish, steps
from leadline.reports import (
    durations,
    flow,
    handoffs,
    intake,
    links,
    overlaps,
    quality,
    sketches,
    sprints,
    workflow,
    workload,
)

_MODULES = (
    *(publish, marts, extracts, steps),
    *(feed, live_marts, refresh, archive),
    *(
        quality,
        durations,
        sprints,
        workload,
        flow,
        intake,
        workflow,
        links,
        overlaps,
        handoffs,
        sketches,
    ),
    *(suggestions, profiles, throughput, epics, abandonment),
)

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
"""All public functions in the job modules whose first two parameters are `spark` and `source`."""

STREAM_JOBS: dict[str, type[streaming.StreamJob]] = {
    "changelog_ingest": streaming.ChangelogIngest,
    "current_status": streaming.CurrentStatus,
    "status_days": streaming.StatusDays,
    "daily_transitions": streaming.DailyTransitions,
    "edit_bursts": streaming.EditBursts,
    "review_to_done": streaming.ReviewToDone,
    "stuck_alerts": streaming.StuckAlerts,
    "issue_versions": streaming.IssueVersions,
    "sales_efficiency": streaming.SalesEfficiency,
}
