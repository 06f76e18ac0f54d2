"""Incrementally refresh durations and report restatements caused by late-arriving history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import IntegerType

from leadline.functions.numbers import to_ticks
from leadline.functions.times import EPOCH, timestamp_literal, to_micros
from leadline.operators.durations import cycle_days
from leadline.operators.history import aggregate_status_history
from leadline.operators.issues import by_component, scoped_issues
from leadline.operators.joins import look_up
from leadline.plans.marts import build_issue_metrics
from leadline.settings import DEFAULTS, Settings
from leadline.sources.batches import UpsertTable
from leadline.sources.counting import log_rows_written
from leadline.sources.schemas import DOUBLE, TEXT, build_schema
from leadline.sources.targets import Location, resolve_output_folder
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result

LAST_PUBLISHED = datetime(2024, 2, 1, tzinfo=UTC)
CATCH_UP_WATERMARKS = (LAST_PUBLISHED, datetime(2024, 2, 15, tzinfo=UTC))


def get_updated_issue_history(changelog: DataFrame, loaded_since: Column) -> DataFrame:
    """Return the full status history of issues with a status change loaded at or after `loaded_since`."""
    status_changes = changelog.where(col("field_id") == "status")
    updated_ids = (
        status_changes.where(col("loaded_at") >= loaded_since)
        .select("issue_id")
        .distinct()
    )
    # Materialize the ids so that Spark knows how small they are and filters the changelog without shuffling it.
    updated_ids = (
        Workspace(changelog.sparkSession, "touched").save("ids", updated_ids).rows
    )
    return look_up(status_changes, updated_ids, "issue_id", how="semi")


class DurationTable:
    """Durations per issue and component, recomputed only for issues with newly loaded history.

    The watermark tracks `loaded_at` rather than event time, so late rows are never missed as long as
    each load is atomic. A run uses its watermark as its batch number, so the rows and the watermark
    are committed atomically and a failed run commits neither.

    Durations of open issues depend on `as_of`, so each `as_of` value has its own table under `path`.
    Assumes that the issues are the same for all runs with the same `as_of`.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        duration_fields = dict.fromkeys(
            ["ct_days", "lt_days", *settings.workflow.day_columns], DOUBLE
        )
        schema = build_schema(
            key=TEXT, component=TEXT, **duration_fields, last_run=IntegerType()
        )
        as_of_dir = f"{settings.as_of.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"
        self._table = UpsertTable(spark, f"{path}/{as_of_dir}", schema, ["key"])
        self._settings = settings

    def refresh(self, tracker: Tracker, loaded_before: datetime | None = None) -> int:
        """Process rows loaded before a past timestamp (default: all rows). Return the number of rows written."""
        loaded_at = col("loaded_at")
        if loaded_before is None:
            watermark = (
                tracker.changelog.agg(F.max(unix_micros(loaded_at)) + 1).first()[0] or 0
            )
        else:
            watermark = to_micros(loaded_before - EPOCH)
        previous_watermarks = self._table.batches()
        if previous_watermarks and watermark <= previous_watermarks[-1]:
            return 0

        changelog = tracker.changelog.where(
            loaded_at < timestamp_micros(lit(watermark))
        )
        with Workspace(tracker.spark, "refresh") as workspace:
            if previous_watermarks:
                loaded_since = timestamp_micros(lit(previous_watermarks[-1]))
                updated_history = workspace.save(
                    "history", get_updated_issue_history(changelog, loaded_since)
                )
                status_totals = aggregate_status_history(
                    updated_history.rows, self._settings.workflow
                )
                issue_metrics = build_issue_metrics(
                    tracker, self._settings, history=status_totals
                )
                issue_metrics = issue_metrics.where(col("status_rows") > 0)
            else:
                issue_metrics = build_issue_metrics(
                    tracker.with_tables(changelog=changelog), self._settings
                )
            updates = by_component(issue_metrics, tracker.components)
            return self._table.upsert(
                watermark, updates.withColumn("last_run", lit(len(previous_watermarks)))
            )

    def read(self) -> DataFrame:
        """Read the stored durations. `last_run` is the zero-based index of the run that wrote each row."""
        return self._table.read()


def incremental_mart_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: Location = None,
    steps: Sequence[datetime] = CATCH_UP_WATERMARKS,
) -> DataFrame:
    """Incrementally refresh the duration table from the changelog and return the table.

    Runs one refresh per load-time watermark in `steps`, which limits the work lost on failure.
    The final refresh over the remaining rows runs twice: the second run picks up rows loaded in the
    meantime and is otherwise a no-op.
    """
    tracker = Tracker.open(spark, source)
    table = DurationTable(
        spark, f"{resolve_output_folder(spark, target, 'refresh')}/durations", settings
    )
    for loaded_before in (*steps, None, None):
        log_rows_written("durations", table.refresh(tracker, loaded_before))
    return table.read()


@leaves_only_result
def mart_restatements(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    published_at: datetime = LAST_PUBLISHED,
) -> DataFrame:
    """Return the old and new values of durations changed by history loaded since `published_at`."""
    tracker = Tracker.open(spark, source)
    updated_history = get_updated_issue_history(
        tracker.changelog, timestamp_literal(published_at)
    )
    history = Workspace(spark, "restatements").save("history", updated_history).rows
    metric_cols = ["ct_days", *settings.workflow.day_columns]

    issues = scoped_issues(tracker.issues, settings).select(
        "id", "key", "done", "components"
    )
    versions = (
        ("new", history, "inner"),
        (
            "old",
            history.where(col("loaded_at") < timestamp_literal(published_at)),
            "left",
        ),
    )
    for version, changelog, join_type in versions:
        status_totals = aggregate_status_history(
            changelog, settings.workflow
        ).withColumnRenamed("issue_id", "id")
        issue_metrics = issues.join(status_totals, "id", join_type).withColumn(
            "ct_days", cycle_days(settings)
        )
        issues = issue_metrics.select(
            *issues.columns, array(*metric_cols).alias(f"{version}_value")
        )

    zipped_metrics = arrays_zip(
        lit(metric_cols).alias("metric"), "old_value", "new_value"
    )
    comparison_df = by_component(issues, tracker.components).select(
        "key", "component", inline(zipped_metrics)
    )
    return comparison_df.where(~to_ticks("old_value").eqNullSafe(to_ticks("new_value")))
