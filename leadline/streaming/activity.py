"""Sessionization jobs that detect edit bursts and inactivity. Both merge individual changes into time spans."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)

from leadline.functions.ordering import sort_key
from leadline.functions.times import days_between, timestamp_literal, to_micros
from leadline.operators.history import CHANGE_DEDUP_KEYS, timed_status_changes
from leadline.operators.spans import merge_spans
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import INSTANT, LONG, TEXT, build_schema
from leadline.sources.tracker import Tracker
from leadline.sources.workspace import cached
from leadline.streaming.job import StreamJob, select_distinct_issue_ids
from leadline.streaming.landing import CHANGES_SCHEMA, append_new_rows

_SPAN_FIELDS = dict(issue_id=LONG, started_at=INSTANT, ended_at=INSTANT)
_CHANGE_TO_SPAN_EXPRS = ("issue_id", "created as started_at", "created as ended_at")
_BURST_SCHEMA = build_schema(**_SPAN_FIELDS, changes=LONG, status_changes=LONG)
_BURST_KEY = ["issue_id", "started_at"]
_STATUS_SPAN_SCHEMA = build_schema(**_SPAN_FIELDS, from_string=TEXT, to_string=TEXT)
_ALERT_SCHEMA = build_schema(
    issue_id=LONG, entered_at=INSTANT, status=TEXT, left_at=INSTANT, due_at=INSTANT
)


class EditBursts(StreamJob):
    """Sessionizes each issue's changes into bursts to detect bulk edits and runaway automation.

    Bursts below `min_changes` are stored but excluded from the result, since late changes may extend or merge
    them. A batch rewrites only bursts that end within `gap` of, or after, their issue's earliest new change.
    """

    def __init__(
        self,
        tracker: Tracker,
        folder: str,
        settings: Settings = DEFAULTS,
        gap: timedelta = timedelta(minutes=30),
        min_changes: int = 3,
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._gap = gap
        self._min_changes = min_changes
        self._changes = self._log("changes", CHANGES_SCHEMA)
        self._bursts = self._table(
            "edit_bursts", _BURST_SCHEMA, _BURST_KEY, order=_BURST_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(col("created").isNotNull()).select(*CHANGE_DEDUP_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = append_new_rows(self._changes, batch_df, batch_id)
        new_spans_df = new_df.selectExpr(
            *_CHANGE_TO_SPAN_EXPRS, "1", "if(field_id = 'status', 1, 0)"
        )
        cutoff_micros = F.min(unix_micros("created")) - to_micros(self._gap)
        cutoffs_df = new_df.groupBy("issue_id").agg(
            timestamp_micros(cutoff_micros).alias("reach")
        )
        is_recent = col("ended_at") >= timestamp_micros(
            lit(new_df.agg(cutoff_micros).first()[0]).cast("long")
        )
        existing_df = self._bursts.read(
            before=batch_id, only=select_distinct_issue_ids(new_df)
        ).where(is_recent)
        count_aggs = {name: F.sum(name) for name in ("changes", "status_changes")}
        with cached(
            existing_df.join(cutoffs_df, "issue_id")
            .where("ended_at >= reach")
            .drop("reach")
        ) as affected_df:
            self._bursts.upsert(
                batch_id,
                merge_spans(affected_df.union(new_spans_df), self._gap, **count_aggs),
                cleared=affected_df,
            )

    def result(self) -> DataFrame:
        return self._bursts.read().where(col("changes") >= self._min_changes)

    def _held(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(batch_df)


class StuckAlerts(StreamJob):
    """Alerts when an issue remains in a tracked status for longer than `threshold`.

    Such an interval is a gap between two activity sessions, so only each session's bounds and last
    transition are stored. A late change that bridges a gap merges the sessions and retracts the alert.
    The alert for an open interval is stored with its due time and appears in the result once
    `settings.as_of` passes it, without waiting for another change to the issue.
    """

    def __init__(
        self,
        tracker: Tracker,
        folder: str,
        settings: Settings = DEFAULTS,
        threshold: timedelta = timedelta(days=14),
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._limit = threshold
        self._spells = self._table(
            "spells", _STATUS_SPAN_SCHEMA, ["issue_id"], order=["issue_id"]
        )
        self._alerts = self._table("stuck_alerts", _ALERT_SCHEMA, ["issue_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return timed_status_changes(stream_df).selectExpr(
            *_CHANGE_TO_SPAN_EXPRS, "from_string", "to_string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        issue_ids_df = select_distinct_issue_ids(batch_df)
        existing_df = self._spells.read(before=batch_id, only=issue_ids_df)
        self._spells.upsert(batch_id, self._united(batch_df.unionByName(existing_df)))

        issue_window = Window.partitionBy("issue_id").orderBy("started_at")
        gaps_df = self._spells.read(before=batch_id + 1, only=issue_ids_df).select(
            "issue_id",
            col("ended_at").alias("entered_at"),
            col("to_string").alias("status"),
            lead("started_at").over(issue_window).alias("left_at"),
            timestamp_micros(unix_micros("ended_at") + to_micros(self._limit)).alias(
                "due_at"
            ),
        )
        alerts_df = gaps_df.where(
            col("status").isin(*self.settings.workflow.tracked.values())
        )
        self._alerts.upsert(batch_id, alerts_df, cleared=issue_ids_df)

    def result(self) -> DataFrame:
        interval_end = coalesce("left_at", timestamp_literal(self.settings.as_of))
        overdue_df = (
            self._alerts.read().where(col("due_at") < interval_end).drop("due_at")
        )
        return overdue_df.withColumn(
            "stay_days", days_between("entered_at", interval_end)
        )

    def _held(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(self._united(batch_df))

    def _united(self, spans_df: DataFrame) -> DataFrame:
        transitions_df = spans_df.withColumn(
            "move", sort_key("ended_at", "from_string", "to_string")
        )
        sessions_df = merge_spans(transitions_df, self._limit, move=F.max("move"))
        return sessions_df.select(*_SPAN_FIELDS, "move.from_string", "move.to_string")
