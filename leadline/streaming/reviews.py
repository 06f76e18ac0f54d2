"""Streaming job that matches each transition into review with the issue's next completion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, timestamp_micros, when
from pyspark.sql.types import BooleanType

from leadline.functions import times
from leadline.operators.history import timed_status_changes
from leadline.operators.joins import look_up
from leadline.operators.timeline import Timeline, running_min
from leadline.settings import DEFAULTS, Settings
from leadline.sources.batches import build_pushdown_filter, collect_month_partitions
from leadline.sources.schemas import INSTANT, LONG, build_schema
from leadline.sources.tracker import Tracker
from leadline.sources.workspace import cached
from leadline.streaming.job import StreamJob

_EVENT_SCHEMA = build_schema(issue_id=LONG, created=INSTANT, completes=BooleanType())
_REVIEW_SCHEMA = build_schema(issue_id=LONG, review_at=INSTANT, done_at=INSTANT)


class ReviewToDone(StreamJob):
    """Match each transition into review with the issue's first completion within `days`, if any.

    Events may arrive out of order. Time is bucketed into periods of `days`, so a new event can only
    affect reviews in its own period and the previous one. Those are recomputed in a single pass in
    descending time order, which avoids a per-issue cross join of reviews and completions.
    """

    def __init__(
        self,
        tracker: Tracker,
        folder: str,
        settings: Settings = DEFAULTS,
        days: int = 7,
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._reach = timedelta(days=days)
        self._events = self._log("events", _EVENT_SCHEMA)
        self._reviews = self._table(
            "review_to_done", _REVIEW_SCHEMA, ["issue_id", "review_at"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        workflow = self.settings.workflow
        to_status = col("to_string")
        events_df = timed_status_changes(stream_df).where(
            to_status.isin(workflow.in_review, workflow.done)
        )
        return events_df.select(
            "issue_id", "created", (to_status == workflow.done).alias("completes")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(batch_id, batch_df)
        new_df = batch_df.withColumn("affected", lit(True))
        with cached(
            new_df.unionByName(self._earlier_events_near(batch_df, batch_id))
        ) as events_df:
            timeline_desc = Timeline.of(
                events_df, ["issue_id"], ["created", "completes"], descending=True
            )
            next_completion = running_min(when(col("completes"), col("created")))
            next_done_df = (
                timeline_desc.with_running(next_done=next_completion)
                .without_repeats()
                .rows
            )
            is_within_window = times.micros_between(
                "created", "next_done"
            ) <= times.to_micros(self._reach)
            reviews_df = next_done_df.where("affected and not completes").withColumns(
                {
                    "review_at": col("created"),
                    "done_at": when(is_within_window, col("next_done")),
                }
            )
            self._reviews.upsert(batch_id, reviews_df)

    def result(self) -> DataFrame:
        wait_hours = (
            times.micros_between("review_at", "done_at") / times.MICROS_PER_HOUR
        )
        return self._reviews.read().withColumn("wait_hours", wait_hours)

    def _earlier_events_near(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Read prior batches' events in the `affected` periods and those that may hold their completions."""
        period = times.period_number("created", self._reach)
        days = self._reach.days
        periods_df = (
            batch_df.withColumn("shift", explode(lit([-1, 0, 1])))
            .groupBy("issue_id", (period + col("shift")).alias("period"))
            .agg(expr("any(shift <= 0) as affected"))
        )
        days_df = periods_df.selectExpr(
            f"explode(sequence(period * {days}, period * {days} + {days - 1})) as day"
        )
        day_start = timestamp_micros(col("day") * times.MICROS_PER_DAY)
        months = collect_month_partitions(
            days_df.distinct().select(day_start.alias("created"))
        )
        stored_df = self._events.read(months, range(batch_id)).where(
            build_pushdown_filter(batch_df.select("issue_id"))
        )
        stored_df = stored_df.withColumn("period", period)
        return look_up(stored_df, periods_df, "issue_id", "period", how="inner").drop(
            "period"
        )
