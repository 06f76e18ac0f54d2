"""Streaming jobs that incrementally maintain days per status and the workload mart derived from them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from leadline.functions.numbers import TICKS_PER_DAY
from leadline.functions.ordering import CHANGE_ORDER
from leadline.operators import issues as issue_ops
from leadline.operators import workload
from leadline.operators.history import (
    interval_ticks,
    ticks_by_status,
    timed_status_changes,
)
from leadline.operators.joins import look_up, null_safe_anti_join
from leadline.operators.timeline import Timeline
from leadline.plans.marts import build_team_facts
from leadline.settings import DEFAULTS, Settings
from leadline.sources.batches import (
    compute_key_ranges,
    build_pushdown_filter,
    month_partition,
    collect_month_partitions,
)
from leadline.sources.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    TEXT,
    WORKLOAD_MART_SCHEMA,
    build_schema,
)
from leadline.sources.tracker import Tracker
from leadline.sources.workspace import cached
from leadline.streaming.job import StreamJob, select_distinct_issue_ids
from leadline.streaming.landing import STATUS_CHANGES_SCHEMA

_ISSUE_MONTH_KEYS = ["issue_id", "month"]
_ISSUE_ATTRIBUTES_SCHEMA = build_schema(
    issue_id=LONG, year_created=TEXT, month_created=TEXT, issue_type=TEXT
)
_DAYS_BY_TYPE_SCHEMA = build_schema(
    year_created=TEXT, month_created=TEXT, issue_type=TEXT, in_progress_days=DOUBLE
)
_BEFORE_FIRST_BATCH = -1


class StatusDays(StreamJob):
    """Maintains each issue's days per tracked status, correcting them when a late change splits an interval.

    History is pre-aggregated by issue and month. A batch recomputes only the issue-months it has
    changes for, then rolls the monthly summaries up to issue totals. This avoids rescanning the
    full history of an issue that automation updates in every batch.
    """

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tracker, folder, settings)
        day_columns = settings.workflow.day_columns
        boundary_fields = dict(first_at=INSTANT, last_at=INSTANT, last_status=TEXT)
        summary_schema = build_schema(
            issue_id=LONG,
            month=TEXT,
            **boundary_fields,
            **dict.fromkeys(day_columns, LONG),
        )
        totals_schema = build_schema(
            issue_id=LONG, **dict.fromkeys(day_columns, DOUBLE)
        )
        self._changes = self._log("changes", STATUS_CHANGES_SCHEMA)
        self._months = self._table(
            "issue_months", summary_schema, _ISSUE_MONTH_KEYS, order=["issue_id"]
        )
        self._days = self._table(
            "status_days", totals_schema, ["issue_id"], order=["issue_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return timed_status_changes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.append(batch_id, batch_df, distinct=True)
        new_df = batch_df.withColumn("month", month_partition("created"))
        if batch_id == 0:
            self._store(batch_id, new_df)
            return
        issue_ids_df = select_distinct_issue_ids(batch_df)
        key_ranges = compute_key_ranges(batch_df.select("issue_id"))
        history_df = self._changes.read(
            collect_month_partitions(batch_df), range(batch_id)
        ).where(build_pushdown_filter(issue_ids_df, key_ranges))
        history_df = history_df.withColumn("month", month_partition("created"))
        affected_keys_df = new_df.select(*_ISSUE_MONTH_KEYS).distinct()
        existing_summaries_df = self._months.read(
            before=batch_id, only=issue_ids_df, boxes=key_ranges
        )
        with cached(
            look_up(history_df, affected_keys_df, *_ISSUE_MONTH_KEYS, how="semi")
        ) as affected_history_df:
            self._store(
                batch_id, new_df.unionByName(affected_history_df), existing_summaries_df
            )

    def result(self) -> DataFrame:
        return self._days.read()

    def _held(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        # A duplicate row yields a zero-length interval, so only the log needs deduplication.
        return cached(batch_df)

    def _store(
        self,
        batch_id: int,
        changes_df: DataFrame,
        existing_summaries_df: DataFrame | None = None,
    ) -> None:
        """Upsert summaries of complete issue-months, then issue totals that include the other existing months."""
        # A sorted write samples its input first, so cache it to avoid computing it twice.
        with cached(self._summarise(changes_df)) as new_summaries_df:
            self._months.upsert(batch_id, new_summaries_df)
            summaries_df = new_summaries_df.where(col("issue_id").isNotNull())
            if existing_summaries_df is not None:
                summaries_df = summaries_df.unionByName(
                    null_safe_anti_join(
                        existing_summaries_df, new_summaries_df, _ISSUE_MONTH_KEYS
                    )
                )
            with cached(self._add_up(summaries_df)) as days_df:
                self._days.upsert(batch_id, days_df)

    def _summarise(self, changes_df: DataFrame) -> DataFrame:
        """Sum status durations in ticks per issue and month, leaving each month's last interval open."""
        timeline = Timeline.of(
            changes_df, _ISSUE_MONTH_KEYS, CHANGE_ORDER[:1], CHANGE_ORDER[1:]
        )
        intervals_df = timeline.with_next(ended="created").rows.withColumn(
            "ticks", interval_ticks()
        )
        return intervals_df.groupBy(*_ISSUE_MONTH_KEYS).agg(
            F.min("created").alias("first_at"),
            F.max("created").alias("last_at"),
            expr("max(to_string) filter (where ended is null) as last_status"),
            *(
                ticks.alias(name)
                for name, ticks in ticks_by_status(self.settings.workflow).items()
            ),
        )

    def _add_up(self, summaries_df: DataFrame) -> DataFrame:
        """Roll up days per issue, closing each month's open interval at the next month's first change."""
        next_change_at = lead("first_at").over(
            Window.partitionBy("issue_id").orderBy("first_at")
        )
        closed_df = summaries_df.withColumn(
            "last_ticks", interval_ticks("last_at", next_change_at)
        )
        day_aggs = []
        for name, status in self.settings.workflow.tracked.items():
            last_interval_ticks = when(
                col("last_status") == status, col("last_ticks")
            ).otherwise(0)
            day_aggs.append(
                (F.sum(col(name) + last_interval_ticks) / TICKS_PER_DAY).alias(name)
            )
        return closed_df.groupBy("issue_id").agg(*day_aggs)


class SalesEfficiency(StatusDays):
    """Incrementally maintains the workload mart, matching a full rebuild over the changes read so far.

    Days are summed as integer ticks, so each batch can apply its deltas to the stored totals per issue
    type without floating-point drift. Each issue's month and type are snapshotted when the job first
    starts; if issues or rules change, restart the job with a new folder.
    """

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._bookings = self._table(
            "bookings", _ISSUE_ATTRIBUTES_SCHEMA, ["issue_id"], order=["issue_id"]
        )
        self._type_days = self._table(
            "type_days", _DAYS_BY_TYPE_SCHEMA, [*workload.MONTH_COLUMNS, "issue_type"]
        )
        self._mart = self._table(
            "sales_efficiency",
            WORKLOAD_MART_SCHEMA,
            [*workload.MONTH_COLUMNS, "load_type"],
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        if not self._mart.batches():
            self._bookings.replace(_BEFORE_FIRST_BATCH, self._booked_issues())
            self._book(
                _BEFORE_FIRST_BATCH,
                self._bookings.read().withColumn("in_progress_days", lit(0.0)),
            )
        return super().start(stream_df, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        issue_ids_df = select_distinct_issue_ids(batch_df)
        current_df = self._days.read(before=batch_id + 1, only=issue_ids_df).select(
            "issue_id", "in_progress_days"
        )
        retractions_df = self._days.read(before=batch_id, only=issue_ids_df).selectExpr(
            "issue_id", "-in_progress_days"
        )
        deltas_df = (
            current_df.union(retractions_df)
            .join(self._bookings.read(only=issue_ids_df), "issue_id")
            .drop("issue_id")
        )
        self._book(
            batch_id, deltas_df.unionByName(self._type_days.read(before=batch_id))
        )

    def result(self) -> DataFrame:
        return self._mart.read()

    @contextmanager
    def _held(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        with super()._held(batch_df) as cached_df:
            team_issue_ids_df = self._bookings.read(
                only=select_distinct_issue_ids(cached_df)
            ).select("issue_id")
            with cached(
                look_up(
                    cached_df,
                    team_issue_ids_df,
                    "issue_id",
                    how="semi",
                    spread_by=["created"],
                )
            ) as team_changes_df:
                yield team_changes_df

    def _booked_issues(self) -> DataFrame:
        """Return the workload team's issues at the same grain as the detailed mart."""
        scoped_df = issue_ops.scoped_issues(self.tracker.issues, self.settings)
        facts_df = build_team_facts(
            issue_ops.with_fail_list_flag(scoped_df, self.tracker.fail_list),
            self.tracker,
        )
        team_facts_df = facts_df.where(col("team") == self.settings.workload_team)
        return issue_ops.relabel_failures(
            team_facts_df, self.settings
        ).withColumnRenamed("id", "issue_id")

    def _book(self, batch_id: int, days_df: DataFrame) -> None:
        self._type_days.replace(batch_id, workload.sum_days_by_type(days_df))
        workload_df = workload.sum_effort_by_month(
            self._type_days.read(), self.settings.workload_rules
        )
        self._mart.replace(batch_id, workload.with_percentage(workload_df))
