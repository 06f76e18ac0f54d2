"""Streaming jobs that process each change exactly once, no matter how late a duplicate arrives."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, expr, lit, when
from pyspark.sql.types import StructType

from leadline.functions.ordering import CHANGE_ORDER
from leadline.functions.times import utc_date
from leadline.operators.deliveries import deduplicate_changes
from leadline.operators.history import (
    CHANGE_DEDUP_KEYS,
    select_with_issue_id,
    timed_status_changes,
)
from leadline.operators.joins import (
    prefilter_by_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from leadline.settings import DEFAULTS, Settings
from leadline.sources.batches import (
    MonthlyLog,
    compute_key_ranges,
    build_pushdown_filter,
    month_partition,
    collect_month_partitions,
)
from leadline.sources.schemas import (
    CHANGELOG_SCHEMA,
    DATE,
    INSTANT,
    LONG,
    TEXT,
    build_schema,
    select_fields,
)
from leadline.sources.tracker import Tracker
from leadline.sources.workspace import cached
from leadline.streaming.job import StreamJob

CHANGES_SCHEMA = select_fields(CHANGELOG_SCHEMA, *CHANGE_DEDUP_KEYS)
STATUS_CHANGES_SCHEMA = select_fields(CHANGELOG_SCHEMA, "issue_id", *CHANGE_ORDER)


def append_new_rows(
    log: MonthlyLog,
    batch_df: DataFrame,
    batch_id: int,
    issue_lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate a batch, append the rows not yet in the log, and return them as stored.

    A duplicate has the same `created` as the original, so only the batch's month partitions are scanned.
    If given, `issue_lookup_df` is joined on `issue_id` and its columns are stored with the rows.
    """
    keys_df = batch_df.select("issue_id", "created")
    new_df, months, key_ranges = batch_df, None, None
    if issue_lookup_df is not None:
        key_ranges = compute_key_ranges(keys_df)
        issue_lookup_df = issue_lookup_df.where(
            build_pushdown_filter(batch_df.select("issue_id"), key_ranges)
        )
    if batch_id > 0:
        months = collect_month_partitions(batch_df)
        existing_df = prefilter_by_keys(
            log.read(months, range(batch_id)).where(
                build_pushdown_filter(keys_df, key_ranges)
            ),
            keys_df,
        )
        new_df = null_safe_anti_join(batch_df, existing_df, batch_df.columns)
    log.append(
        batch_id,
        deduplicate_changes(new_df, issue_lookup_df, among=batch_df),
        in_ranges=True,
    )
    return log.read(months, range(batch_id, batch_id + 1))


class ChangelogIngest(StreamJob):
    """Ingests each change exactly once, enriched with its issue key, and quarantines invalid rows."""

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._changes = self._log(
            "changes", StructType([*CHANGES_SCHEMA, *build_schema(key=TEXT)])
        )
        self._quarantine = self._log("quarantine", CHANGELOG_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid = expr("field_id is not null and created is not null")
        # Only quarantined rows keep `loaded_at`; without it, redeliveries of a change are exact duplicates.
        return stream_df.withColumns(
            {"usable": is_valid, "loaded_at": when(~is_valid, col("loaded_at"))}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The quarantine is never queried by issue, so skip range partitioning and its sampling pass.
        invalid_df = (
            batch_df.where("not usable")
            .select("*", month_partition("created"))
            .hint("rebalance", "month")
        )
        self._quarantine.append(batch_id, invalid_df, in_ranges=True)
        issue_keys_df = select_with_issue_id(self.tracker.issues, "key")
        append_new_rows(
            self._changes,
            batch_df.where("usable").select(*CHANGE_DEDUP_KEYS),
            batch_id,
            issue_keys_df,
        )

    def result(self) -> DataFrame:
        return self._changes.read()

    def quarantined(self) -> DataFrame:
        """Return the rows with a null `field_id` or `created`, including duplicates."""
        return self._quarantine.read()

    def _held(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(batch_df)


class DailyTransitions(StreamJob):
    """Counts transitions into each status per project and day. Late transitions update their event date."""

    _KEYS = ("project_key", "dt", "status")

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tracker, folder, settings)
        schema = build_schema(
            project_key=TEXT, dt=DATE, status=TEXT, moves=LONG, last_move_at=INSTANT
        )
        self._changes = self._log("changes", STATUS_CHANGES_SCHEMA)
        self._counts = self._table(
            "daily_transitions", schema, self._KEYS, order=["dt"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return timed_status_changes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregates = F.sum("moves").alias("moves"), F.max("last_move_at").alias(
            "last_move_at"
        )
        projects_df = select_with_issue_id(self.tracker.issues, "project_key")
        new_counts_df = (
            append_new_rows(self._changes, batch_df, batch_id)
            .groupBy(
                "issue_id",
                utc_date("created").alias("dt"),
                col("to_string").alias("status"),
            )
            .agg(count("*").alias("moves"), F.max("created").alias("last_move_at"))
            .join(
                projects_df.where(build_pushdown_filter(batch_df.select("issue_id"))),
                "issue_id",
                "left",
            )
            .groupBy(*self._KEYS)
            .agg(*aggregates)
        )
        with cached(new_counts_df):
            date_bounds = new_counts_df.selectExpr(
                "min(unix_date(dt))", "max(unix_date(dt))"
            ).first()
            in_date_range = col("dt").between(
                *(date_from_unix_date(lit(bound)) for bound in date_bounds)
            )
            existing_df = null_safe_semi_join(
                self._counts.read(before=batch_id).where(in_date_range),
                new_counts_df,
                self._KEYS,
            )
            self._counts.upsert(
                batch_id,
                new_counts_df.unionByName(existing_df)
                .groupBy(*self._KEYS)
                .agg(*aggregates),
            )

    def result(self) -> DataFrame:
        return self._counts.read()
