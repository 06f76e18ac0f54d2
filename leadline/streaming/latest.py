"""Streaming jobs that track each issue's current status and version history."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leadline.functions.ordering import change_key
from leadline.ingest.feed import UPSERT, is_valid_message
from leadline.operators.history import cycle_start, timed_status_changes
from leadline.operators.joins import prepare_for_skew_join
from leadline.operators.timeline import Timeline
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import (
    INSTANT,
    ISSUE_UPDATES_SCHEMA,
    LONG,
    TEXT,
    build_schema,
    select_fields,
)
from leadline.sources.tracker import Tracker
from leadline.sources.workspace import cached
from leadline.streaming.job import StreamJob

_CURRENT_STATUS_SCHEMA = build_schema(
    issue_id=LONG,
    status=TEXT,
    previous_status=TEXT,
    status_since=INSTANT,
    cycle_started=INSTANT,
)
_MESSAGE_SCHEMA = select_fields(
    ISSUE_UPDATES_SCHEMA,
    "id",
    "seq",
    "changed_at",
    "op",
    "key",
    "status",
    "assignee_key",
)
_VERSION_SCHEMA = StructType(
    [*_MESSAGE_SCHEMA, *build_schema(next_seq=LONG, valid_to=INSTANT, ended_by=TEXT)]
)


class CurrentStatus(StreamJob):
    """Maintains each issue's latest status and cycle start time.

    Both are max or min aggregates, which tolerate late and duplicate rows. They therefore run as a
    streaming aggregation with one state row per issue and partial aggregation before the shuffle.
    """

    output_mode = "update"

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._current = self._table(
            "current_status", _CURRENT_STATUS_SCHEMA, ["issue_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_by_issue = timed_status_changes(stream_df).groupBy("issue_id")
        latest_df = changes_by_issue.agg(
            F.max(change_key()).alias("move"), cycle_start(self.settings.workflow)
        )
        return latest_df.selectExpr(
            "issue_id",
            "move.to_string as status",
            "move.from_string as previous_status",
            "move.created as status_since",
            "cycle_started",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._current.read()

    def _held(self, batch_df: DataFrame) -> AbstractContextManager[DataFrame]:
        return nullcontext(batch_df)


class IssueVersions(StreamJob):
    """Maintains an SCD Type 2 history from the update feed: every issue version with its validity period.

    Deletes are also stored, since they close a version. A batch recomputes an issue's history only
    from its oldest new message onward, which usually affects just the open version.
    """

    source_table = "issue_updates"

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tracker, folder, settings)
        self._versions = self._table(
            "issue_versions", _VERSION_SCHEMA, ["seq"], order=["id", "seq"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_valid_message()).select(*_MESSAGE_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        min_seq_df = prepare_for_skew_join(
            batch_df.groupBy("id").agg(F.min("seq").alias("oldest_new"))
        )
        affected_df = self._versions.read(
            before=batch_id, only=min_seq_df.select("id")
        ).join(min_seq_df, "id")
        affected_df = affected_df.where("next_seq is null or next_seq > oldest_new")
        with cached(
            batch_df.union(affected_df.select(*batch_df.columns)).distinct()
        ) as messages_df:
            timeline = Timeline.of(messages_df, ["id"], ["seq", "changed_at", "op"])
            versions = timeline.with_next(
                next_seq="seq", valid_to="changed_at", ended_by="op"
            )
            self._versions.upsert(batch_id, versions.rows)

    def result(self) -> DataFrame:
        versions_df = self._versions.read().where(col("op") == UPSERT)
        validity_exprs = ("changed_at as valid_from", "valid_to", "ended_by")
        return versions_df.selectExpr(
            "seq", "id", "key", "status", "assignee_key", *validity_exprs
        )
