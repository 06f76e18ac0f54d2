"""Validate the CDC feed of full issue rows and merge it into the issue table."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct, when
from pyspark.sql.types import StructType

from leadline.functions.times import parse_timestamp, utc_date
from leadline.sources.batches import UpsertTable
from leadline.sources.counting import log_rows_written
from leadline.sources.schemas import ISSUES_SCHEMA, LONG, TEXT, build_schema
from leadline.sources.targets import (
    Location,
    Target,
    open_target,
    resolve_output_folder,
    publish_table,
)
from leadline.sources.tracker import Source, Tracker

UPSERT, DELETE = "upsert", "delete"
_TIMESTAMP_COLUMNS = ("created", "done")


def is_valid_message() -> Column:
    """Check that a message has a known operation and an issue id. Never null."""
    return _has_known_op() & col("id").isNotNull()


def with_validation_status(messages: DataFrame) -> DataFrame:
    """Add a `verdict` column with each raw message's first validation error, or 'ok'."""
    invalid_created, invalid_done = (
        col(c).isNotNull() & parse_timestamp(c).isNull() for c in _TIMESTAMP_COLUMNS
    )
    validation_status = (
        when(~_has_known_op(), "bad_op")
        .when(col("id").isNull(), "no_id")
        .when(invalid_created | invalid_done, "bad_time")
        .otherwise("ok")
    )
    return messages.withColumn("verdict", validation_status)


def parse_timestamp_columns(messages: DataFrame) -> DataFrame:
    """Parse the timestamp string columns. Malformed values become null instead of failing the job."""
    return messages.withColumns(
        {name: parse_timestamp(name) for name in _TIMESTAMP_COLUMNS}
    )


def ingest_issue_updates(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate messages, write them to the typed or quarantine table, and return their validation status.

    A malformed timestamp does not send a message to quarantine. Quarantined messages keep their raw
    values so that they can be fixed and replayed.
    """
    store = open_target(spark, target, "issue-feed")
    messages = with_validation_status(
        Tracker.open(spark, source).issue_updates.distinct()
    )
    valid_df = publish_table(
        parse_timestamp_columns(messages.where(is_valid_message())),
        "typed_updates",
        store,
    )
    quarantined_df = publish_table(
        messages.where(~is_valid_message()), "quarantined_updates", store
    )
    combined_df = valid_df.unionByName(parse_timestamp_columns(quarantined_df))
    created_date = utc_date("created").alias("created_date")
    return combined_df.select(
        "seq", "op", "id", "key", "created", "done", created_date, "verdict"
    )


class IssueTable:
    """A persisted copy of the issues, kept in sync with the feed.

    Each row stores the sequence number of the message that wrote it, and a delete leaves a tombstone
    with its sequence number. Stale or duplicate messages are therefore no-ops, whenever they arrive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            [*ISSUES_SCHEMA, *build_schema(seq=LONG, op=TEXT, merged_in=LONG)]
        )
        self._table = UpsertTable(spark, path, schema, ["id"], order=["id"])

    def start_from(self, issues: DataFrame) -> None:
        """Initialize the table from a snapshot, unless it is already initialized."""
        if not self._table.batches():
            metadata_cols = {
                "seq": lit(None).cast("long"),
                "op": lit(UPSERT),
                "merged_in": expr("0L"),
            }
            self._table.replace(0, issues.withColumns(metadata_cols))

    def merge(self, messages: DataFrame) -> int:
        """Upsert each issue's latest valid message if newer than the stored row. Return the number of rows written."""
        latest_messages = (
            messages.where(is_valid_message())
            .groupBy("id")
            .agg(max_by(struct(*messages.columns), "seq").alias("message"))
            .select("message.*")
        )
        stored = self._table.read(only=messages.select("id").distinct())
        stored = stored.selectExpr("id as stored_id", "seq as stored_seq")
        updates = latest_messages.join(
            stored, expr("id = stored_id and seq <= stored_seq"), "anti"
        )
        batch = self.last_batch() + 1
        return self._table.upsert(
            batch,
            parse_timestamp_columns(updates).withColumn("merged_in", expr(f"{batch}L")),
        )

    def last_batch(self) -> int:
        """Return the batch number of the latest merge, or 0 for the initial snapshot."""
        return max(self._table.batches(), default=0)

    def read(
        self, as_of_batch: float = inf, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the non-deleted issues, either currently or as of an earlier batch.

        `around` is an approximate prefilter: nearly all issues that match none of its rows are skipped.
        """
        stored = self._table.read(before=as_of_batch + 1, around=around)
        return stored.where(col("op") == UPSERT).select(*ISSUES_SCHEMA.names)

    def keys_changed_since(self, batch: int) -> DataFrame:
        """Return the distinct `key` values, as of `batch` and current, of issues changed after that batch."""
        changed = self._table.read_since(batch).where(col("merged_in") > batch)
        previous = self._table.read(before=batch + 1, only=changed.select("id"))
        return (
            changed.union(previous)
            .where(col("op") == UPSERT)
            .select("key")
            .dropna()
            .distinct()
        )


def merge_issue_updates(
    spark: SparkSession, source: Source, target: Location = None, verify: bool = True
) -> DataFrame:
    """Merge the feed into the stored issue table and return the table.

    A new table is initialized from the source's issues. With `verify`, the feed is applied a second
    time as an idempotency check, which fails if any rows change.
    """
    tracker = Tracker.open(spark, source)
    table = IssueTable(
        spark, f"{resolve_output_folder(spark, target, 'issue-table')}/current_issues"
    )
    table.start_from(tracker.issues)
    log_rows_written("current_issues", table.merge(tracker.issue_updates))
    if verify and (changed_count := table.merge(tracker.issue_updates)):
        raise RuntimeError(
            f"{changed_count} issues changed when the same feed was applied again"
        )
    return table.read()


def _has_known_op() -> Column:
    return col("op").isin(UPSERT, DELETE).eqNullSafe(True)
