"""Incrementally update the three marts from the issue feed, without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct
from pyspark.sql.types import StructType

from leadline.functions.times import timestamp_literal
from leadline.ingest.feed import IssueTable
from leadline.operators.history import aggregate_status_history, select_with_issue_id
from leadline.operators.issues import (
    select_epics,
    in_scope,
    relabel_failures,
    scoped_issues,
)
from leadline.operators.joins import look_up, prefilter_by_keys
from leadline.plans import marts
from leadline.plans.publish import DETAILED, MEDIAN, WORKLOAD
from leadline.settings import DEFAULTS, Settings
from leadline.sources.batches import UpsertTable
from leadline.sources.counting import log_rows_written
from leadline.sources.schemas import (
    TEXT,
    conform_to_schema,
    build_detailed_mart_schema,
    build_schema,
)
from leadline.sources.targets import Location, resolve_output_folder, publish_table
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace

POST_FEED_SETTINGS = replace(DEFAULTS, as_of=datetime(2024, 3, 15, 12, tzinfo=UTC))
BATCH_BOUNDARIES = (datetime(2024, 3, 8, tzinfo=UTC),)

_EPIC_NAME_COLUMNS = ("id", "key", "issue_type", "summary")


class LiveMarts:
    """Maintains the three marts in a folder so that they match a full rebuild from the updated issues.

    Issues with a null key are dropped, and duplicate keys resolve to the highest id. History is read only
    for the issues affected by a batch; the two summary marts are then derived from the stored detailed
    rows. Those rows record the issue table batch that they reflect, so if a run fails between table
    writes, the next run completes it.

    Assumes that `as_of` and the other source tables are the same for all runs on a folder.
    """

    def __init__(
        self, tracker: Tracker, folder: str, settings: Settings = POST_FEED_SETTINGS
    ) -> None:
        self._tracker = tracker
        self._folder = folder
        self._settings = settings
        self._schema = StructType(
            [
                *build_detailed_mart_schema(settings.workflow),
                *build_schema(original_type=TEXT),
            ]
        )
        self._issues = IssueTable(tracker.spark, f"{folder}/current_issues")
        self._detailed = UpsertTable(
            tracker.spark, f"{folder}/{DETAILED}", self._schema, ["key"]
        )

    def start(self, status_totals: DataFrame | None = None) -> None:
        """Publish the initial marts from the tracker's snapshot, unless the folder already contains marts."""
        if not self._detailed.batches():
            with Workspace(self._tracker.spark, "live-marts"):
                self._issues.start_from(self._tracker.issues)
                log_rows_written(
                    DETAILED,
                    self._detailed.replace(
                        0, self._rows_of(self._tracker, status_totals)
                    ),
                )
                self._publish_summaries()

    def deliver(
        self, messages: DataFrame, status_totals: DataFrame | None = None
    ) -> int:
        """Apply a batch of raw feed messages and return the number of detailed rows and deletes written.

        If `status_totals` is given, the changelog is not read. It must be the output of
        `aggregate_status_history` for all issues that are in scope or come into scope.
        """
        self.start(status_totals)
        with Workspace(self._tracker.spark, "live-marts") as workspace:
            log_rows_written("current_issues", self._issues.merge(messages))
            rows_written = self._catch_up(workspace, status_totals)
            log_rows_written(DETAILED, rows_written)
            self._publish_summaries()
        return rows_written

    def deliver_all(self, batches: Sequence[DataFrame]) -> None:
        """Apply message batches in order. In a new folder, they share one changelog scan with the initial load."""
        with Workspace(self._tracker.spark, "live-marts") as workspace:
            status_totals = None
            if not self._detailed.batches():
                status_totals = workspace.save(
                    "totals", self._totals_for(batches), plain=True
                ).rows
            for messages in batches:
                self.deliver(messages, status_totals)

    def detailed(self) -> DataFrame:
        """Return the current detailed mart."""
        return self._detailed.read().drop("original_type")

    def _totals_for(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Aggregate status history for at least the issues that are in scope in the snapshot or in any message."""
        issues, scoped_ids = self._tracker.issues, None
        # Prefiltering the changelog costs more than it saves when most issues are in scope.
        if issues.agg(2 * count_if(in_scope(self._settings)) <= count("*")).first()[0]:
            id_dfs = (
                select_with_issue_id(scoped_issues(df, self._settings))
                for df in (issues, *batches)
            )
            scoped_ids = reduce(DataFrame.union, id_dfs)
        return aggregate_status_history(
            self._tracker.status_log(), self._settings.workflow, scoped_ids
        )

    def _catch_up(self, workspace: Workspace, status_totals: DataFrame | None) -> int:
        last_published_batch = self._detailed.batches()[-1]
        changed_keys = workspace.save(
            "keys", self._issues.keys_changed_since(last_published_batch)
        ).rows
        changed_issues = workspace.save(
            "now",
            _get_latest_issue_per_key(
                self._issues.read(around=changed_keys), changed_keys
            ),
        ).rows

        # All other keys still map to the same issues, so one read returns the old epics and the unchanged parents.
        lookup_keys = workspace.save(
            "named", changed_keys.union(changed_issues.select("epic")).distinct()
        ).rows
        old_epics = _get_latest_issue_per_key(
            self._issues.read(
                as_of_batch=last_published_batch, around=lookup_keys
            ).select(*_EPIC_NAME_COLUMNS),
            lookup_keys,
        )
        old_epics = workspace.save(
            "before", old_epics.where(col("issue_type") == self._settings.epic_type)
        ).rows
        unchanged_parents = old_epics.join(changed_keys, "key", "anti")
        # The parents have a null status and are out of scope, so they supply epic names but produce no mart rows.
        input_issues = workspace.save(
            "needed",
            changed_issues.unionByName(unchanged_parents, allowMissingColumns=True),
        ).rows
        delta_tracker = self._tracker.with_tables(issues=input_issues)
        scoped_ids = select_with_issue_id(scoped_issues(changed_issues, self._settings))
        if status_totals is None:
            history = workspace.save(
                "history", prefilter_by_keys(self._tracker.status_log(), scoped_ids)
            ).rows
            recomputed = self._rows_of(delta_tracker.with_tables(changelog=history))
        else:
            recomputed = self._rows_of(
                delta_tracker, prefilter_by_keys(status_totals, scoped_ids)
            )

        # Unchanged children of an added, removed or renamed epic only need `epic_name` updated.
        renamed_epics = _find_renamed_epics(
            select_epics(old_epics, self._settings),
            select_epics(input_issues, self._settings),
        )
        renamed_epics = workspace.save("renamed", renamed_epics).rows
        children = self._detailed.read(around=renamed_epics.select("epic")).drop(
            "epic_name"
        )
        children = look_up(children, renamed_epics, "epic", how="inner").join(
            changed_keys, "key", "anti"
        )
        updates = recomputed.unionByName(children)
        return self._detailed.upsert(
            self._issues.last_batch(), updates, cleared=changed_keys
        )

    def _rows_of(
        self, tracker: Tracker, status_totals: DataFrame | None = None
    ) -> DataFrame:
        """Build the detailed mart rows for a tracker's issues, in the storage schema."""
        issue_metrics = marts.build_issue_metrics(
            tracker, self._settings, names=True, failures=True, history=status_totals
        )
        facts = marts.build_component_facts(issue_metrics, tracker).withColumn(
            "original_type", col("issue_type")
        )
        return conform_to_schema(relabel_failures(facts, self._settings), self._schema)

    def _publish_summaries(self) -> None:
        is_relabelled = ~col("issue_type").eqNullSafe(col("original_type"))
        original_cols = {"listed": is_relabelled, "issue_type": col("original_type")}
        facts = self._detailed.read().withColumns(original_cols)
        publish_table(marts.median_mart(facts, self._settings), MEDIAN, self._folder)
        publish_table(
            marts.workload_mart(facts, self._settings), WORKLOAD, self._folder
        )


def marts_from_feed(
    spark: SparkSession,
    source: Source,
    settings: Settings = POST_FEED_SETTINGS,
    target: Location = None,
    borders: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Update the three stored marts from the issue feed and return the detailed mart.

    A new folder is initialized from the source's issues. The feed is split into batches at the
    timestamps in `borders`, which limits the work lost on failure.
    """
    tracker = Tracker.open(spark, source)
    live_marts = LiveMarts(
        tracker, resolve_output_folder(spark, target, "live-marts"), settings
    )
    batch_index = sum(
        (
            (col("changed_at") >= timestamp_literal(boundary)).cast("int")
            for boundary in borders
        ),
        lit(0),
    )
    live_marts.deliver_all(
        [tracker.issue_updates.where(batch_index == i) for i in range(len(borders) + 1)]
    )
    return live_marts.detailed()


def _get_latest_issue_per_key(issues: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the issue with the highest id for each of the given keys."""
    latest_issues = issues.groupBy("key").agg(
        max_by(struct(*issues.columns), "id").alias("issue")
    )
    return latest_issues.join(keys, "key", "semi").select("issue.*")


def _find_renamed_epics(old_epics: DataFrame, new_epics: DataFrame) -> DataFrame:
    """Diff two `select_epics` results, returning each changed `epic` and its new `epic_name` (null if removed)."""
    old_epics = old_epics.selectExpr("epic", "epic_name as old_name", "true as in_old")
    joined = old_epics.join(new_epics.withColumn("in_new", lit(True)), "epic", "full")
    return joined.where("not (in_old <=> in_new and old_name <=> epic_name)").select(
        "epic", "epic_name"
    )
