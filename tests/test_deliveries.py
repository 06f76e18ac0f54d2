"""Tests for deduplicating changelog records in a single shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadline import Folder, Tracker
from leadline.ingest.archive import write_archive
from leadline.operators.deliveries import deduplicate_changes
from leadline.operators.history import CHANGE_DEDUP_KEYS, select_with_issue_id
from leadline.operators.tuning import ROWS_PER_TASK
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measured
from tests.test_plans import make_skewed_tracker


def test_deduplicate_changes_matches_group_by_and_left_join(
    spark, awkward_data, set_conf
):
    set_conf(ROWS_PER_TASK.key, 500)
    tracker = Tracker.open(spark, awkward_data)
    issues = select_with_issue_id(tracker.issues, "key", "status")
    issues = issues.union(issues.where("issue_id % 5 = 0"))
    changes = tracker.changelog.groupBy(*CHANGE_DEDUP_KEYS).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    expected = changes.join(issues, "issue_id", "left")
    actual = deduplicate_changes(tracker.changelog, issues)
    assert_same_rows(collect_rows(actual, *expected.columns), collect_rows(expected))


def test_write_archive_shuffles_changes_once_without_skew(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(ROWS_PER_TASK.key, 2000)
    tracker = Tracker.open(spark, make_skewed_tracker(tmp_path))
    with measured(spark, tmp_path) as metrics:
        assert write_archive(tracker, Folder(str(tmp_path / "archive"))) == 18_000
    assert sum(row_count >= 18_000 for row_count in metrics.shuffles()) == 1
    assert metrics.largest_share(least_rows=18_000) < 0.25
