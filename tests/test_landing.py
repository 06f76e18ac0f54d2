"""Tests for the shuffle and scan cost of ingesting a large changelog batch, and for edge cases."""

from __future__ import annotations

from leadline import Tracker, streaming
from tests.building import make_change, make_issue, make_tracker
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measured
from tests.test_plans import make_skewed_tracker
from tests.test_streaming import StreamingJobHarness


def test_ingest_shuffles_changes_once(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    tracker = Tracker.open(spark, make_skewed_tracker(tmp_path))
    job = streaming.ChangelogIngest(tracker, str(tmp_path / "job"))
    with measured(spark, tmp_path) as metrics:
        job.apply(job.prepare(tracker.changelog.union(tracker.changelog)), 0)
    assert sum(row_count >= 18_000 for row_count in metrics.shuffles()) == 1
    assert (
        job.result().where("key = 'BC-' || issue_id").count()
        == job.result().count()
        == 18_000
    )


def test_ingest_limits_scans_of_cached_batch(spark, tmp_path, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    harness = StreamingJobHarness(
        streaming.ChangelogIngest, make_tracker(spark, issues=[make_issue(1)]), tmp_path
    )
    for day, max_scans in (("2024-01-01", 7), ("2024-01-02", 9)):
        rows = [
            make_change(1, "a", "b", None),
            *(make_change(issue_id, "a", "b", day) for issue_id in range(300)),
        ]
        with measured(spark, tmp_path) as metrics:
            job = harness.run(*rows)
        assert 0 < metrics.cached_rows() <= max_scans * len(rows)
    assert (job.result().count(), job.quarantined().count()) == (600, 2)


def test_ingest_handles_null_ids_null_strings_duplicates_and_fully_invalid_batch(
    spark, tmp_path
):
    null_time_row = make_change(1, "a", "b", None)
    null_field_row = make_change(None, None, None, "2024-01-01", field=None)
    rows = [
        make_change(issue_id, None, None, "2024-01-01")
        for issue_id in (1, 1, 2, None, None)
    ]
    harness = StreamingJobHarness(
        streaming.ChangelogIngest, make_tracker(spark, issues=[make_issue(1)]), tmp_path
    )
    harness.run(*rows, null_time_row)
    harness.run(null_time_row, null_field_row)
    job = harness.run(*rows[:3], make_change(1, None, "", "2024-01-01"))
    expected = [(1, None, "BC-1"), (1, "", "BC-1"), (2, None, None), (None, None, None)]
    assert_same_rows(
        collect_rows(job.result(), "issue_id", "to_string", "key"), expected
    )
    expected_quarantined = [
        tuple(row.values()) for row in (null_time_row, null_time_row, null_field_row)
    ]
    assert_same_rows(collect_rows(job.quarantined()), expected_quarantined)
