"""Tests for the StatusDays streaming job: scans, shuffles and edge-case input."""

from __future__ import annotations

from leadline import streaming
from tests.building import make_change, make_tracker
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measured
from tests.test_streaming import StreamingJobHarness


def test_batch_does_not_rescan_its_own_summaries(spark, tmp_path, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    harness = StreamingJobHarness(streaming.StatusDays, make_tracker(spark), tmp_path)
    with measured(spark, tmp_path) as first_metrics:
        harness.run(
            make_change(1, None, "In Progress", "2024-01-30"),
            make_change(1, None, "Done", "2024-02-09"),
        )
    with measured(spark, tmp_path) as second_metrics:
        job = harness.run(make_change(1, None, "In Review", "2024-01-31"))
    assert collect_rows(
        job.result(), "issue_id", "in_progress_days", "in_review_days"
    ) == [(1, 1.0, 9.0)]
    assert first_metrics.scans("/issue_months/") == []
    assert second_metrics.scans("/issue_months/") == [2]


def test_changelog_is_deduplicated_and_sorted_in_one_shuffle(spark, tmp_path):
    rows = [make_change(1, None, "To Do", f"2024-01-{day:02}") for day in range(1, 11)]
    with measured(spark, tmp_path) as metrics:
        job = StreamingJobHarness(
            streaming.StatusDays, make_tracker(spark), tmp_path
        ).run(*rows, *rows)
    assert collect_rows(job.result(), "issue_id", "to_do_days") == [(1, 9.0)]
    assert spark.read.parquet(f"{job.folder}/changes").count() == 10
    assert metrics.shuffles("created#") == [20]


def test_handles_duplicates_nulls_and_batches_without_valid_changes(spark, tmp_path):
    start_row = make_change(1, None, "In Progress", "2024-01-01")
    null_id_row = make_change(None, None, "To Do", "2024-01-01")
    harness = StreamingJobHarness(streaming.StatusDays, make_tracker(spark), tmp_path)
    harness.run(
        start_row, start_row, null_id_row, make_change(2, None, None, "2024-01-01")
    )
    harness.run(make_change(3, None, "To Do", None))
    job = harness.run(start_row, null_id_row, make_change(1, None, None, "2024-01-03"))
    actual = collect_rows(job.result(), "issue_id", "in_progress_days", "to_do_days")
    assert_same_rows(actual, [(1, 2.0, None), (2, None, None)])
