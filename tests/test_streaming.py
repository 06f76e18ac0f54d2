"""Tests for streaming jobs with late data, duplicate rows, restarts and replayed batches."""

from __future__ import annotations

import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadline import Settings, streaming
from leadline.catalog import STREAM_JOBS
from tests.awkward import generate_edge_case_tables
from tests.building import make_arrow_table, at, make_change, make_issue, make_tracker
from tests.comparing import assert_same_rows, collect_rows, run_concurrently
from tests.measuring import measured

TABLES = generate_edge_case_tables(seed=4)


class StreamingJobHarness:
    """Manage a job's input and state directories. Each run creates a new job instance to simulate a restart."""

    def __init__(self, job_type, tracker, folder):
        self.job_type = job_type
        self.tracker = tracker
        self.folder = str(folder / "job")
        self.inbox = folder / "inbox"
        self.inbox.mkdir(parents=True)

    def deliver(self, *rows):
        """Write an input file atomically. Spark ignores the hidden temp file, so it never reads a partial write."""
        pq.write_table(
            make_arrow_table(self.job_type.source_table, rows), self.inbox / ".arriving"
        )
        (self.inbox / ".arriving").rename(self.inbox / f"{uuid.uuid4().hex}.parquet")

    def run(self, *rows, job_type=None):
        if rows:
            self.deliver(*rows)
        job = (job_type or self.job_type)(self.tracker, self.folder)
        job.catch_up(job.arrivals(str(self.inbox)))
        return job

    def fail_after_writing(self, *rows):
        """Simulate a failure after the batch's tables are written but before Spark commits the batch."""

        class FailingJob(self.job_type):
            def apply(self, rows, batch):
                super().apply(rows, batch)
                raise ConnectionError("made-up failure")

        with pytest.raises(StreamingQueryException, match="made-up failure"):
            self.run(*rows, job_type=FailingJob)


@pytest.fixture(scope="module")
def after_a_rough_ride(spark, tmp_path_factory):
    """Return each job's output after three out-of-order batches, the second of which is replayed."""
    root = tmp_path_factory.mktemp("streams")
    tracker = make_tracker(spark, **TABLES)

    def run_with_replay(name):
        harness = StreamingJobHarness(STREAM_JOBS[name], tracker, root / name)
        rows = TABLES[STREAM_JOBS[name].source_table]
        midpoint = len(rows) // 2
        harness.run(*rows[:midpoint])
        harness.fail_after_writing(*rows[midpoint:-25])
        return collect_rows(harness.run(*rows[-25:], *rows[:5]).result())

    return run_concurrently(STREAM_JOBS, run_with_replay)


def test_workload_mart_is_populated_before_first_batch(spark, tmp_path):
    job = StreamingJobHarness(
        streaming.SalesEfficiency, make_tracker(spark, issues=[make_issue(1)]), tmp_path
    ).run()
    assert collect_rows(job.result()) == [
        ("2024", "01", "Проекты развития", 0.0, 0.0, None)
    ]


def test_alert_is_raised_by_elapsed_time_then_closed_then_retracted(spark, tmp_path):
    harness = StreamingJobHarness(streaming.StuckAlerts, make_tracker(spark), tmp_path)
    job = harness.run(make_change(1, "Backlog", "To Do", "2024-02-01"))
    assert collect_rows(job.result(), "left_at", "stay_days") == [(None, 29.5)]
    earlier_job = streaming.StuckAlerts(
        harness.tracker, harness.folder, Settings(as_of=at("2024-02-15"))
    )
    assert earlier_job.result().isEmpty()

    job = harness.run(make_change(1, "In Progress", "Done", "2024-02-21"))
    assert collect_rows(job.result(), "left_at", "stay_days") == [
        (at("2024-02-21"), 20.0)
    ]
    assert (
        harness.run(make_change(1, "To Do", "In Progress", "2024-02-10"))
        .result()
        .isEmpty()
    )


def test_running_query_processes_new_files_in_bounded_batches(spark, tmp_path):
    harness = StreamingJobHarness(
        streaming.CurrentStatus, make_tracker(spark), tmp_path
    )
    job = streaming.CurrentStatus(harness.tracker, harness.folder)
    harness.deliver(make_change(1, "To Do", "Done", "2024-01-09"))
    harness.deliver(make_change(2, "To Do", "In Review", "2024-01-09"))
    query = job.start(
        job.arrivals(str(harness.inbox), max_bytes_per_batch=1),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        harness.deliver(
            make_change(1, "Backlog", "To Do", "2024-01-02", loaded="2024-02-01")
        )
        # Wait twice: the first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert sorted(
        collect_rows(job.result(), "issue_id", "status", "cycle_started")
    ) == [
        (1, "Done", at("2024-01-02")),
        (2, "In Review", None),
    ]


def test_quarantines_rows_with_null_field_or_timestamp(spark, tmp_path):
    rows = [
        make_change(1, "a", "b", None),
        make_change(2, "a", "b", "2024-01-01", field=None),
    ]
    job = StreamingJobHarness(
        streaming.ChangelogIngest, make_tracker(spark), tmp_path
    ).run(*rows)
    assert job.result().isEmpty()
    assert_same_rows(
        collect_rows(job.quarantined()), [tuple(row.values()) for row in rows]
    )


def test_quarantine_is_independent_of_batch_boundaries(spark, tmp_path):
    row = make_change(1, "a", "b", None)
    single_batch, multi_batch = (
        StreamingJobHarness(
            streaming.ChangelogIngest, make_tracker(spark), tmp_path / n
        )
        for n in "ab"
    )
    multi_batch.run(row)
    assert collect_rows(single_batch.run(row, row).quarantined()) == collect_rows(
        multi_batch.run(row).quarantined()
    )


def test_small_batch_scan_size_stays_bounded_as_history_grows(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    job_names = [
        name for name, job in STREAM_JOBS.items() if job.source_table == "changelog"
    ]
    statuses = ["To Do", "In Progress", "In Review", "Done"]

    def make_history(issue_ids, offset_hours=0):
        return [
            make_change(
                issue_id,
                "a",
                status,
                at("2024-01-01")
                + timedelta(days=issue_id % 20 + step, hours=offset_hours),
            )
            for issue_id in issue_ids
            for step, status in enumerate(statuses)
        ]

    def bootstrap_harness(case):
        name, issue_count = case.split("-")
        tracker = make_tracker(
            spark, issues=[make_issue(issue_id) for issue_id in range(int(issue_count))]
        )
        harness = StreamingJobHarness(STREAM_JOBS[name], tracker, tmp_path / case)
        harness.run(*make_history(range(int(issue_count))))
        return harness

    cases = [
        f"{name}-{issue_count}" for name in job_names for issue_count in (2000, 20_000)
    ]
    harness_futures = run_concurrently(cases, bootstrap_harness)
    with measured(spark, tmp_path) as metrics:
        run_futures = run_concurrently(
            cases,
            lambda case: harness_futures[case].result().run(*make_history([7, 900], 1)),
        )
    assert all(future.result() for future in run_futures.values())
    for name in job_names:
        small_scan_rows, large_scan_rows = (
            sum(metrics.scans(f"/{name}-{issue_count}/"))
            for issue_count in (2000, 20_000)
        )
        assert 0 < large_scan_rows <= 1.5 * small_scan_rows, name
