"""Tests for ingestion into tables that persist across runs."""

from __future__ import annotations

from leadline import Folder, Settings
from leadline.ingest.archive import read_archive, write_archive
from leadline.ingest.feed import IssueTable, ingest_issue_updates
from leadline.ingest.refresh import DurationTable
from tests.building import at, make_change, make_issue, make_message, make_tracker
from tests.comparing import collect_rows


def test_invalid_messages_are_quarantined_with_raw_values(spark, tmp_path):
    feed = [
        make_message(1, 1, created="2024-03-04T09:00:00+03:00", labels=["M"]),
        make_message(2, 1, created="вчера"),
        make_message(3, 1, "ping", created="вчера"),
        make_message(4, None),
    ]
    ingest_issue_updates(spark, make_tracker(spark, issue_updates=feed * 2), tmp_path)

    typed_df = spark.read.parquet(str(tmp_path / "typed_updates.parquet"))
    assert sorted(collect_rows(typed_df, "seq", "created", "labels", "verdict")) == [
        (1, at("2024-03-04 06:00"), ["M"], "ok"),
        (2, None, None, "bad_time"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_updates.parquet"))
    assert sorted(collect_rows(quarantined_df, "seq", "created", "verdict")) == [
        (3, "вчера", "bad_op"),
        (4, None, "no_id"),
    ]


def test_merge_ignores_stale_messages_in_later_batches(spark, tmp_path):
    def make_updates_df(*messages):
        return make_tracker(spark, issue_updates=messages).issue_updates

    table = IssueTable(spark, str(tmp_path))
    table.start_from(
        make_tracker(spark, issues=[make_issue(1), make_issue(2), make_issue(3)]).issues
    )
    assert (
        table.merge(
            make_updates_df(make_message(5, 1, "delete"), make_message(6, 2, key="new"))
        )
        == 2
    )
    assert (
        table.merge(
            make_updates_df(
                make_message(3, 1, key="ghost"), make_message(4, 2, "delete")
            )
        )
        == 0
    )
    assert sorted(collect_rows(table.read(), "id", "key")) == [(2, "new"), (3, "BC-3")]

    assert table.merge(make_updates_df(make_message(7, 1, key="back"))) == 1
    assert sorted(collect_rows(table.read(), "id", "key")) == [
        (1, "back"),
        (2, "new"),
        (3, "BC-3"),
    ]


def test_refresh_writes_only_changed_issues_and_recovers_from_interruption(
    spark, tmp_path
):
    changes = [
        *(
            make_change(issue_id, "Backlog", "In Progress", "2024-01-02")
            for issue_id in (1, 2)
        ),
        *(
            make_change(issue_id, "In Progress", "Done", "2024-01-12")
            for issue_id in (1, 2)
        ),
        make_change(1, "In Progress", "In Review", "2024-01-05", loaded="2024-02-20"),
        make_change(2, "a", "b", "2024-02-20", field="assignee"),
    ]
    tracker = make_tracker(
        spark, issues=[make_issue(1), make_issue(2)], changelog=changes
    )
    assert DurationTable(spark, str(tmp_path)).refresh(tracker, at("2024-02-01")) == 2
    assert DurationTable(spark, str(tmp_path)).refresh(tracker) == 1
    next(tmp_path.glob("*/delta/*/_SUCCESS")).unlink()

    table = DurationTable(spark, str(tmp_path))
    assert [table.refresh(tracker), table.refresh(tracker)] == [1, 0]
    stored_rows = collect_rows(
        table.read(), "key", "in_progress_days", "in_review_days", "last_run"
    )
    assert sorted(stored_rows) == [("BC-1", 3.0, 7.0, 1), ("BC-2", 10.0, None, 0)]

    next_day_table = DurationTable(
        spark, str(tmp_path), Settings(as_of=at("2024-03-02 12:00"))
    )
    assert next_day_table.refresh(tracker) == 2
    assert collect_rows(next_day_table.read(), "lt_days") == [(61.5,), (61.5,)]


def test_archive_deduplicates_changes_and_prunes_partitions_on_read(spark, tmp_path):
    changes = [
        make_change(1, "a", "b", "2024-01-31 23:59"),
        make_change(1, "a", "b", "2024-01-31 23:59", loaded="2024-02-09"),
        make_change(1, "b", "c", "2024-02-01"),
        make_change(2, "a", "b", "2024-01-05"),
        make_change(99, "a", "b", None),
    ]
    tracker = make_tracker(
        spark, issues=[make_issue(1), make_issue(2, project_key="")], changelog=changes
    )
    folder = Folder(str(tmp_path))
    assert [write_archive(tracker, folder), write_archive(tracker, folder)] == [4, 4]

    assert read_archive(spark, folder).count() == 4
    assert collect_rows(read_archive(spark, folder, project=""), "issue_id") == [(2,)]
    january_df = read_archive(spark, folder, "BC", ["2024-01"])
    assert collect_rows(january_df, "to_string", "loaded_at") == [
        ("b", at("2024-01-31 23:59"))
    ]
    assert (
        "PartitionFilters: []"
        not in january_df._jdf.queryExecution().executedPlan().toString()
    )
