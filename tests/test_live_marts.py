"""Tests that marts updated incrementally from the change feed match a full rebuild."""

from __future__ import annotations

import pytest

from leadline import Tracker
from leadline.ingest.feed import merge_issue_updates
from leadline.ingest.live_marts import LiveMarts, marts_from_feed
from tests.building import (
    LOOKUP_TABLES,
    at,
    make_change,
    make_issue,
    make_message,
    make_tracker,
    write_tracker,
)
from tests.comparing import collect_rows
from tests.measuring import measured
from tests.test_plans import make_skewed_tracker


def upsert(seq: int, issue_id: int, **fields: object) -> dict:
    return make_message(
        seq,
        issue_id,
        **{**make_issue(issue_id), "created": "2024-01-01T00:00:00Z", **fields},
    )


def test_handles_epic_updates_duplicate_keys_stale_messages_and_interrupted_batch(
    spark, tmp_path, monkeypatch
):
    issues = [
        make_issue(1, issue_type="Epic", summary="Old"),
        make_issue(2, epic="BC-1"),
        make_issue(3, status="Canceled"),
    ]
    changes = [
        make_change(3, None, "In Progress", "2024-01-01"),
        make_change(3, None, "Done", "2024-01-03"),
    ]
    tracker = make_tracker(
        spark, issues=[*issues, make_issue(4), make_issue(5)], changelog=changes
    )

    def apply_batch(*messages: dict) -> tuple[int, list[tuple]]:
        live_marts = LiveMarts(tracker, str(tmp_path))
        written_count = live_marts.deliver(
            make_tracker(spark, issue_updates=messages).issue_updates
        )
        return written_count, sorted(
            collect_rows(live_marts.detailed(), "key", "epic_name", "in_progress_days")
        )

    # The epic is renamed, issue 3 comes into scope, and a cancelled issue reuses the key of issue 4.
    first_batch = [
        upsert(5, 1, issue_type="Epic", summary="New"),
        upsert(6, 3, epic="BC-1"),
    ]
    first_batch.append(upsert(7, 9, key="BC-4", status="Canceled"))
    expected = [("BC-2", "New", None), ("BC-3", "New", 2.0), ("BC-5", None, None)]
    assert apply_batch(*first_batch)[1] == expected
    assert apply_batch(*first_batch, make_message(2, 3, "delete")) == (0, expected)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LiveMarts, "_catch_up", lambda *_: 1 / 0)
        apply_batch(make_message(8, 1, "delete"), make_message(9, 9, "delete"))
    _, rows = apply_batch(upsert(3, 1, issue_type="Epic"), upsert(10, 5, key=None))
    assert rows == [("BC-2", None, None), ("BC-3", None, 2.0), ("BC-4", None, None)]


def test_batch_scans_changelog_once_and_shuffles_only_affected_issues(
    spark, tmp_path, set_conf
):
    live_marts = LiveMarts(
        Tracker.open(spark, make_skewed_tracker(tmp_path)), str(tmp_path / "live")
    )
    live_marts.start()
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    with measured(spark, tmp_path) as metrics:
        live_marts.deliver(
            make_tracker(
                spark, issue_updates=[upsert(1, 7, status="To Do")]
            ).issue_updates
        )
    assert collect_rows(live_marts.detailed().where("status = 'To Do'"), "key") == [
        ("BC-7",)
    ]
    assert len(metrics.scans("changelog.parquet")) == 1
    assert max(metrics.shuffles(r"\bid#")) < 100


def test_batches_reuse_changelog_scan_from_snapshot(spark, tmp_path, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    epics = [
        make_issue(1, issue_type="Epic", summary="Old"),
        make_issue(2, issue_type="Epic", summary="Kept"),
    ]
    issues = [*epics, make_issue(3, epic="BC-1"), make_issue(4, status="Canceled")]
    transitions = (
        ("In Progress", "2024-01-01"),
        ("In Progress", "2024-01-01"),
        (None, "2024-01-03"),
    )
    changes = [
        make_change(issue_id, None, *transition)
        for issue_id in (3, 4, 5)
        for transition in transitions
    ]
    # The epic's name is set to null, issue 4 comes into scope, and issue 5 is inserted in the second batch.
    feed = [
        upsert(1, 1, issue_type="Epic", summary=None),
        *[upsert(2, 4, epic="BC-2")] * 2,
        make_message(3, None),
    ]
    feed += [upsert(4, 6, key=None), upsert(5, 5, changed_at=at("2024-03-09"))]
    source = write_tracker(
        tmp_path, **LOOKUP_TABLES, issues=issues, changelog=changes, issue_updates=feed
    )
    with measured(spark, tmp_path) as metrics:
        detailed_df = marts_from_feed(spark, source)
    expected = [("BC-3", None, 2.0), ("BC-4", "Kept", 2.0), ("BC-5", None, 2.0)]
    assert (
        sorted(collect_rows(detailed_df, "key", "epic_name", "in_progress_days"))
        == expected
    )
    assert len(metrics.scans("changelog.parquet")) == 2
