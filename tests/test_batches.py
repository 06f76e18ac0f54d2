"""Tests for tables written incrementally in numbered batches."""

from __future__ import annotations

from random import Random

import pytest

from leadline.sources.batches import MonthlyLog, UpsertTable
from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "key string, value int"


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng = Random(4)
    keys = ["a", "b", "c", "d", "", None]
    expected = {}
    table = UpsertTable(
        spark, str(tmp_path), make_df(spark, SCHEMA, []).schema, ["key"], max_deltas=2
    )
    assert table.read().isEmpty()
    for batch in range(7):
        rows = [(key, batch) for key in rng.choices(keys, k=3)]
        deleted_keys = rng.sample(keys, 2)
        table.upsert(
            batch,
            make_df(spark, SCHEMA, rows),
            make_df(spark, "key string", [*zip(deleted_keys)]),
        )
        for key in {*deleted_keys, *(key for key, _ in rows)}:
            expected[key] = [row for row in rows if row[0] == key]
        assert_same_rows(collect_rows(table.read()), sum(expected.values(), []))
        assert collect_rows(
            table.read(only=make_df(spark, "key string", [("a",)]))
        ) == expected.get("a", [])
    assert sorted(path.name for path in (tmp_path / "full").iterdir()) == [
        f"batch={batch}" for batch in (0, 3, 6)
    ]


def test_uncommitted_batch_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    initial_df = make_df(spark, SCHEMA, [("a", 1), ("b", 1)])
    updates_df = make_df(spark, SCHEMA, [("a", 2)])
    table = UpsertTable(spark, str(tmp_path), initial_df.schema, ["key"])
    table.upsert(0, initial_df)
    table.upsert(1, updates_df)
    (tmp_path / "delta/batch=1/_SUCCESS").unlink()
    assert (table.batches(), sorted(collect_rows(table.read()))) == (
        [0],
        [("a", 1), ("b", 1)],
    )

    table.upsert(1, updates_df)
    assert sorted(collect_rows(table.read())) == [("a", 2), ("b", 1)]
    assert sorted(collect_rows(table.read(before=1))) == [("a", 1), ("b", 1)]
    with pytest.raises(ValueError, match="already past"):
        table.upsert(0, updates_df)


def test_read_since_scans_only_later_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), make_df(spark, SCHEMA, []).schema, ["key"], max_deltas=2
    )
    assert table.read_since(0).isEmpty()
    table.upsert(0, make_df(spark, SCHEMA, [("a", 0), ("b", 0)]))
    table.upsert(1, make_df(spark, SCHEMA, [("b", 1), ("c", 1), (None, 1)]))
    table.upsert(
        2, make_df(spark, SCHEMA, [(None, 2)]), make_df(spark, "key string", [("c",)])
    )
    assert_same_rows(collect_rows(table.read_since(0)), [("b", 1), (None, 2)])
    assert all("delta/batch=2/" in path for path in table.read_since(1).inputFiles())
    assert table.read_since(2).isEmpty()

    table.upsert(3, make_df(spark, SCHEMA, [("d", 3)]))
    assert_same_rows(collect_rows(table.read_since(2)), collect_rows(table.read()))


def test_monthly_log_scans_only_requested_partitions(spark, tmp_path):
    def make_batch_df(*timestamps):
        return make_df(
            spark, "created timestamp", [(at(timestamp),) for timestamp in timestamps]
        )

    log = MonthlyLog(spark, str(tmp_path / "log"), make_batch_df().schema)
    assert log.read().isEmpty()
    log.append(0, make_batch_df("2024-01-31 23:59", "2024-02-01", None))
    log.append(1, make_batch_df("2024-02-02"))
    log.append(1, make_batch_df("2024-02-02"))
    log.append(2, make_batch_df())

    assert log.read().count() == 4
    assert collect_rows(log.read({"2024-02"}, range(1))) == [(at("2024-02-01"),)]
    assert all(
        "month=2024-02" in path
        for path in log.read({"2024-02", "2030-01"}).inputFiles()
    )


def test_monthly_log_reads_from_compacted_runs(spark, tmp_path):
    schema = "issue_id long, created timestamp"
    timestamps = [at("2024-01-05"), at("2024-02-05"), None]

    def make_rows(batches) -> list[tuple]:
        return [
            (batch, timestamp)
            for batch in batches
            if batch != 1
            for timestamp in timestamps
        ]

    log = MonthlyLog(
        spark, str(tmp_path / "log"), make_df(spark, schema, []).schema, merge_every=2
    )
    for batch in (0, 1, 2, 3, 4, 4, 5):
        log.append(batch, make_df(spark, schema, make_rows([batch])))
    for batches in (range(6), range(3), range(1, 5), range(2, 5), range(0)):
        assert_same_rows(collect_rows(log.read(batches=batches)), make_rows(batches))
    assert len(log.read({"2024-02"}, range(4)).inputFiles()) == 1
    assert len(log.read({"2024-02"}).inputFiles()) == 3

    (tmp_path / "log_runs/0-3/_SUCCESS").unlink()
    assert not any("/0-3/" in path for path in log.read().inputFiles())
    assert_same_rows(collect_rows(log.read()), make_rows(range(6)))
