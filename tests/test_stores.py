"""Tests for the folder and database stores and the shared workspace."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from leadline import Database, Folder, Tracker
from leadline.catalog import BATCH_JOBS
from leadline.sources.targets import publish_table
from leadline.sources.workspace import Workspace, shared_folder
from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "id long, text string, day date, moment timestamp, days double"
ROWS = [
    (
        1,
        "Задача 🔥 'quoted'\n" * 3000,
        date(2024, 2, 29),
        at("2024-03-10 05:30:00.000001"),
        0.1,
    ),
    (-(2**40), "", date(1969, 12, 31), at("1969-12-31 23:59:59.5"), -2.0),
    (None, None, None, None, None),
]


@pytest.fixture(params=["folder", "database"])
def store(request, tmp_path):
    return (
        Folder(str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


def test_replace_overwrites_schema_and_rows(spark, store):
    df = make_df(spark, SCHEMA, ROWS)
    store.replace(spark.range(50).withColumn("stale", lit("x")), "mart")
    assert [store.replace(df, "mart"), store.replace(df, "mart")] == [3, 3]
    assert_same_rows(collect_rows(store.read(spark, "mart", df.schema)), ROWS)

    assert store.replace(df.limit(0), "mart") == 0
    assert store.read(spark, "mart", df.schema).isEmpty()


@pytest.mark.parametrize(
    "name", ["", "..", "a/b", "mart; DROP TABLE x", "mart\n", "a.b.c"]
)
def test_replace_rejects_unsafe_table_names(spark, store, name):
    with pytest.raises(ValueError, match="table name"):
        store.replace(spark.range(1), name)


def test_replace_drops_stale_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    folder = Folder(str(tmp_path))
    df = make_df(spark, "n int, part string", [(1, "a"), (2, "007")])
    folder.replace(df, "parts", partition_by=["part"])
    folder.replace(df.where("n = 2"), "parts", partition_by=["part"])
    assert collect_rows(folder.read(spark, "parts", df.schema)) == [(2, "007")]


def test_replace_retries_load_that_duplicated_rows(spark, database, monkeypatch):
    original_save = Database._save
    pending_faults = [True]

    def save_with_duplicate_once(self, df, name):
        original_save(
            self,
            df.union(df.limit(1)) if pending_faults and pending_faults.pop() else df,
            name,
        )

    monkeypatch.setattr(Database, "_save", save_with_duplicate_once)
    assert database.replace(spark.range(5), "mart") == 5
    assert database.read(spark, "mart", spark.range(0).schema).count() == 5


def test_replace_keeps_existing_table_when_all_loads_are_incomplete(
    spark, database, monkeypatch
):
    database.replace(spark.range(2), "mart")
    original_save = Database._save
    monkeypatch.setattr(
        Database, "_save", lambda self, df, name: original_save(self, df.limit(1), name)
    )
    with pytest.raises(RuntimeError, match="lost or doubled"):
        database.replace(spark.range(5), "mart")
    assert database.read(spark, "mart", spark.range(0).schema).count() == 2


def test_database_repr_hides_credentials():
    # Dummy password, not a real credential.
    assert "hunter" not in repr(
        Database("jdbc:x://db?password=hunter", {"password": "hunter"})
    )


def test_tracker_rejects_unknown_tables(spark):
    with pytest.raises(ValueError, match="isues"):
        Tracker(spark, isues=spark.range(1))


def test_workspace_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "leadline.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    other_workspace_df = Workspace(spark, "job").save("state", spark.range(1)).rows

    with Workspace(spark, "job") as workspace:
        first_df = workspace.save("state", spark.range(3)).rows
        second_save = workspace.save(
            "state", first_df.union(first_df), total=F.sum("id")
        )
        assert second_save.metrics == {"row_count": 6, "total": 6}
        assert len(list(tmp_path.rglob("_SUCCESS"))) == 2
        Workspace(spark, "inner step").save("state", spark.range(1))
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert other_workspace_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session())


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_timestamps_round_trip_across_jvm_dst_transitions(
    spark, database, jvm_in_new_york
):
    dst_timestamps = [
        f"2023-{day} 0{hour}:30:00.000001"
        for day in ("03-12", "11-05")
        for hour in range(9)
    ]
    df = make_df(
        spark,
        "id long, created timestamp",
        list(enumerate(map(at, [*dst_timestamps, "2023-01-01", None]))),
    )
    database.replace(df, "changelog")
    assert_same_rows(
        collect_rows(database.read(spark, "changelog", df.schema)), collect_rows(df)
    )
    hours_query = 'SELECT HOUR("created") AS "hour" FROM changelog WHERE "id" < 9'
    assert sorted(collect_rows(database._load(spark, query=hours_query))) == [
        (hour,) for hour in range(9)
    ]


def test_reads_table_with_string_key_in_balanced_partitions(spark, database):
    keys = [
        (f"{prefix}{number}",)
        for prefix in ("user-", "Ж", "a b", "Z")
        for number in range(100)
    ]
    keys += [("",), ("' OR '",), ("user-1 ",)]
    source = Database(
        database.url, {"createTableColumnTypes": "key VARCHAR(40)"}, connections=4
    )
    source.replace(make_df(spark, "key string", keys), "fail_list")
    df = source.read(spark, "fail_list", make_df(spark, "key string", []).schema)
    assert_same_rows(collect_rows(df), keys)
    assert (
        max(
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        < 110
    )


def test_failed_publish_keeps_existing_table(spark, tmp_path):
    publish_table(spark.range(3), "mart", tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(
            spark.range(3).where(raise_error("made-up failure").isNull()),
            "mart",
            tmp_path,
        )
    assert spark.read.parquet(str(tmp_path / "mart.parquet")).count() == 3


@pytest.mark.parametrize("name", ["mart_restatements", "aging_work", "issue_hierarchy"])
def test_completed_job_cleans_up_intermediate_tables(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    for module in ("workspace", "targets"):
        monkeypatch.setattr(
            f"leadline.sources.{module}.shared_folder", lambda _: str(tmp_path)
        )
    assert not BATCH_JOBS[name](spark, awkward_data).isEmpty()
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_reads_all_rows_of_table_with_date_key(spark, database):
    calendar_df = make_df(
        spark, "dt date", [(date(2024, 1, day),) for day in range(1, 4)]
    )
    database.replace(calendar_df, "work_calendar")
    assert_same_rows(
        collect_rows(database.read(spark, "work_calendar", calendar_df.schema)),
        collect_rows(calendar_df),
    )
