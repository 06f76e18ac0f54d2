"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from leadline import Tracker
from leadline.operators import joins
from leadline.operators.graphs import (
    resolve_hierarchy,
    connected_components,
    find_nearest_sinks,
)
from leadline.operators.joins import prepare_for_skew_join, look_up, prefilter_by_keys
from leadline.operators.tuning import BLOOM_FILTER_WORDS, MAX_HASHED_BYTES
from leadline.plans import marts, steps
from leadline.settings import DEFAULTS
from tests.building import LOOKUP_TABLES, at, make_change, make_issue, write_tracker
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import measured
from tests.worked_example import TABLES

SYMMETRIC_EDGES_EXPR = "stack(2, node, target, target, node) as (node, neighbour)"
LOOKUP_KEYS = ["assignee_key", "epic", "key", "reporter_key"]


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def large_tables(set_conf):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)


def test_median_marts_plan_pushes_down_filters_and_avoids_python_udfs(
    spark, sample_data, large_tables
):
    plan = get_final_plan(
        marts.load_recent_team_facts(Tracker.open(spark, sample_data), DEFAULTS)
    )
    [scan] = [line for line in plan.splitlines() if "changelog.parquet" in line]
    assert "EqualTo(field_id,status)" in scan and "loaded_at" not in scan
    assert "GreaterThanOrEqual(created" in plan and "EqualTo(project_key,BC)" in plan
    # Expect three shuffles: changes by slice, their totals by issue, and issues. Components add none.
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(key for key in shuffle_keys if key.endswith("id")) == [
        "id",
        "issue_id",
        "issue_id",
    ]
    # The only other shuffle aggregates the Bloom filter's bitset words.
    assert len(shuffle_keys) == 4
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_large_lookup_balances_hot_and_null_keys_and_matches_plain_join(
    spark, large_tables, set_conf, how
):
    set_conf("spark.sql.adaptive.enabled", "false")
    key_expr = (
        "case id % 3 when 0 then 'robot' when 1 then null else string(id) end as key"
    )
    skewed_df = spark.range(0, 30_000, numPartitions=40).selectExpr(
        key_expr, "1 as alike"
    )
    lookup_df = spark.range(20_000).selectExpr(
        "if(id < 2, 'robot', string(id)) as key", "id as name"
    )

    joined_df = look_up(skewed_df, lookup_df, "key", how=how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_final_plan(look_up(spark.range(30_000), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_lookups_preserve_column_pruning(spark, sample_data, large_tables):
    plan = get_final_plan(marts.issue_times(spark, sample_data))
    assert "_salt" in plan and "sprints" not in plan
    assert "EqualTo(project_key,BC)" in plan


def test_skew_join_optimization_applies_to_join_with_aggregate(spark, large_tables):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) as label", "md5(string(id)) as name"
    )
    counts_df = skewed_df.groupBy("label").agg(F.count("*"))
    assert "(skew=true)" in get_final_plan(
        skewed_df.join(prepare_for_skew_join(counts_df), "label")
    )


def make_skewed_tracker(folder, null_time_count=0):
    """Write a tracker in which issue 0 has a third of the 18,000 status changes.

    Issue 0 also gets ``null_time_count`` additional changes with a null timestamp.
    """
    start = at("2024-01-01")
    changes = [
        make_change(n % 3 and n // 6, "a", "To Do", start + timedelta(minutes=n))
        for n in range(18_000)
    ]
    changes += [make_change(0, "a", "To Do", None)] * null_time_count
    issues = [
        make_issue(n, assignee_key="robot", reporter_key="robot", epic="BC-3000")
        for n in range(3000)
    ]
    issues.append(make_issue(3000, issue_type="Epic"))
    return write_tracker(folder, **LOOKUP_TABLES, issues=issues, changelog=changes)


def test_lookups_use_sort_merge_join_only_when_too_large_for_hash_join(
    spark, tmp_path, large_tables, set_conf
):
    tracker = Tracker.open(spark, write_tracker(tmp_path, **TABLES))
    hash_join_df = marts.build_issue_metrics(
        tracker, DEFAULTS, names=True, failures=True
    )
    plan = get_final_plan(hash_join_df)
    assert sorted(re.findall(r"ShuffledHashJoin\S* \[(\w+)", plan)) == LOOKUP_KEYS
    assert set(re.findall(r"Sort \[(\w+)", plan)) == {"id", "issue_id"}

    set_conf(MAX_HASHED_BYTES.key, 1)
    sort_merge_df = marts.build_issue_metrics(
        tracker, DEFAULTS, names=True, failures=True
    )
    assert "ShuffledHashJoin" not in get_final_plan(sort_merge_df)
    assert_same_rows(collect_rows(hash_join_df), collect_rows(sort_merge_df))


def test_broadcastable_lookups_do_not_shuffle_issues(spark, tmp_path):
    tracker = Tracker.open(spark, write_tracker(tmp_path, **TABLES))
    plan = get_final_plan(
        marts.build_issue_metrics(tracker, DEFAULTS, names=True, failures=True)
    )
    assert set(LOOKUP_KEYS) <= set(re.findall(r"BroadcastHashJoin \[(\w+)", plan))


@pytest.mark.parametrize("job", ["changes", "roots", "ends", "components"])
def test_tasks_stay_balanced_when_one_key_has_a_third_of_rows(
    spark, tmp_path, large_tables, set_conf, job
):
    set_conf("spark.sql.adaptive.enabled", "false")
    edges_df = spark.range(1, 18_000).selectExpr(
        "id as node", "if(id % 3 = 0, 0, id - id % 3) as target"
    )
    nodes_df = edges_df.selectExpr("node", "nullif(target, 0) as parent", "1 as n")
    jobs = {
        "changes": lambda: steps.issue_changes_join(
            spark, make_skewed_tracker(tmp_path)
        ),
        "roots": lambda: resolve_hierarchy(nodes_df, ["n"]),
        "ends": lambda: find_nearest_sinks(edges_df),
        "components": lambda: connected_components(
            edges_df.selectExpr(SYMMETRIC_EDGES_EXPR)
        ),
    }
    with measured(spark, tmp_path) as metrics:
        jobs[job]().write.format("noop").mode("overwrite").save()
    assert metrics.largest_share(least_rows=5000) < 0.25


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, large_tables, set_conf
):
    set_conf(BLOOM_FILTER_WORDS.key, 500)
    filtered_ids = {
        row_id
        for (row_id,) in collect_rows(
            prefilter_by_keys(spark.range(-9, 40_000), spark.range(0, 40_000, 20))
        )
    }
    assert filtered_ids >= set(range(0, 40_000, 20)) and len(filtered_ids) < 3000


def test_table_without_size_estimate_is_not_considered_broadcastable(spark):
    assert not joins.will_be_broadcast(SimpleNamespace(sparkSession=spark))
