"""Tests that a sliced Timeline matches native window functions regardless of slice boundaries."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    lead,
    lit,
    rank,
    when,
)

from leadline.operators.timeline import (
    COPY_COUNT_COLUMN,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from leadline.operators.tuning import (
    MAX_ROWS_IN_MEMORY,
    MAX_UNCOUNTED_BYTES,
    MIN_SLICE_ROWS,
    SHUFFLE_PARTITIONS,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "key int, at int, tag string"


def make_skewed_df(spark, duplicate_count):
    rng = Random(duplicate_count)
    times = [*range(400), None]
    tags = ["a", "b", "я", None]
    keys = [0] * 900 + [1] * 200 + list(range(2, 100)) * 3
    rows = [(key, rng.choice(times), rng.choice(tags)) for key in keys]
    return make_df(spark, SCHEMA, rows + [(0, 200, None)] * duplicate_count)


def assert_matches_plain_windows(df, descending):
    sort_order = desc_nulls_first if descending else asc_nulls_last
    expected_df = df.withColumns(
        {
            "next": lead("at").over(
                Window.partitionBy("key").orderBy(*map(sort_order, ["at", "tag"]))
            ),
            "rank": rank().over(
                Window.partitionBy("key", "tag").orderBy(sort_order("at"))
            ),
        }
    )
    timeline = Timeline.of(df, ["key"], ["at"], ["tag"], descending)
    actual_df = (
        timeline.with_next(next="at")
        .with_rank("rank", within="tag")
        .every_copy(next="at")
    )
    assert_same_rows(
        collect_rows(actual_df.select(*expected_df.columns)), collect_rows(expected_df)
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("copies", [0, 25_000])
def test_lead_and_rank_are_correct_across_slice_boundaries(spark, copies, descending):
    assert_matches_plain_windows(make_skewed_df(spark, copies), descending)


def test_rank_is_correct_when_offsets_are_too_large_to_broadcast(spark, set_conf):
    set_conf(MAX_UNCOUNTED_BYTES.key, 0)
    set_conf(MAX_ROWS_IN_MEMORY.key, 1)
    assert_matches_plain_windows(make_skewed_df(spark, 0), descending=False)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    rows=st.lists(
        st.tuples(
            st.integers(0, 2),
            st.none() | st.integers(0, 30),
            st.sampled_from(["a", "b", None]),
        ),
        min_size=5,
        max_size=40,
    ),
    descending=st.booleans(),
)
def test_single_row_slices_match_native_windows(spark, set_conf, rows, descending):
    set_conf(MIN_SLICE_ROWS.key, 1)
    assert_matches_plain_windows(make_df(spark, SCHEMA, rows), descending)


@pytest.mark.parametrize("copies", [0, 500])
def test_running_aggregates_of_distinct_rows_are_correct_across_slice_boundaries(
    spark, copies
):
    df = make_skewed_df(spark, copies)
    running_window = Window.partitionBy("key").orderBy(
        asc_nulls_last("at"), asc_nulls_last("tag")
    )
    sparse_value = when(col("at") % 90 == 0, col("at") * 7 % 11)
    expected_df = df.distinct().withColumns(
        {
            "nth": F.row_number().over(running_window),
            "most": F.max(sparse_value).over(running_window),
            "least": F.min(sparse_value).over(running_window),
        }
    )
    deduplicated = Timeline.of(df, ["key"], ["at", "tag"]).without_repeats()
    aggregated = deduplicated.with_running(
        nth=running_sum(lit(1)),
        most=running_max(sparse_value),
        least=running_min(sparse_value),
    )
    assert_same_rows(
        collect_rows(aggregated.rows.select(*expected_df.columns)),
        collect_rows(expected_df),
    )


def test_slice_boundaries_handle_long_strings_with_tied_timestamps(spark):
    texts = [f"{'я' * (50 + n % 30)}{n}" for n in range(600)]
    rows = sorted((0, n % 3, text) for n, text in enumerate(texts))
    timeline = Timeline.of(
        make_df(spark, SCHEMA, rows), ["key"], ["at", "tag"]
    ).with_next(next="at")
    numbered_df = timeline.with_running(nth=running_sum(lit(1))).rows
    next_times = [row[1] for row in rows[1:]] + [None]
    expected = [
        (*row, next_time, row_number)
        for row_number, (row, next_time) in enumerate(zip(rows, next_times), 1)
    ]
    assert_same_rows(
        collect_rows(numbered_df.select("key", "at", "tag", "next", "nth")), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_filters_by_key_with_and_without_broadcast(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    keys_df = make_df(spark, "key int", [(0,), (5,)])
    filtered_df = (
        Timeline.of(make_skewed_df(spark, 0), ["key"], ["at"]).narrowed_to(keys_df).rows
    )
    assert filtered_df.select("key").distinct().count() == 2
    assert filtered_df.where("key in (0, 5)").count() == 903


def test_slicing_does_not_add_rows_to_outer_join(spark):
    df = make_skewed_df(spark, 0)
    lookup_df = make_df(
        spark, "key int, name string", [(0, "x"), (0, "y"), (5, "z"), (777, "absent")]
    )
    actual_df = (
        Timeline.of(df, ["key"], ["at"], ["tag"]).join(lookup_df, "full").every_copy()
    )
    expected_df = df.join(lookup_df, "key", "full")
    assert_same_rows(
        collect_rows(actual_df.select(*expected_df.columns)), collect_rows(expected_df)
    )


@pytest.mark.parametrize(
    "position", ["id", "if(id % 3 = 0, 0, id)"], ids=["one key", "one row"]
)
def test_window_partitions_stay_small_under_skew(spark, position):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) as key", f"{position} as at"
    )
    timeline = Timeline.of(df, ["key"], ["at"])
    partition_sizes_df = timeline.rows.groupBy(*timeline.partition_columns).agg(
        count("*").alias("rows"), F.sum(COPY_COUNT_COLUMN).alias("input_rows")
    )
    max_partition_rows, total_rows = partition_sizes_df.agg(
        F.max("rows"), F.sum("input_rows")
    ).first()
    assert total_rows == 300_000
    assert max_partition_rows < 0.02 * total_rows


def test_query_plan_stays_small_with_thousands_of_slices(spark, set_conf):
    set_conf(SHUFFLE_PARTITIONS.key, 2_000)
    timeline = Timeline.of(
        spark.range(400_000).selectExpr("0 as key", "id as at"), ["key"], ["at"]
    )
    set_conf(SHUFFLE_PARTITIONS.key, 8)
    df = timeline.with_next(next="at").with_running(nth=running_sum(lit(1))).rows
    assert df.select(*timeline.partition_columns).distinct().count() > 5_000
    assert len(df._jdf.queryExecution().optimizedPlan().toString()) < 30_000
    assert df.where("next = at + 1 and nth = at + 1").count() == 399_999
