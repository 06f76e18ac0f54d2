"""Tests that spans are merged with a bounded number of rows per task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from leadline.operators.spans import merge_spans
from leadline.operators.tuning import ROWS_PER_TASK
from tests.comparing import collect_rows
from tests.measuring import measured


def test_merge_spans_splits_large_partition_across_tasks(spark, tmp_path, set_conf):
    set_conf(ROWS_PER_TASK.key, 1000)
    timestamp_expr = "timestamp_seconds(id div 2 * 7200 + id % 2 * 1800)"
    columns = (
        "id div 10 as issue_id",
        f"{timestamp_expr} as started_at",
        f"{timestamp_expr} as ended_at",
        "1 as changes",
    )
    spans_df = spark.range(0, 10_000, numPartitions=1).selectExpr(*columns)
    with measured(spark, tmp_path) as metrics:
        merged_df = merge_spans(
            spans_df, timedelta(minutes=30), changes=F.sum("changes")
        )
        assert collect_rows(merged_df, "changes") == [(2,)] * 5000
    assert metrics.largest_share(least_rows=5000) < 0.2
