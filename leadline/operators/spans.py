"""Sessionize issue activity by merging spans that are close in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from leadline.functions.times import micros_between, period_number, to_micros
from leadline.operators.tuning import choose_num_partitions


def merge_spans(spans: DataFrame, gap: timedelta, **extra_aggs: Column) -> DataFrame:
    """Merge each issue's spans (`started_at` to `ended_at`) that are at most `gap` apart.

    `extra_aggs` are the aggregate expressions for the other columns. Individual changes are
    zero-length spans, and the result can be merged with more spans later.

    Spans that start in the same period of length `gap` always merge, so they are pre-aggregated. This
    leaves even the busiest issue with one row per period. The input is counted eagerly so that both
    shuffles give each task a bounded number of rows, regardless of the input partition sizes.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    ]
    num_partitions = choose_num_partitions(spans, spans.count())
    bucketed = spans.withColumn("period", period_number("started_at", gap))
    periods = (
        bucketed.repartition(num_partitions, "issue_id", "period")
        .groupBy("issue_id", "period")
        .agg(*agg_exprs)
    )
    periods = periods.repartition(num_partitions, "issue_id")
    issue_window = Window.partitionBy("issue_id").orderBy("period")
    prev_max_end = F.max("ended_at").over(
        issue_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "after_gap", micros_between(prev_max_end, "started_at") > to_micros(gap)
        )
        .withColumn("span", count_if("after_gap").over(issue_window))
        .groupBy("issue_id", "span")
        .agg(*agg_exprs)
        .drop("span")
    )
