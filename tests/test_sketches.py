"""Tests that approximate reports match exact results within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from leadline import Tracker
from leadline.reports import sketches
from tests.comparing import open_duckdb, collect_rows


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(rows):
    return {row[:2]: row[2:] for row in rows}


def query_exact_values(data_dir, sql):
    return index_by_first_two_columns(open_duckdb(data_dir).execute(sql).fetchall())


def assert_ranks_are_close(estimated, exact_values, quantiles):
    assert estimated.keys() == exact_values.keys()
    for group, (count, *estimates) in estimated.items():
        values = sorted(exact_values[group][0])
        assert count == len(values)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.02) * count) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.02) * count), count - 1)
            assert values[min_rank] <= estimate <= values[max_rank]


def test_rolling_lead_times(spark, folder):
    lead_times = query_exact_values(
        folder,
        """WITH finished AS (SELECT *, date_trunc('month', done)::DATE AS m FROM issues
                             WHERE done >= created)
           SELECT project_key, strftime(report.m, '%Y-%m'),
                  list((epoch_us(done) - epoch_us(created)) / 86400e6)
           FROM (SELECT DISTINCT project_key, m FROM finished) report
           JOIN finished USING (project_key)
           WHERE date_diff('month', finished.m, report.m) BETWEEN 0 AND 5
           GROUP BY ALL""",
    )
    estimated = index_by_first_two_columns(
        collect_rows(sketches.approx_rolling_lead_times(spark, folder))
    )
    assert_ranks_are_close(estimated, lead_times, [0.5, 0.85])


def test_active_issues(spark, folder):
    exact_counts = query_exact_values(
        folder,
        """WITH edits AS (SELECT project_key, changelog.created::DATE AS dt, id
                          FROM changelog JOIN issues ON id = issue_id)
           SELECT project_key, report.dt, count(*) FILTER (edits.dt = report.dt),
                  count(DISTINCT id) FILTER (edits.dt = report.dt), count(DISTINCT id)
           FROM (SELECT DISTINCT project_key, dt FROM edits) report
           JOIN edits USING (project_key)
           WHERE report.dt - edits.dt BETWEEN 0 AND 27
           GROUP BY ALL""",
    )
    estimated = index_by_first_two_columns(
        collect_rows(sketches.approx_active_issues(spark, folder))
    )
    assert estimated.keys() == exact_counts.keys()
    for project_day, (row_count, *active_counts) in estimated.items():
        assert row_count == exact_counts[project_day][0]
        assert active_counts == pytest.approx(
            exact_counts[project_day][1:], rel=0.03, abs=1
        )


def test_dominant_keys(spark, folder):
    exact_counts = query_exact_values(
        folder,
        """SELECT source, value, count(*), sum(count(*)) OVER (PARTITION BY source)
           FROM (SELECT 'changelog.issue_id' AS source, issue_id::VARCHAR AS value FROM changelog
                 UNION ALL
                 SELECT 'issues.' || name, value
                 FROM issues UNPIVOT (value FOR name IN (epic, assignee_key, reporter_key)))
           GROUP BY source, value""",
    )
    reported = index_by_first_two_columns(
        collect_rows(sketches.approx_dominant_keys(spark, folder))
    )
    assert {
        key
        for key, (row_count, total) in exact_counts.items()
        if row_count > 0.002 * total
    } <= reported.keys()
    for key, (estimate, reported_total) in reported.items():
        row_count, total = exact_counts[key]
        assert reported_total == total
        assert row_count >= 0.001 * total and abs(estimate - row_count) <= 0.001 * total


def test_finds_dominant_keys_when_cardinality_exceeds_sketch_capacity(
    spark, empty_data
):
    issue_id_expr = (
        "case when id % 3 = 0 then -1 when id % 300 = 1 then -2 else id end as issue_id"
    )
    tracker = Tracker.open(spark, empty_data).with_tables(
        changelog=spark.range(600_000).selectExpr(issue_id_expr)
    )
    estimated = dict(
        collect_rows(
            sketches.approx_dominant_keys(spark, tracker), "value", "estimated_rows"
        )
    )
    assert estimated == pytest.approx({"-1": 200_000, "-2": 2_000}, abs=600)
