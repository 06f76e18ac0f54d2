"""The learning jobs on held-out issues, on odd rows, and with little or nothing to learn from."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, upper, when

from leadline import Settings, Tracker
from leadline.catalog import BATCH_JOBS
from leadline.functions.times import timestamp_literal
from leadline.models import profiles, suggestions
from leadline.models.abandonment import abandonment_risk
from leadline.models.epics import epic_finish_forecast
from leadline.models.throughput import throughput_forecast
from tests.building import at, make_change, make_issue, make_tracker
from tests.comparing import open_duckdb, collect_rows, run_concurrently

MODEL_JOBS = [name for name, job in BATCH_JOBS.items() if ".models." in job.__module__]
PREDICTION_COLUMNS = {
    "lead_time_forecast": "predicted_days",
    "team_suggestion": "confidence",
    "fail_likelihood": "score",
    "size_suggestion": "suggested_sp",
}


def run_jobs(spark, source, job_names=MODEL_JOBS):
    futures = run_concurrently(
        job_names, lambda name: BATCH_JOBS[name](spark, source).toArrow()
    )
    return {name: future.result().to_pandas() for name, future in futures.items()}


@pytest.fixture(scope="module")
def held_out(spark, sample_data):
    return run_jobs(spark, sample_data)


def test_lead_time_forecast_beats_constant_baseline(held_out):
    finished = held_out["lead_time_forecast"].query("actual_days >= 0")
    actual = np.log1p(finished.actual_days)
    predicted = np.log1p(finished.predicted_days)
    assert (actual - predicted).abs().mean() <= 0.9 * (
        actual - actual.median()
    ).abs().mean()


def test_team_suggestion_is_accurate_and_calibrated(held_out):
    labeled = held_out["team_suggestion"].dropna(subset="known_team")
    accuracy = (labeled.suggested_team == labeled.known_team).mean()
    assert accuracy >= 0.8
    assert labeled.confidence.mean() == pytest.approx(accuracy, abs=0.08)


def test_fail_likelihood_meets_auc_threshold(held_out):
    scores = held_out["fail_likelihood"]
    positives = scores.score[scores.listed].to_numpy()
    negatives = scores.score[~scores.listed].to_numpy()
    assert (positives[:, None] > negatives).mean() >= 0.85


def test_size_suggestion_beats_constant_baseline(held_out):
    labeled = held_out["size_suggestion"].dropna(subset="sp")
    baseline_mae = min((labeled.sp - size).abs().mean() for size in (1, 2, 3, 5, 8))
    assert set(labeled.suggested_sp) <= {1, 2, 3, 5, 8}
    assert (labeled.sp - labeled.suggested_sp).abs().mean() <= 0.85 * baseline_mae


def test_throughput_forecast_is_close_to_actuals(spark, sample_data):
    """Use the larger dataset, since small weekly counts per project are mostly noise."""
    forecast = throughput_forecast(
        spark, Path(sample_data).with_name("sf0.1")
    ).toPandas()
    assert forecast.actual_issues.sum() >= 3000
    assert set(forecast.groupby("project_key").size()) == {8}
    assert (
        forecast.predicted_issues - forecast.actual_issues
    ).abs().sum() <= 0.22 * forecast.actual_issues.sum()


def test_predictions_are_case_insensitive_and_do_not_leak_held_out_labels(
    spark, sample_data, held_out
):
    tracker = Tracker.open(spark, sample_data)
    is_held_out = col("created") >= timestamp_literal(suggestions.SPLIT_AT)
    modified_tracker = tracker.with_tables(
        issues=tracker.issues.withColumns(
            {"summary": upper("summary"), "done": when(~is_held_out, col("done"))}
        ),
        fail_list=tracker.fail_list.join(
            tracker.issues.where(is_held_out), "key", "anti"
        ),
    )
    for name, result in run_jobs(spark, modified_tracker, PREDICTION_COLUMNS).items():
        before, after = (
            pdf.sort_values("key")[PREDICTION_COLUMNS[name]]
            for pdf in (held_out[name], result)
        )
        assert np.allclose(before, after), name


def test_edge_case_rows_get_valid_predictions(spark, awkward_data):
    results = run_jobs(spark, awkward_data)
    output_columns = {
        **PREDICTION_COLUMNS,
        "flow_clusters": "distance",
        "throughput_forecast": "predicted_issues",
    }
    for name, column in output_columns.items():
        assert len(results[name]) and np.isfinite(results[name][column]).all(), name
        assert (results[name][column] >= 0).all(), name
    epics = results["epic_finish_forecast"]
    assert len(epics) and epics.eval("finish_p10 <= finish_p50 <= finish_p90").all()


def test_empty_tables_give_empty_results(spark, empty_data):
    assert all(result.empty for result in run_jobs(spark, empty_data).values())


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [
        ([], [np.nan, np.nan, 0, np.nan]),
        ([make_issue(1, "2023-01-01", "2023-01-04", labels=["L"])], [3, 1, 1, 5]),
        (
            [
                make_issue(1, "2023-01-01", "2023-01-02", summary=None, labels=["M"]),
                make_issue(3, "2023-01-01", "2023-01-08", summary=None, labels=["M"]),
            ],
            [3, 1, 0.5, 3],
        ),
    ],
    ids=["nothing to learn from", "one example", "examples that look alike"],
)
def test_insufficient_training_data_falls_back_to_constant_or_null(
    spark, earlier, expected
):
    tracker = make_tracker(
        spark, issues=[*earlier, make_issue(2)], fail_list=[{"key": "BC-1"}]
    )
    results = run_jobs(spark, tracker, PREDICTION_COLUMNS)
    predictions = [
        results[name][column].item() for name, column in PREDICTION_COLUMNS.items()
    ]
    assert predictions == pytest.approx(expected, nan_ok=True)


def test_job_saves_model_and_evaluation_metrics(spark, awkward_data, tmp_path):
    suggestions.team_suggestion(spark, awkward_data, tmp_path)
    assert (tmp_path / "team_model" / "metadata").exists()
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "team_quality.parquet")), "metric"
    ) == [("accuracy",)]


@pytest.mark.parametrize(
    ("minutes", "used"), [([0, 1, 2, 3, 500_000], 5), ([0, 600], 2)]
)
def test_flow_clusters_uses_as_many_clusters_as_distinct_points_allow(
    spark, minutes, used
):
    durations = [*minutes, *minutes[:1] * 40]
    issues = [
        make_issue(issue_id, done="2024-02-01") for issue_id in range(len(durations))
    ]
    changes = []
    for issue_id, duration in enumerate(durations):
        changes.append(make_change(issue_id, "To Do", "In Progress", "2024-01-01"))
        changes.append(
            make_change(
                issue_id,
                "Waiting",
                "Done",
                at("2024-01-01") + timedelta(minutes=duration),
            )
        )
    assignments_df = profiles.flow_clusters(
        spark, make_tracker(spark, issues=issues, changelog=changes)
    )
    cluster_ids, distances = zip(
        *collect_rows(assignments_df, "cluster_id", "distance")
    )
    assert len(set(cluster_ids)) == used
    assert max(distances) == pytest.approx(0)


def test_throughput_forecast_extrapolates_linear_trend(spark):
    mondays = [at("2024-01-01") + timedelta(weeks=week) for week in range(-6, 0)]
    done_times = [
        monday for count, monday in enumerate(mondays, 1) for _ in range(count)
    ]
    issues = [
        make_issue(n, None, done_at)
        for n, done_at in enumerate([*done_times, "2024-01-07 23:59"])
    ]
    forecast = sorted(
        collect_rows(throughput_forecast(spark, make_tracker(spark, issues=issues)))
    )
    assert forecast[0] == ("BC", date(2024, 1, 1), 1, pytest.approx(7))
    assert forecast[-1] == ("BC", date(2024, 2, 19), 0, pytest.approx(14))


def test_epic_finish_quantiles_are_calibrated(spark):
    """Backtest on a tracker that contains future outcomes, which must not leak into the forecast."""
    rng, now = Random(5), at("2024-03-01 12:00")
    issues = [make_issue(n, "2023-01-01", issue_type="Epic") for n in range(301)]
    finish_dates = {}
    for issue_id in range(1000, 9000):
        epic_id = rng.randrange(300)
        is_slow = rng.random() < 0.5
        created = now - timedelta(days=rng.uniform(0, 400))
        done = created + timedelta(days=rng.gammavariate(2, 20 if is_slow else 5))
        issues.append(
            make_issue(
                issue_id,
                created,
                done,
                epic=f"BC-{epic_id}",
                components=[1 if is_slow else 2],
            )
        )
        if done > now:
            finish_dates[f"BC-{epic_id}"] = max(
                done.date(), finish_dates.get(f"BC-{epic_id}", date.min)
            )
    issues += [
        make_issue(400, "2020-01-01", issue_type="Epic"),
        make_issue(401, "2020-01-01", epic="BC-400"),
    ]

    forecast_df = epic_finish_forecast(spark, make_tracker(spark, issues=issues))
    epics = forecast_df.toArrow().to_pandas().set_index("epic")
    assert (epics.finish_p90["BC-300"], epics.open_issues["BC-300"]) == (now.date(), 0)
    assert (
        epics.stalled_issues["BC-400"] == 1 and epics.finish_p50["BC-400"] > now.date()
    )
    for column, quantile in {
        "finish_p10": 0.1,
        "finish_p50": 0.5,
        "finish_p90": 0.9,
    }.items():
        coverage = np.mean(
            [finish <= epics[column][epic] for epic, finish in finish_dates.items()]
        )
        assert quantile - 0.05 <= coverage <= quantile + 0.15, column


def test_completion_chance_predicts_epic_abandonment(spark, sample_data):
    """Backtest the forecast from six months earlier against the observed outcomes."""
    data_dir = Path(sample_data).with_name("sf0.1")
    forecast = epic_finish_forecast(
        spark, data_dir, Settings(as_of=at("2023-09-03"))
    ).toPandas()
    outcomes = open_duckdb(data_dir).sql(
        """SELECT epic, count(done) = count(*) AS completed FROM issues
           WHERE created <= '2023-09-03' AND status <> 'Canceled'
             AND (done > '2023-09-03' OR done IS NULL AND status <> 'Done')
           GROUP BY epic"""
    )
    epics = forecast.merge(outcomes.df(), on="epic")
    assert len(epics) > 200
    assert epics.completion_chance.mean() == pytest.approx(
        epics.completed.mean(), abs=0.07
    )
    assert (
        (epics.completion_chance - epics.completed) ** 2
    ).mean() < 0.6 * epics.completed.var()


def forecast_epic_with_new_child(
    spark, historical_issues, child_created_dates=("2024-03-01",)
):
    open_issues = [
        make_issue(2 + n, created, epic="BC-1")
        for n, created in enumerate(child_created_dates)
    ]
    epic = make_issue(1, "2024-03-01", issue_type="Epic")
    return epic_finish_forecast(
        spark, make_tracker(spark, issues=[epic, *open_issues, *historical_issues])
    ).first()


def make_finished_issues(lead_time_days, count, first_id, **fields):
    done = at("2024-02-01")
    return [
        make_issue(first_id + n, done - timedelta(days=lead_time_days), done, **fields)
        for n in range(count)
    ]


def test_epic_forecast_shifts_from_pooled_to_team_history_as_sample_grows(spark):
    other_team_issues = make_finished_issues(2, 500, 1000, components=[1])
    futures = run_concurrently(
        [0, 5, 19, 20],
        lambda count: forecast_epic_with_new_child(
            spark, other_team_issues + make_finished_issues(100, count, 100)
        ),
    )
    pooled_date = date(2024, 3, 3)
    team_date = date(2024, 6, 9)
    dates = [
        (row.finish_p50, row.finish_p90)
        for row in (future.result() for future in futures.values())
    ]
    assert dates == [
        (pooled_date, pooled_date),
        (pooled_date, team_date),
        (team_date, team_date),
        (team_date, team_date),
    ]


def test_epic_forecast_is_exact_for_fourteen_year_lead_time(spark):
    row = forecast_epic_with_new_child(spark, make_finished_issues(5113, 1, 100))
    assert row.finish_p10 == row.finish_p90 == date(2024, 3, 1) + timedelta(days=5113)


def test_cancelled_issues_do_not_count_as_completed_and_unseen_ages_use_pooled_rate(
    spark,
):
    # All four issues were ten days old at the start of the lookback window. Only one was completed since.
    cancelled_issues = [
        make_issue(100 + n, "2023-08-24", "2023-10-01", status="Canceled")
        for n in range(3)
    ]
    done_issue = make_issue(103, "2023-08-24", "2023-10-01")
    child_created_dates = ("2024-02-20", "2024-03-01")
    assert (
        forecast_epic_with_new_child(
            spark, cancelled_issues, child_created_dates
        ).completion_chance
        == 0
    )
    assert (
        forecast_epic_with_new_child(
            spark, [*cancelled_issues, done_issue], child_created_dates
        ).completion_chance
        == 0.25**2
    )


def test_throughput_forecast_uses_all_weeks_and_downweights_older_ones(spark):
    def predict_first_week(*spike_weeks):
        weeks = [*range(-60, 0), *spike_weeks * 50]
        issues = [
            make_issue(n, None, at("2024-01-01") + timedelta(weeks=week))
            for n, week in enumerate(weeks)
        ]
        return min(
            collect_rows(throughput_forecast(spark, make_tracker(spark, issues=issues)))
        )[-1]

    assert predict_first_week() == pytest.approx(1)
    assert (
        1.01
        < predict_first_week(-50)
        < predict_first_week(-30)
        < predict_first_week(-10)
    )


def test_abandonment_risk_matches_outcomes_in_six_month_backtest(spark, sample_data):
    data_dir = Path(sample_data).with_name("sf0.1")
    risks = abandonment_risk(
        spark, data_dir, Settings(as_of=at("2023-09-03 12:00"))
    ).toPandas()
    outcomes_sql = "SELECT key, coalesce(done > '2024-03-01 12:00:00+00', true) AS still_open FROM issues"
    issues = risks.merge(open_duckdb(data_dir).sql(outcomes_sql).df(), on="key")
    assert issues.risk.mean() == pytest.approx(issues.still_open.mean(), abs=0.05)
    assert (
        (issues.risk - issues.still_open) ** 2
    ).mean() < 0.6 * issues.still_open.var()
