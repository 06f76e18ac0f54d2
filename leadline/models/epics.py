"""Forecast the completion probability and finish dates of open epics."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    least,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)

from leadline.functions.sizes import points_or_zero
from leadline.functions.times import timestamp_literal, utc_date
from leadline.models.abandonment import is_open, with_historical_outcomes
from leadline.operators.durations import with_history
from leadline.operators.history import cycle_starts
from leadline.operators.issues import child_issues, select_epics, single_team_issues
from leadline.operators.joins import broadcast_if_small
from leadline.operators.tuning import SHUFFLE_PARTITIONS
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result

_FINISH_QUANTILES = {"finish_p10": 0.1, "finish_p50": 0.5, "finish_p90": 0.9}
_CANDIDATE_DAYS_PER_PASS = 32

_OWN_PACE = "struct(team, started)"
_OVERALL_PACE = "struct(null as team, null as started)"
_SIZE_COLUMNS = ["open_issues", "open_points", "stalled_issues"]


@leaves_only_result
def epic_finish_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    borrowed_issues: float = 10,
    stalled_after: float = 0.99,
) -> DataFrame:
    """Forecast, for each open epic, the probability that all its open children finish, and by when.

    Most long-open issues are never finished. `completion_chance` is based on the outcomes, by age, of
    the issues that were open one lookback period ago, with cancelled issues counted as not done.
    It is null if no issues were open then.

    `finish_p10`, `finish_p50` and `finish_p90` are the 10th, 50th and 90th percentile finish dates,
    assuming no child is abandoned or added. Each child is compared with the issues its team finished
    within the lookback period that took at least its elapsed time: cycle time once it has left the
    backlog, otherwise lead time. The all-team distribution acts as a prior worth `borrowed_issues`
    samples per team, so it is the fallback for teams without history and matters less as history grows.
    Children run in parallel, so the epic's probability is the product of theirs. A child older than the
    `stalled_after` quantile of those durations counts as stalled and is forecast as if started today.

    An epic without open children is forecast to finish today. If there are no finished issues to learn
    from, the dates are null. Times after `settings.as_of` are treated as future, which allows backtesting.
    """
    if borrowed_issues <= 0 or not 0 < stalled_after <= 1:
        raise ValueError(
            "borrowed_issues must be positive, and stalled_after a share above 0"
        )
    tracker = Tracker.open(spark, source)
    workspace = Workspace(spark, "epic-forecast")
    finished_days = when(~col("is_open"), col("days"))
    durations = _get_issue_durations(tracker, settings)
    durations, stats = workspace.save(
        "work", durations, slowest=F.max(finished_days), examples=F.count(finished_days)
    )
    counts = workspace.save(
        "paces", _cumulative_duration_counts(durations.where("not is_open"))
    ).rows
    distributions = _DurationDistributions(
        broadcast_if_small(counts), stats["examples"], borrowed_issues
    )
    children = with_historical_outcomes(
        child_issues(durations.where("is_open"), settings), tracker.issues, settings
    )
    cohorts = children.groupBy("epic", "team", "started", "days").agg(
        F.count("*").alias("issues"),
        F.sum("points").alias("points"),
        product("completion_rate").alias("rate"),
    )
    cohorts = distributions.with_share(
        distributions.with_examples(cohorts), "days", "outlasted"
    )
    cohorts = cohorts.withColumn("stalled", col("outlasted") >= stalled_after)
    cohorts = cohorts.withColumns(
        {name: expr(f"if(stalled, 0, {name})") for name in ("days", "outlasted")}
    )
    cohorts = workspace.save("children", cohorts).rows
    forecast = cohorts.groupBy("epic").agg(
        F.sum("issues").alias("open_issues"),
        F.sum("points").alias("open_points"),
        expr("sum(if(stalled, issues, 0)) as stalled_issues"),
        product("rate").alias("completion_chance"),
    )
    forecast = forecast.join(
        _forecast_finish_dates(cohorts, distributions, stats["slowest"] or 0, settings),
        "epic",
        "left",
    )

    open_epics = select_epics(
        tracker.issues.where(is_open(settings.as_of, settings)), settings
    )
    finished_values = {
        "completion_chance": 1.0,
        **dict.fromkeys(_FINISH_QUANTILES, settings.today),
    }
    defaults = {
        n: when(isnull("open_issues"), lit(v)).otherwise(col(n))
        for n, v in finished_values.items()
    }
    return (
        open_epics.join(forecast, "epic", "left")
        .withColumns(defaults)
        .fillna(0, _SIZE_COLUMNS)
    )


def _get_issue_durations(tracker: Tracker, settings: Settings) -> DataFrame:
    """Return open and recently finished issues with their elapsed calendar `days`."""
    now = timestamp_literal(settings.as_of)
    lookback_start = timestamp_literal(
        settings.as_of - timedelta(days=settings.lookback_days)
    )
    is_delivered = col("done").between(lookback_start, now) & (
        col("status") != settings.workflow.canceled
    )
    issues = tracker.issues.withColumn("is_open", is_open(settings.as_of, settings))
    issues = issues.where(col("is_open") | is_delivered)
    starts = cycle_starts(
        tracker.changelog.where(col("created") <= now), settings.workflow
    )
    teams = single_team_issues(issues, tracker.components, tracker.component_teams)
    interval_cols = {
        "began": coalesce("cycle_started", "created", now),
        "ended": least("done", now),
    }
    intervals = (
        with_history(issues, starts)
        .join(teams, "id", "left")
        .withColumns(interval_cols)
    )
    durations = intervals.select(
        "key",
        "epic",
        "status",
        "team",
        "is_open",
        "created",
        points_or_zero(settings).alias("points"),
        col("cycle_started").isNotNull().alias("started"),
        datediff(utc_date("ended"), utc_date("began")).alias("days"),
    )
    return durations.where("days >= 0")


def _cumulative_duration_counts(finished_issues: DataFrame) -> DataFrame:
    """For each `day` up to the longest duration, count the issues that took fewer days (`faster`).

    `pace` is the grouping key and `examples` is the group size. There is one group per team and
    phase, plus an overall group whose key fields are null.
    """
    exploded = finished_issues.selectExpr(
        f"explode(array({_OWN_PACE}, {_OVERALL_PACE})) as pace", "days"
    )
    counts = exploded.groupBy("pace", "days").count()
    window = Window.partitionBy("pace")
    cumulative = counts.withColumns(
        {
            "examples": F.sum("count").over(window),
            "faster": F.sum("count").over(window.orderBy("days")) - col("count"),
            "previous": lag("days", default=-1).over(window.orderBy("days")),
        }
    )
    return cumulative.selectExpr(
        "pace", "explode(sequence(previous + 1, days)) as day", "faster", "examples"
    )


class _DurationDistributions(NamedTuple):
    """Per-team empirical duration distributions, smoothed towards the all-team distribution."""

    counts: DataFrame
    examples: int
    borrowed: float

    def with_examples(self, children: DataFrame) -> DataFrame:
        """Add `own_examples`, the sample size for each row's team and phase."""
        return self._with_count(children, _OWN_PACE, "0", "examples as own_examples")

    def with_share(self, children: DataFrame, day: str, name: str) -> DataFrame:
        """Add the fraction of comparable issues that took under `day` days; null if no issues finished."""
        joined = self._with_count(children, _OWN_PACE, day, "faster as own_faster")
        joined = self._with_count(joined, _OVERALL_PACE, day, "faster as all_faster")
        # Days beyond the longest duration have no matching row, so every sample counts as faster.
        overall_cdf = try_divide(
            coalesce("all_faster", lit(self.examples)), lit(self.examples)
        )
        team_count = coalesce("own_faster", "own_examples", lit(0))
        smoothed_cdf = (team_count + self.borrowed * overall_cdf) / (
            zeroifnull("own_examples") + self.borrowed
        )
        return joined.select(*children.columns, smoothed_cdf.alias(name))

    def _with_count(
        self, rows: DataFrame, pace: str, day: str, count: str
    ) -> DataFrame:
        counts = self.counts.selectExpr("pace", "day", count)
        join_keys = {
            "pace": expr(pace).cast(counts.schema["pace"].dataType),
            "day": expr(day),
        }
        return (
            rows.withColumns(join_keys)
            .join(counts, list(join_keys), "left")
            .drop(*join_keys)
        )


def _forecast_finish_dates(
    children: DataFrame,
    distributions: _DurationDistributions,
    slowest: int,
    settings: Settings,
) -> DataFrame:
    """Find the first date on which each epic's probability of being done reaches each quantile.

    The search horizon is bounded by the longest observed duration. Each pass evaluates evenly spaced
    days, and the next pass refines the interval leading up to the first day that reaches the quantile.
    """
    step = 1
    while step * _CANDIDATE_DAYS_PER_PASS <= slowest:
        step *= _CANDIDATE_DAYS_PER_PASS
    quantiles = explode(lit(list(_FINISH_QUANTILES.values()))).alias("level")
    lower_bounds = (
        children.select("epic")
        .distinct()
        .select("epic", quantiles, lit(0).alias("earliest"))
    )
    # Repartition before exploding the rows. This also avoids another shuffle for the per-epic products.
    children = children.repartition(SHUFFLE_PARTITIONS.of(children), "epic")
    all_done_probability = expr(
        "pow((done_by_then - outlasted) / (1 - outlasted), issues)"
    )
    while step:
        interval_starts = f"explode(sequence(earliest, earliest + {step * (_CANDIDATE_DAYS_PER_PASS - 1)}, {step}))"
        candidates = children.join(lower_bounds, "epic").withColumn(
            "earliest", expr(interval_starts)
        )
        lower_bounds = (
            distributions.with_share(
                candidates, f"days + earliest + {step}", "done_by_then"
            )
            .groupBy("epic", "level", "earliest")
            .agg(product(all_done_probability).alias("chance"))
            .where("chance >= level")
            .groupBy("epic", "level")
            .agg(F.min("earliest").alias("earliest"))
        )
        step //= _CANDIDATE_DAYS_PER_PASS
    finish_date = date_add(lit(settings.today), col("earliest"))
    date_cols = (
        F.max(when(col("level") == q, finish_date)).alias(name)
        for name, q in _FINISH_QUANTILES.items()
    )
    return lower_bounds.groupBy("epic").agg(*date_cols)
