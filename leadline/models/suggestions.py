"""Predict an issue's lead time, team, size and failure risk from features known at creation.

Each job trains on the issues before `split_at`, saves its model, scores the remaining issues with
the saved model, and reports how it compares with a constant baseline on those held-out issues.
"""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    when,
)

from leadline.functions.sizes import size_points
from leadline.functions.times import days_between, timestamp_literal
from leadline.models.training import ModelRun, with_features
from leadline.operators.issues import single_team_issues, with_fail_list_flag
from leadline.settings import DEFAULTS, Settings
from leadline.sources.targets import Location
from leadline.sources.tracker import Source, Tracker

SPLIT_AT = datetime(2023, 9, 1, tzinfo=UTC)

_MAX_ITERATIONS = 25


def lead_time_forecast(
    spark: SparkSession,
    source: Source,
    target: Location = None,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Predict the lead time of issues created at or after `split_at`.

    Lead times are heavily skewed, so a ridge regression is fitted to ln(1 + days).
    """
    run = ModelRun(spark, target, "lead_time")
    feature_cols = ["project_key", "issue_type", "components", "labels", "reporter_key"]
    issues = with_features(Tracker.open(spark, source).issues, feature_cols)
    issues = issues.withColumn("actual_days", days_between("created", "done"))
    finished = issues.where(
        (col("done") < timestamp_literal(split_at)) & (col("actual_days") >= 0)
    )
    examples = finished.select("features", log1p("actual_days").alias("label"))
    num_examples, min_label, median_label, max_label = examples.agg(
        count("*"), F.min("label"), percentile_approx("label", 0.5), F.max("label")
    ).first()

    holdout = issues.where(col("created") >= timestamp_literal(split_at))
    if min_label == max_label:
        scored = holdout.withColumn("prediction", lit(median_label).cast("double"))
    else:
        scored = run.fit(
            LinearRegression(**_regularisation_params(num_examples)), examples
        ).transform(holdout)
        clipped = least(greatest("prediction", lit(min_label)), lit(max_label))
        scored = scored.withColumn("prediction", clipped)
    forecast = run.store(
        scored.selectExpr("key", "actual_days", "expm1(prediction) as predicted_days")
    )

    def mean_abs_log_error(log_prediction: Column) -> Column:
        return avg(F.abs(log1p("actual_days") - log_prediction))

    errors = forecast.where("actual_days >= 0").agg(
        mean_abs_log_error(log1p("predicted_days")).alias("log_error"),
        mean_abs_log_error(lit(median_label)).alias("log_error_of_median"),
    )
    run.report(**errors.first().asDict())
    return forecast


def team_suggestion(
    spark: SparkSession,
    source: Source,
    target: Location = None,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Suggest a team for every issue outside the training set (single-team issues before `split_at`)."""
    tracker = Tracker.open(spark, source)
    run = ModelRun(spark, target, "team")
    teams = single_team_issues(
        tracker.issues, tracker.components, tracker.component_teams
    )
    known_teams = run.store(teams.withColumnRenamed("team", "known_team"), "answers")
    issues = with_features(
        tracker.issues.join(known_teams, "id", "left"), ["issue_type", "labels"]
    )

    is_training = _before(split_at) & col("known_team").isNotNull()
    scored = _with_class_probabilities(
        run, issues.where(is_training), "known_team", issues.where(~is_training)
    )
    top_class = array_max(arrays_zip("chances", "classes"))
    suggestion_cols = top_class.classes.alias(
        "suggested_team"
    ), top_class.chances.alias("confidence")
    suggestions = run.store(scored.select("key", "known_team", *suggestion_cols))
    accuracy = suggestions.agg(expr("avg(int(suggested_team = known_team))")).first()[0]
    run.report(accuracy=accuracy)
    return suggestions


def fail_likelihood(
    spark: SparkSession,
    source: Source,
    target: Location = None,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Predict the probability that each issue created at or after `split_at` belongs on the fail list."""
    tracker = Tracker.open(spark, source)
    run = ModelRun(spark, target, "fail")
    issues = with_fail_list_flag(tracker.issues, tracker.fail_list)
    issues = with_features(issues, ["issue_type", "components", "labels"])

    holdout = issues.where(col("created") >= timestamp_literal(split_at))
    scored = _with_class_probabilities(
        run, issues.where(_before(split_at)), "listed", holdout
    )
    score_expr = (
        "coalesce(try_element_at(map_from_arrays(classes, chances), true), 0) as score"
    )
    scores = run.store(scored.selectExpr("key", "listed", score_expr))

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    labelled_scores = scores.selectExpr("score", "double(listed) as label")
    has_both_classes = labelled_scores.agg(F.min("label") < F.max("label")).first()[0]
    run.report(
        area_under_roc=evaluator.evaluate(labelled_scores) if has_both_classes else None
    )
    return scores


def size_suggestion(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: Location = None,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Suggest story points for every issue outside the training set (sized issues before `split_at`).

    The suggestion is the median of the predicted size distribution, which minimises the expected
    absolute error.
    """
    run = ModelRun(spark, target, "size")
    issues = Tracker.open(spark, source).issues.withColumn("sp", size_points(settings))
    issues = with_features(issues, ["issue_type", "project_key", "components"])

    is_training = _before(split_at) & col("sp").isNotNull()
    scored = _with_class_probabilities(
        run, issues.where(is_training), "sp", issues.where(~is_training)
    )
    cumulative_probs = accumulate(
        get("chances", i) for i in range(len(settings.size_points))
    )
    median = coalesce(
        *(when(p >= 0.5, get("classes", i)) for i, p in enumerate(cumulative_probs))
    )
    suggestions = run.store(scored.select("key", "sp", median.alias("suggested_sp")))

    predictions = [col("suggested_sp"), *map(lit, settings.size_points.values())]
    error, *baseline_errors = suggestions.agg(
        *(avg(F.abs(col("sp") - pred)) for pred in predictions)
    ).first()
    run.report(
        error=error,
        error_of_best_single_size=None if error is None else min(baseline_errors),
    )
    return suggestions


def _before(split_at: datetime) -> Column:
    """Return whether an issue was created before the split; false, never null, if `created` is null."""
    return col("created").isNotNull() & (col("created") < timestamp_literal(split_at))


def _regularisation_params(examples: int) -> dict[str, float | bool]:
    """Return L2 parameters for a standard normal prior on unscaled weights, which shrinks rare tokens."""
    return {
        "regParam": 1 / examples,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
        "tol": 1e-4,
    }


def _with_class_probabilities(
    run: ModelRun, examples: DataFrame, label_col: str, rows: DataFrame
) -> DataFrame:
    """Train a classifier on `examples`; add the sorted `classes` and their probabilities (`chances`) to `rows`.

    The classes are stored alongside the model, which identifies them only by index. A single class
    gets probability 1, and both arrays are empty if there are no training examples.
    """
    class_counts = dict(
        run.store(examples.groupBy(label_col).count(), "classes").collect()
    )
    classes = lit(sorted(class_counts)).cast(
        f"array<{examples.schema[label_col].dataType.simpleString()}>"
    )
    if len(class_counts) < 2:
        probabilities = array_repeat(lit(1.0), len(class_counts))
        return rows.withColumns({"classes": classes, "chances": probabilities})
    label_index = (array_position(classes, col(label_col)) - 1).alias("label")
    estimator = LogisticRegression(**_regularisation_params(sum(class_counts.values())))
    scored = run.fit(estimator, examples.select("features", label_index)).transform(
        rows
    )
    return scored.withColumns(
        {"classes": classes, "chances": vector_to_array(scored.probability)}
    )
