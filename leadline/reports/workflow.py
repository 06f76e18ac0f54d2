"""Workflow reports: status transitions, process variants, rework rates and outcome probabilities."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    sort_array,
    struct,
)

from leadline.functions.times import days_between
from leadline.operators import history
from leadline.operators.distributions import exact_medians
from leadline.operators.markov import compute_absorption_probabilities
from leadline.settings import DEFAULTS, Settings
from leadline.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import leaves_only_result

_TRANSITION_COLUMNS = ["from_string", "to_string"]
_OUTLOOK_SCHEMA = build_schema(
    project_key=TEXT,
    issue_type=TEXT,
    status=TEXT,
    weight=LONG,
    p_done=DOUBLE,
    p_canceled=DOUBLE,
)


@leaves_only_result
def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency of each status transition per project and the median wait before it."""
    tracker = Tracker.open(spark, source)
    transition_key = struct(
        "project_key", *_TRANSITION_COLUMNS
    )  # A struct key makes the join null-safe.
    changes = history.timed_status_changes(tracker.status_log())
    projects = history.select_with_issue_id(tracker.issues, "project_key")
    transitions = (
        history.change_timeline(changes, latest_first=True)
        .with_next(previous_at="created")
        .without_repeats()
        .join(projects)
        .rows.withColumns(
            {"move": transition_key, "wait": days_between("previous_at", "created")}
        )
    )
    distinct_transitions = changes.drop("created").distinct().join(projects, "issue_id")
    issue_counts = distinct_transitions.groupBy(transition_key.alias("move")).agg(
        count("*").alias("issues")
    )
    summary = exact_medians(transitions, ["move"], ["wait"]).join(issue_counts, "move")
    outgoing_total = F.sum("row_count").over(
        Window.partitionBy("move.project_key", "move.from_string")
    )
    return summary.select(
        "move.*",
        col("row_count").alias("moves"),
        "issues",
        (col("row_count") / outgoing_total).alias("share"),
        col("wait").alias("median_wait_days"),
    )


@leaves_only_result
def workflow_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate issues by route: the sequence of statuses they entered, ordered by first entry."""
    tracker = Tracker.open(spark, source)
    first_entries = (
        history.timed_status_changes(tracker.status_log())
        .where(col("to_string").isNotNull())
        .groupBy("issue_id", "to_string")
        .agg(F.min("created").alias("entered"))
    )
    # The array is bounded by the number of distinct statuses, regardless of history length.
    visited_statuses = sort_array(collect_list(struct("entered", "to_string")))
    routes = first_entries.groupBy(col("issue_id").alias("id")).agg(
        array_join(visited_statuses.to_string, " > ").alias("route")
    )
    issues = tracker.issues.join(routes, "id").withColumn(
        "lead", days_between("created", "done")
    )
    project_total = F.sum("row_count").over(Window.partitionBy("project_key"))
    return exact_medians(issues, ["project_key", "route"], ["lead"]).select(
        "project_key",
        "route",
        col("row_count").alias("issues"),
        (col("row_count") / project_total).alias("share"),
        col("lead").alias("median_lead_days"),
    )


def rework_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count issues sent back from review, reopened or moved to the backlog, by project and type."""
    tracker = Tracker.open(spark, source)
    workflow = settings.workflow
    from_status = col("from_string")
    to_status = col("to_string")
    from_review = from_status.isin(workflow.in_review, workflow.reporter_review)
    rework_conditions: dict[str, Column] = {
        "bounced": from_review & to_status.isin(workflow.in_progress, workflow.to_do),
        "reopened": from_status == workflow.done,
        "shelved": to_status == workflow.backlog,
    }
    issue_flags = (
        history.field_changes(tracker.status_log(), "status")
        .groupBy(col("issue_id").alias("id"))
        .agg(
            *(
                (count_if(condition) > 0).alias(name)
                for name, condition in rework_conditions.items()
            )
        )
    )
    first_pass_count = count_if(~greatest(*rework_conditions))
    return (
        issue_flags.join(tracker.issues, "id")
        .groupBy("project_key", "issue_type")
        .agg(
            count("*").alias("issues"),
            *(count_if(name).alias(name) for name in rework_conditions),
            (first_pass_count / count("*")).alias("first_pass_share"),
        )
    )


def status_outlook(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the probabilities of ending as done or canceled, per status, project and issue type.

    Transitions are modeled as an absorbing Markov chain. Each is weighted by its distinct issue
    count, so a bot repeating a transition on one issue counts once. Spark aggregates the log to one
    row per status pair; only that sparse edge list is solved in Python.
    """
    tracker = Tracker.open(spark, source)
    group_keys = ["project_key", "issue_type"]
    absorbing_states = {
        "p_done": settings.workflow.done,
        "p_canceled": settings.workflow.canceled,
    }
    weights = (
        history.field_changes(tracker.status_log(), "status")
        .where(
            expr("from_string != to_string")
            & ~col("from_string").isin(*absorbing_states.values())
        )
        .select(col("issue_id").alias("id"), *_TRANSITION_COLUMNS)
        .distinct()
        .join(tracker.issues, "id")
        .groupBy(*group_keys, *_TRANSITION_COLUMNS)
        .agg(count("*").alias("weight"))
    )

    # Nested so that it is pickled by value and executors do not need to import this package.
    def compute_outlook(key: tuple, transitions: pd.DataFrame) -> pd.DataFrame:
        edges = sorted(
            transitions[[*_TRANSITION_COLUMNS, "weight"]].itertuples(index=False)
        )
        probabilities = compute_absorption_probabilities(
            edges, list(absorbing_states.values())
        )
        result = pd.DataFrame(
            probabilities.values(), list(probabilities), list(absorbing_states)
        )
        outgoing_weights = transitions.groupby("from_string")["weight"].sum()
        return result.assign(
            status=result.index, weight=outgoing_weights, **dict(zip(group_keys, key))
        )

    return weights.groupBy(*group_keys).applyInPandas(compute_outlook, _OUTLOOK_SCHEMA)
