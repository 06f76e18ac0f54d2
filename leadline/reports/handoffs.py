"""Collaboration reports based on the graph of issue handoffs between assignees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadline.operators.graphs import connected_components, page_rank
from leadline.operators.history import field_changes
from leadline.operators.joins import prepare_for_skew_join
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result


@leaves_only_result
def handoff_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Identify working groups as the connected components of the undirected handoff graph."""
    undirected_edges_expr = (
        "stack(2, from_string, to_string, to_string, from_string) as (node, neighbour)"
    )
    edges = (
        _get_handoffs(Tracker.open(spark, source))
        .selectExpr(undirected_edges_expr)
        .distinct()
    )
    edges = Workspace(spark, "handoff-groups").save("pairs", edges).rows
    members = connected_components(edges)
    group_sizes = members.groupBy("label").agg(count("*").alias("group_size"))
    partner_counts = edges.groupBy("node").agg(count("*").alias("partners"))
    users = members.join(prepare_for_skew_join(group_sizes), "label").join(
        partner_counts, "node"
    )
    return users.selectExpr(
        "node as user_key", "label as group_key", "group_size", "partners"
    )


@leaves_only_result
def handoff_rank(
    spark: SparkSession, source: Source, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score users by PageRank on the weighted handoff graph to identify those critical to delivery."""
    edges = (
        _get_handoffs(Tracker.open(spark, source))
        .distinct()
        .groupBy(col("from_string").alias("node"), col("to_string").alias("target"))
        .agg(count("*").alias("weight"))
    )
    edges = Workspace(spark, "handoff-rank").save("edges", edges).rows
    received_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("received")
    )
    users = page_rank(edges, damping, iterations).join(received_counts, "node", "left")
    return users.selectExpr(
        "node as user_key", "zeroifnull(received) as received", "score"
    )


def _get_handoffs(tracker: Tracker) -> DataFrame:
    return field_changes(tracker.changelog, "assignee").where(
        "from_string != to_string"
    )
