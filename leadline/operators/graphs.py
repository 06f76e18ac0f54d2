"""Graph algorithms implemented as iterative joins.

Each loop checkpoints its state to a table in the shared folder once per iteration. This truncates
the lineage, survives executor loss, and lets Spark choose broadcast joins from actual sizes. Hot keys
for the next join, such as a parent with many children, are estimated during that write and then salted.
Loops run until convergence; none has a depth limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    least,
    lit,
    struct,
    try_sum,
    when,
)

from leadline.operators.joins import (
    prepare_for_skew_join,
    approx_hot_keys,
    look_up,
    salted_join,
)
from leadline.operators.tuning import MAX_ROWS_IN_MEMORY
from leadline.sources.workspace import Workspace

_ITERATIONS_PER_CHECKPOINT = 4


def resolve_hierarchy(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Compute each `node`'s `root`, `depth`, and subtree sum of each weight column.

    `parent` is another node, or null for a root. Nodes in or below a cycle are excluded.

    Pointer doubling needs log(depth) iterations and one row per node. After k iterations, a node has
    summed all descendants fewer than 2^k levels below it, and points to the ancestor 2^k levels up
    unless it has reached its root. Adding each node's sums to that ancestor doubles the range.
    """
    workspace = Workspace(nodes.sparkSession, "roots")
    state = nodes.selectExpr(
        "node",
        "parent as above",
        "if(parent is null, node, null) as root",
        "0 as depth",
        *weight_cols,
    )
    prev_rooted_count = 0
    jump_distance = 1
    while True:
        state, metrics = workspace.save(
            "state", state, rooted=count("root"), heavy=approx_hot_keys("above")
        )
        if metrics["rooted"] in (prev_rooted_count, metrics["row_count"]):
            return state.where(col("root").isNotNull()).drop("above")
        prev_rooted_count = metrics["rooted"]

        ancestors = state.selectExpr(
            "node as above", "struct(above, root, depth) as upper"
        )
        # Sums in a cycle double on every iteration. They are never used, so overflow must not fail the job.
        descendant_sums = state.groupBy(col("above").alias("node")).agg(
            *(try_sum(name).alias(f"lower_{name}") for name in weight_cols)
        )
        state = (
            salted_join(
                state, ancestors, "above", heavy=metrics["heavy"], spread_by=["node"]
            )
            .join(descendant_sums, "node", "left")
            .selectExpr(
                "node",
                "upper.above",
                "coalesce(root, upper.root) as root",
                f"if(upper.root is null, depth, upper.depth + {jump_distance}) as depth",
                *(
                    f"try_add({name}, coalesce(lower_{name}, 0)) as {name}"
                    for name in weight_cols
                ),
            )
        )
        jump_distance *= 2


def find_nearest_sinks(edges: DataFrame) -> DataFrame:
    """Find each `node`'s nearest sink (`end`), a node with no outgoing edges, and its distance in `hops`.

    Edges run from `node` to `target`. Ties go to the smallest sink; both columns are null if no
    sink is reachable.

    Each iteration extends every incomplete path by its target's shortest complete path. If the
    target has only one continuation, the path also skips over it, so a chain takes log(length)
    iterations while the number of paths never grows.
    """
    workspace = Workspace(edges.sparkSession, "nearest-ends")
    non_sinks = edges.selectExpr("node as target", "true as leaves").distinct()
    paths = look_up(edges, non_sinks, "target").selectExpr(
        "node",
        "struct(1L as hops, target) as path",
        "leaves is null as arrived",
        "true as new",
    )
    # A path with more hops than the graph has edges must contain a cycle.
    within_hop_limit = col("path.hops") <= edges.count()
    metric_exprs = {
        "found": expr("count_if(arrived and new)"),
        "open": expr("count_if(not arrived)"),
        "heavy_targets": approx_hot_keys("path.target"),
        "heavy_nodes": approx_hot_keys("node"),
    }
    while True:
        paths, metrics = workspace.save(
            "paths", paths.where(within_hop_limit), **metric_exprs
        )
        nodes = paths.groupBy("node").agg(
            expr("min(path) filter (where arrived) as best"),
            expr("min(path) filter (where not arrived) as way"),
            expr(
                "min(path.target) filter (where not arrived)"
                " < max(path.target) filter (where not arrived) as forks"
            ),
        )
        if not metrics["found"] or not metrics["open"]:
            return nodes.selectExpr("node", "best.hops", "best.target as end")
        nodes = workspace.save("nodes", nodes).rows
        paths = _extend_paths(
            paths, nodes, metrics["heavy_targets"], metrics["heavy_nodes"]
        )


def _extend_paths(
    paths: DataFrame, nodes: DataFrame, hot_targets: list, hot_nodes: list
) -> DataFrame:
    def append_path(suffix_col: str) -> Column:
        return expr(
            f"struct(path.hops + {suffix_col}.hops as hops, {suffix_col}.target as target)"
        )

    next_path = when(col("ahead.forks"), col("path")).otherwise(
        append_path("ahead.way")
    )
    extensions = array(
        struct(append_path("ahead.best").alias("path"), lit(True).alias("arrived")),
        struct(next_path.alias("path"), lit(False).alias("arrived")),
    )
    incomplete = paths.where("not arrived").selectExpr("node", "path", "path.target")
    target_paths = nodes.selectExpr(
        "node as target", "struct(best, way, forks) as ahead"
    )
    joined = salted_join(
        incomplete,
        target_paths,
        "target",
        heavy=hot_targets,
        how="inner",
        spread_by=["node"],
    )
    best_paths = nodes.select("node", "best")
    extended = (
        salted_join(
            joined,
            best_paths,
            "node",
            heavy=hot_nodes,
            how="inner",
            spread_by=["target"],
        )
        .select("node", "best", inline(extensions))
        .where("path.target != node")
        .where("best is null or if(arrived, path < best, path.hops < best.hops)")
        .selectExpr("node", "path", "arrived", "true as new")
    )
    complete = nodes.where("best is not null").selectExpr(
        "node", "best", "true", "false"
    )
    return extended.union(complete)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` the smallest node in its connected component as its `label`.

    `edges` must contain each edge as `node` and `neighbour` in both directions, and is read in every
    iteration. Uses FastSV (Zhang, Azad and Hu, 2020): each node receives its neighbours' grandparents
    (their labels' labels) and also propagates the minimum to its own parent. This converges in about
    log(n) iterations, even on a long chain.
    """
    workspace = Workspace(edges.sparkSession, "components")
    labels = edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("label"))
    labels = labels.withColumn("before", col("node"))
    hot_nodes = edges.agg(approx_hot_keys("node")).first()[0]
    metric_exprs = {
        "moved": expr("count_if(label != before)"),
        "heavy": approx_hot_keys("label"),
    }
    while True:
        labels, metrics = workspace.save("labels", labels, **metric_exprs)
        if not metrics["moved"]:
            return labels.drop("before")
        parents = labels.selectExpr("node as label", "label as offer")
        candidates = salted_join(
            labels,
            parents,
            "label",
            heavy=metrics["heavy"],
            how="inner",
            spread_by=["node"],
        )
        messages = salted_join(
            edges,
            candidates,
            "node",
            heavy=hot_nodes,
            how="inner",
            spread_by=["neighbour"],
        )
        messages = messages.selectExpr("neighbour as node", "offer", "null as label")
        min_candidates = (
            messages.union(candidates.select("node", "offer", "label"))
            .groupBy("node")
            .agg(F.min("offer").alias("offer"), F.max("label").alias("label"))
        )
        labels = (
            min_candidates.selectExpr(
                "stack(2, node, label, label, null) as (node, before)", "offer"
            )
            .groupBy("node")
            .agg(F.min("offer").alias("label"), F.max("before").alias("before"))
        )


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute each `node`'s PageRank `score` after a fixed number of iterations.

    Edges run from `node` to `target` with a `weight`. Rank lost to damping or held by dangling
    nodes is redistributed uniformly.

    This teleport term is a global sum, which would require an action after every iteration. However,
    the update is linear: a score is a weighted sum of the flows that reach the node 0, 1, 2, ... steps
    after every node is initialised to 1. Several steps can therefore share one plan and one shuffle
    of the edges, and the coefficients are derived afterwards from the flow totals.
    """
    workspace = Workspace(edges.sparkSession, "page-rank")
    outgoing = edges.groupBy("node").agg(
        F.sum("weight").alias("total"), count("*").alias("degree")
    )
    transitions = edges.join(prepare_for_skew_join(outgoing), "node").select(
        "node",
        "target",
        "degree",
        (damping * col("weight") / col("total")).alias("share"),
    )
    is_hub = col("degree") > MAX_ROWS_IN_MEMORY.of(edges)
    transitions, edge_metrics = workspace.save(
        "shares", transitions, hubs=count_if(is_hub)
    )
    # Apply the null filters the joins would infer, so every use of the edges has the same reusable plan.
    transitions = transitions.where("node is not null and target is not null")
    all_nodes = edges.selectExpr("explode(array(node, target)) as node").distinct()
    flow, metrics = workspace.save(
        "start", all_nodes.selectExpr("node", "1D as flow", "0 as step")
    )
    checkpoints, totals = [flow], [metrics["row_count"]]
    if not totals[0]:
        return flow.selectExpr("node", "flow as score")

    for first_step in range(1, iterations + 1, _ITERATIONS_PER_CHECKPOINT):
        steps = range(
            first_step, min(first_step + _ITERATIONS_PER_CHECKPOINT, iterations + 1)
        )
        flows = []
        for step in steps:
            contribs = transitions.join(
                prepare_for_skew_join(flow) if edge_metrics["hubs"] else flow, "node"
            )
            flow = contribs.groupBy(col("target").alias("node")).agg(
                expr("sum(flow * share) as flow")
            )
            flows.append(flow.withColumn("step", lit(step)))
        step_sums = {
            f"step_{step}": expr(f"sum(if(step = {step}, flow, 0))") for step in steps
        }
        checkpoint, metrics = workspace.save(
            f"steps-{first_step}", reduce(DataFrame.union, flows), **step_sums
        )
        checkpoints.append(checkpoint)
        totals += [metrics[name] or 0.0 for name in step_sums]
        flow = checkpoint.where(col("step") == steps[-1])

    # teleport[t] is the rank added to every node in iteration t so that the scores sum to 1.
    teleport: list[float] = []
    for _ in range(iterations + 1):
        propagated_rank = sum(
            coeff * total for coeff, total in zip(reversed(teleport), totals[1:])
        )
        teleport.append((1 - propagated_rank) / totals[0])
    weighted_flow = col("flow") * get(lit(teleport[::-1]), "step")
    return (
        reduce(DataFrame.union, checkpoints)
        .groupBy("node")
        .agg(F.sum(weighted_flow).alias("score"))
    )
