"""Reports on issue links: parent hierarchies and blocker chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when, zeroifnull

from leadline.functions.sizes import size_points
from leadline.operators.graphs import resolve_hierarchy, find_nearest_sinks
from leadline.operators.history import field_changes
from leadline.operators.issues import child_issues, select_epics
from leadline.operators.joins import look_up
from leadline.settings import DEFAULTS, Settings
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace, leaves_only_result


def epic_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each epic's direct children into planned and completed totals, with start and end times."""
    issues = Tracker.open(spark, source).issues
    totals = (
        child_issues(issues, settings)
        .withColumn("sp", size_points(settings))
        .groupBy("epic")
        .agg(
            count("*").alias("children"),
            count("done").alias("finished"),
            count_if(isnull("sp")).alias("unsized"),
            F.sum("sp").alias("points"),
            expr("sum(sp) filter (where done is not null) as finished_points"),
            F.min("created").alias("first_created"),
            expr("if(count(done) = count(*), max(done), null) as completed_at"),
        )
    )
    return select_epics(issues, settings).join(totals, "epic", "left").fillna(0)


@leaves_only_result
def issue_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each issue's root ancestor, depth, and total and open descendant counts.

    All four are null for an issue that is in a parent cycle or descends from one. Most issues are
    leaves, so the traversal covers only parent issues and the leaves look up their parent's result.
    """
    issues = Tracker.open(spark, source).issues
    parent_lookup = issues.selectExpr("key as epic", "key as parent")
    parent_links = look_up(issues.select("key", "epic"), parent_lookup, "epic").select(
        "key", "parent"
    )
    parent_links = Workspace(spark, "hierarchy").save("links", parent_links).rows
    child_counts = issues.groupBy(col("epic").alias("key")).agg(
        count("*").alias("beneath"), count_if(isnull("done")).alias("open_beneath")
    )
    parents = parent_links.join(child_counts, "key").withColumnRenamed("key", "node")
    hierarchy = resolve_hierarchy(parents, ["beneath", "open_beneath"])

    resolved = look_up(
        parent_links, hierarchy.selectExpr("node as parent", "root", "depth"), "parent"
    )
    resolved = resolved.selectExpr(
        "key",
        "if(parent is null, key, root) as root_key",
        "if(parent is null, 0, depth + 1) as depth",
    )
    descendant_counts = hierarchy.selectExpr("node as key", "beneath", "open_beneath")
    has_root = col("root_key").isNotNull()
    return resolved.join(descendant_counts, "key", "left").select(
        *resolved.columns,
        when(has_root, zeroifnull("beneath")).alias("descendants"),
        when(has_root, zeroifnull("open_beneath")).alias("open_descendants"),
    )


@leaves_only_result
def blocker_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find each blocked issue's nearest direct or transitive blocker that is not itself blocked.

    `hops` and `source_key` are null if every chain of blockers ends in a cycle.
    """
    tracker = Tracker.open(spark, source)
    raw_links = field_changes(tracker.changelog, "blocked_by").selectExpr(
        "issue_id", "to_string as target"
    )
    links = raw_links.distinct().join(
        tracker.issues.selectExpr("id as issue_id", "key as node"), "issue_id"
    )
    issue_keys = tracker.issues.selectExpr("key as target")
    edges = look_up(
        links, issue_keys, "target", how="semi", like=raw_links, spread_by=["node"]
    )
    edges = edges.where("node != target").select("node", "target")
    edges = Workspace(spark, "blockers").save("links", edges).rows
    blocked = (
        edges.groupBy("node").count().join(find_nearest_sinks(edges), "node", "left")
    )
    return blocked.selectExpr(
        "node as key", "count as blockers", "int(hops) as hops", "`end` as source_key"
    )
