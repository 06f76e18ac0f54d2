"""Cluster finished issues into flow profiles by time spent in each status."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    log1p,
    when,
    zeroifnull,
)

from leadline.models.training import ModelRun
from leadline.plans.marts import build_issue_metrics
from leadline.settings import DEFAULTS, Settings
from leadline.sources.targets import Location
from leadline.sources.tracker import Source, Tracker
from leadline.sources.workspace import Workspace


def flow_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: Location = None,
    profiles: int = 5,
) -> DataFrame:
    """Return the cluster and distance to its centroid for each finished issue in the detailed mart.

    Profiles are k-means clusters of ln(1 + days) in each tracked status. Cluster centroids and sizes
    are stored alongside the model.
    """
    tracker = Tracker.open(spark, source)
    run = ModelRun(spark, target, "flow")
    is_eligible = col("done").isNotNull() & (array_size("components") > 0)
    log_durations = array(
        *(log1p(zeroifnull(days_col)) for days_col in settings.workflow.tracked)
    )
    points = build_issue_metrics(tracker, settings, only=is_eligible).select(
        "key", log_durations.alias("point")
    )
    dimensions = len(settings.workflow.tracked)

    with Workspace(spark, "flow-clusters") as workspace:
        points, stats = workspace.save("points", points)
        if stats["row_count"]:
            vectors = points.withColumn("features", array_to_vector(points.point))
            k_means = KMeans(
                k=profiles, seed=1, tol=0.01, maxIter=30, predictionCol="cluster_id"
            )
            model = run.fit(k_means, vectors.select("features"))
            assignments = model.transform(vectors).drop("features")
        else:
            assignments = points.withColumn("cluster_id", lit(0))

        centroids = workspace.save(
            "means", _compute_centroids(assignments, dimensions)
        ).rows
        while (
            reassigned := _reseed_empty_cluster(assignments, centroids, profiles)
        ) is not None:
            assignments, centroids = (
                reassigned,
                workspace.save(
                    "means", _compute_centroids(reassigned, dimensions)
                ).rows,
            )
        run.store(centroids.drop("varied"), "profiles")
        return run.store(
            _with_centroid_distance(assignments, centroids).select(
                "key", "cluster_id", "distance"
            )
        )


def _reseed_empty_cluster(
    assignments: DataFrame, centroids: DataFrame, profiles: int
) -> DataFrame | None:
    """Move the point farthest from its centroid to an empty cluster.

    K-means can leave clusters empty when there are few distinct points. Returns None if no cluster
    is empty or none can be split.
    """
    empty_ids = set(range(profiles)) - {row.cluster_id for row in centroids.collect()}
    if not empty_ids:
        return None
    farthest = (
        _with_centroid_distance(assignments, centroids)
        .where("varied")
        .orderBy(desc("distance"), "point")
        .first()
    )
    if farthest is None:
        return None
    new_cluster_id = when(col("point") == lit(farthest.point), min(empty_ids))
    return assignments.withColumn(
        "cluster_id", new_cluster_id.otherwise(col("cluster_id"))
    )


def _compute_centroids(assignments: DataFrame, dimensions: int) -> DataFrame:
    return assignments.groupBy("cluster_id").agg(
        array(*(avg(assignments.point[i]) for i in range(dimensions))).alias("mean"),
        count("*").alias("issues"),
        (F.min("point") != F.max("point")).alias("varied"),
    )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    squared_diffs = "zip_with(point, mean, (x, m) -> (x - m) * (x - m))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").withColumn(
        "distance", distance
    )
