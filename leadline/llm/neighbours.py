"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew.
The index is an ordinary table that can be persisted and reused. A search replicates blocks of queries
to every shard and merges the per-shard top-k results, so its cost scales with queries times shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, size, xxhash64

from leadline.llm.arrays import list_array, group_indices, concat_ranges
from leadline.llm.hnsw import HnswGraph
from leadline.sources.workspace import Workspace

_INDEX_SCHEMA = (
    "shard long, dimensions int, node int, level int, vec_ids array<long>, vector array<double>,"
    " neighbours array<int>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Shards are hashed to partitions, so use several partitions per shard to make collisions rare.
_PARTITIONS_PER_SHARD = 4


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: rows per shard, edges per new node (HNSW M) and beam width (efConstruction)."""

    shard_rows: int = 8192
    degree: int = 16
    breadth: int = 100
    seed: int = 0


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the number of neighbours to return and the query batch size per task."""

    count: int = 10
    breadth: int | None = 200
    """Beam width (HNSW efSearch). None runs a brute-force search, the baseline for measuring recall."""
    block_rows: int = 8192


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Build an index from `vec_id` and `embedding`, with one row per node and a flat `neighbours` array.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Identical vectors within a shard share a node, and duplicate rows are removed. Each
    dimensionality gets separate graphs. Other columns are ignored; empty input produces an empty index.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, config)

    num_shards = max(math.ceil(vectors.count() / config.shard_rows), 1)
    nodes = (
        _filter_valid_vectors(vectors)
        .withColumn("shard", pmod(xxhash64("vec_id"), num_shards))
        .repartition(_PARTITIONS_PER_SHARD * num_shards, "shard", "dimensions")
        .groupBy("shard", "dimensions")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )
    return Workspace(vectors.sparkSession, "vector-index").save("nodes", nodes).rows


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score` (distance).

    Queries have the same schema and validation rules as the input of `build_index`. Results exclude
    the query's own id and vectors of a different dimensionality. If there are fewer candidates than
    requested, all are returned. Distances are exact in double precision, and ties are broken by
    ascending `vec_id`. An empty index or query set produces empty output.
    """
    queries, metrics = Workspace(index.sparkSession, "vector-search").save(
        "queries", _filter_valid_vectors(queries)
    )
    num_blocks = max(math.ceil(metrics["row_count"] / config.block_rows), 1)
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    keys = ("shard", "block", "dimensions")
    replicated = (
        index.selectExpr("*", f"explode(sequence(0L, {num_blocks - 1})) as block"),
        queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) as block",
            f"explode(sequence(0L, {num_shards - 1})) as shard",
        ),
    )
    node_groups, query_groups = (
        df.repartition(_PARTITIONS_PER_SHARD * num_shards, *keys).groupBy(*keys)
        for df in replicated
    )
    candidates = node_groups.cogroup(query_groups).applyInArrow(
        lambda left, right: _search_shard(left, right, config),
        "query_id long, vec_id long, score double",
    )
    # Spark applies the top-k limit within each partition before shuffling by query.
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= config.count
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found by the approximate search, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "cast(vec_id as long) as vec_id",
            "cast(embedding as array<double>) as vector",
        )
        .where("vec_id is not null and exists(vector, x -> x != 0)")
        .where("forall(vector, x -> abs(x) < double('infinity'))")
        .distinct()
        .withColumn("dimensions", size("vector"))
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _build_shard(rows: pa.Table, config: IndexConfig) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors, inverse = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    node_ids = np.random.default_rng(config.seed).permutation(len(vectors))
    graph = HnswGraph.build(
        vectors[np.argsort(node_ids)], config.degree, config.breadth, config.seed
    )
    vec_ids = rows["vec_id"].to_numpy()[np.argsort(node_ids[inverse], kind="stable")]
    return pa.table(
        {
            "shard": rows["shard"][: len(node_ids)],
            "dimensions": rows["dimensions"][: len(node_ids)],
            "node": np.arange(len(node_ids), dtype=np.int32),
            "level": graph.levels.astype(np.int32),
            "vec_ids": list_array(vec_ids, np.bincount(node_ids[inverse])),
            "vector": list_array(
                graph.vectors.ravel(), np.full(len(node_ids), vectors.shape[1])
            ),
            "neighbours": list_array(graph.neighbours, graph.slots),
        }
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, config: SearchConfig) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    query_vectors = _to_matrix(queries)
    if config.breadth is None:
        candidate_nodes = [np.arange(len(nodes))] * len(query_vectors)
    else:
        neighbours = nodes["neighbours"].combine_chunks().flatten().to_numpy()
        graph = HnswGraph(vectors, nodes["level"].to_numpy(), neighbours)
        # Fetch at least one extra result because a query may match itself.
        candidate_nodes = [
            row[row >= 0]
            for row in graph.search(
                query_vectors, max(config.breadth, config.count + 1)
            )
        ]

    ids_by_node = nodes["vec_ids"].combine_chunks()
    all_ids = ids_by_node.values.to_numpy()
    offsets = ids_by_node.offsets.to_numpy()
    # A node's ids are sorted and ties go to the smallest, so only its first k + 1 can be in the top k.
    candidate_counts = np.minimum(np.diff(offsets), config.count + 1)
    result_ids, scores = [], []
    for query_id, query_vector, node_ids in zip(
        queries["vec_id"].to_numpy(), query_vectors, candidate_nodes
    ):
        candidates = all_ids[
            concat_ranges(offsets[node_ids], candidate_counts[node_ids])
        ]
        distances = np.repeat(
            np.linalg.norm(vectors[node_ids] - query_vector, axis=1),
            candidate_counts[node_ids],
        )
        order = np.lexsort((candidates, distances))
        top_k = order[candidates[order] != query_id][: config.count]
        result_ids.append(candidates[top_k])
        scores.append(distances[top_k])
    query_ids = queries["vec_id"].take(
        group_indices(np.array([len(ids) for ids in result_ids]))
    )
    return pa.table(
        [query_ids, np.concatenate(result_ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )
