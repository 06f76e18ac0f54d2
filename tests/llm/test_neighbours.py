"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadline.llm import queries
from leadline.llm.hnsw import HnswGraph
from leadline.llm.neighbours import (
    IndexConfig,
    SearchConfig,
    build_index,
    find_nearest_neighbours,
    recall,
)
from leadline.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, write_corpus


def brute_force_neighbours(rows: list[tuple], query_stride: int) -> list[tuple]:
    expected = []
    for query_id, query in rows:
        if query_id % query_stride == 0:
            candidates = [
                (vec_id, vector)
                for vec_id, vector in rows
                if vec_id != query_id and len(vector) == len(query)
            ]
            nearest = sorted(
                (math.dist(query, vector), vec_id) for vec_id, vector in candidates
            )[:10]
            expected += [
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(nearest, 1)
            ]
    return expected


def test_recall_across_shards_and_blocks_with_many_near_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4500, 48))
    points[::3] = points[0] + 1e-3 * points[::3]
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors = make_df(spark, rows, SCHEMAS["embeddings"])
    index = build_index(vectors, IndexConfig(shard_rows=1500))
    query_vectors = vectors.where("vec_id % 50 = 0")
    assert sorted(
        vec_id for (ids,) in collect_rows(index, "vec_ids") for vec_id in ids
    ) == list(range(4500))

    exact = find_nearest_neighbours(index, query_vectors, SearchConfig(breadth=None))
    assert_same_rows(collect_rows(exact), brute_force_neighbours(rows, 50))
    assert (
        recall(
            find_nearest_neighbours(index, query_vectors, SearchConfig(block_rows=40)),
            exact,
        )
        >= 0.95
    )
    assert recall(exact.where("rank <= 4"), exact) == pytest.approx(0.4)


def test_handles_ties_few_candidates_and_invalid_vectors(spark, tmp_path):
    valid_rows = [(vec_id, [1.0, 2.0]) for vec_id in range(90, 130)]
    valid_rows += [
        (0, [0.0, 2.0]),
        (1, [-1.0, 2.0]),
        (-100, [2.0**100, 1.0]),
        (200, [1.0] * 3),
        (2, [2.0] * 3),
    ]
    valid_rows += [(300, [5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:12],
        *((400 + 100 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [0.0, 2.0]),
    ]
    result = queries.similar_vectors(
        spark, write_corpus(spark, tmp_path, embeddings=rows)
    )
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert_same_rows(collect_rows(result), brute_force_neighbours(valid_rows, 100))


def test_hnsw_upper_layers_are_sparser_and_edges_stay_within_their_layer():
    graph = HnswGraph.build(
        np.random.default_rng(2).normal(size=(1000, 8)), degree=4, breadth=30, seed=0
    )
    assert 200 < (graph.levels >= 1).sum() < 300 and graph.levels[0] >= 3
    for node, adjacency in enumerate(
        np.split(graph.neighbours, np.cumsum(graph.slots)[:-1])
    ):
        for layer, slots in enumerate(np.split(adjacency, range(8, len(adjacency), 4))):
            edges = slots[slots >= 0]
            assert len({node, *edges}) == len(edges) + 1 and all(
                graph.levels[edges] >= layer
            )
    assert (graph.search(graph.vectors, 10)[:, 0] == np.arange(1000)).mean() > 0.98


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df, single_row_df = (
        make_df(spark, rows, SCHEMAS["embeddings"]) for rows in ([], [(1, [1.0])])
    )
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).isEmpty()
    assert find_nearest_neighbours(build_index(single_row_df), empty_df).isEmpty()
