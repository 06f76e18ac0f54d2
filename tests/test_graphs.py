"""Tests for the graph algorithms and Markov chain against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from leadline.operators import graphs
from leadline.operators.tuning import MAX_ROWS_IN_MEMORY
from leadline.reports.handoffs import handoff_rank
from leadline.reports.workflow import status_outlook
from leadline.sources.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.building import make_change, make_df, make_issue, make_tracker
from tests.comparing import assert_same_rows, collect_rows

CHAIN_LENGTH = 300


@pytest.fixture
def saves(monkeypatch):
    """Count ``Workspace.save`` calls by table name. Loop state is saved once per iteration."""
    counts, original_save = Counter(), Workspace.save

    def counting_save(workspace, name, df, **metrics):
        counts[name] += 1
        return original_save(workspace, name, df, **metrics)

    monkeypatch.setattr(Workspace, "save", counting_save)
    return counts


def test_resolve_hierarchy_handles_long_chains_wide_trees_and_cycles(spark, saves):
    rng = Random(1)
    parents = {0: None, **{node: node - 1 for node in range(1, CHAIN_LENGTH)}}
    parents |= {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2, -6: None}
    for node in range(CHAIN_LENGTH, 2 * CHAIN_LENGTH):
        parents[node] = rng.choice([5, rng.choice(list(parents))])

    root_paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] is None:
            root_paths[node] = path
    subtree_sizes = Counter(
        ancestor for path in root_paths.values() for ancestor in path
    )
    expected = [
        (node, path[-1], len(path) - 1, subtree_sizes[node])
        for node, path in root_paths.items()
    ]

    nodes_df = make_df(
        spark,
        "node int, parent int, size long",
        [(*edge, 1) for edge in parents.items()],
    )
    assert_same_rows(
        collect_rows(graphs.resolve_hierarchy(nodes_df, ["size"])), expected
    )
    assert saves["state"] <= 11


def test_find_nearest_sinks_handles_long_chains_branches_ties_and_cycles(spark, saves):
    rng = Random(2)
    edges = {(node, node - 1) for node in range(1, CHAIN_LENGTH)} | {(200, 7)}
    edges |= {(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-4, -2), (-5, -1), (-5, 250)}
    edges |= {tuple(rng.sample(range(1000, 1150), 2)) for _ in range(260)}

    non_sinks = {node for node, _ in edges}
    nearest = {target: (0, target) for _, target in edges if target not in non_sinks}
    for _ in non_sinks:
        for node, target in edges:
            if target in nearest:
                candidate = (nearest[target][0] + 1, nearest[target][1])
                nearest[node] = min(nearest.get(node, candidate), candidate)

    sinks_df = graphs.find_nearest_sinks(
        make_df(spark, "node int, target int", sorted(edges))
    )
    assert_same_rows(
        collect_rows(sinks_df),
        [(node, *nearest.get(node, (None, None))) for node in non_sinks],
    )
    assert saves["paths"] <= 12


def test_connected_components_converges_quickly_on_shuffled_chain(spark, saves):
    rng = Random(3)
    chain = rng.sample(range(CHAIN_LENGTH), CHAIN_LENGTH)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1900, 2000))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    edges_df = make_df(
        spark, "node int, neighbour int", [*edges, *(edge[::-1] for edge in edges)]
    )
    labels_df = graphs.connected_components(edges_df)
    assert_same_rows(
        collect_rows(labels_df),
        [(node, min(members)) for node, members in components.items()],
    )
    assert saves["labels"] <= 12


@pytest.mark.parametrize(("iterations", "hub_degree"), [(20, 1000), (5, 1)])
def test_handoff_rank_matches_reference_pagerank(
    spark, set_conf, iterations, hub_degree
):
    set_conf(MAX_ROWS_IN_MEMORY.key, hub_degree)
    changes = generate_edge_case_tables(seed=2)["changelog"]
    changes += [
        make_change(1, "u1", "keeps all", None, "assignee"),
        make_change(1, "new", "u2", None, "assignee"),
    ]
    handoffs = [
        (from_user, to_user)
        for _, _, from_user, to_user in {
            (row["issue_id"], row["created"], row["from_string"], row["to_string"])
            for row in changes
            if row["field_id"] == "assignee"
        }
        if None not in (from_user, to_user) and from_user != to_user
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*handoffs))
    users = out_degree.keys() | in_degree.keys()
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(iterations):
        dangling_mass = sum(
            score for user, score in scores.items() if not out_degree[user]
        )
        next_scores = dict.fromkeys(users, (0.15 + 0.85 * dangling_mass) / len(users))
        for from_user, to_user in handoffs:
            next_scores[to_user] += 0.85 * scores[from_user] / out_degree[from_user]
        scores = next_scores

    ranks_df = handoff_rank(
        spark, make_tracker(spark, changelog=changes), iterations=iterations
    )
    assert_same_rows(
        collect_rows(ranks_df),
        [(user, in_degree[user], scores[user]) for user in users],
    )


def test_handoff_rank_sums_to_one_when_all_paths_end_in_dangling_nodes(spark):
    tracker = make_tracker(
        spark, changelog=[make_change(1, "a", "b", None, "assignee")]
    )
    scores = dict(collect_rows(handoff_rank(spark, tracker), "user_key", "score"))
    assert sum(scores.values()) == pytest.approx(1)
    assert scores["b"] / scores["a"] == pytest.approx(1.85)


def test_status_outlook_matches_limit_of_transition_matrix_powers(spark):
    tables = generate_edge_case_tables(seed=3)
    cycle_transitions = [
        ("Start", "Done"),
        ("Start", "Ping"),
        ("Ping", "Pong"),
        ("Pong", "Ping"),
    ]
    tables["issues"].append(make_issue(900, project_key="TRAP", issue_type=None))
    tables["changelog"] += [
        make_change(900, *transition, None) for transition in cycle_transitions
    ]

    group_by_issue = {
        row["id"]: (row["project_key"], row["issue_type"]) for row in tables["issues"]
    }
    transitions_by_group = defaultdict(lambda: defaultdict(set))
    for row in tables["changelog"]:
        from_status = row["from_string"]
        to_status = row["to_string"]
        issue_id = row["issue_id"]
        is_transition = row["field_id"] == "status" and from_status not in (
            None,
            to_status,
            "Done",
            "Canceled",
        )
        if is_transition and to_status is not None and issue_id in group_by_issue:
            transitions_by_group[group_by_issue[issue_id]][from_status, to_status].add(
                issue_id
            )

    expected = []
    for group, transitions in transitions_by_group.items():
        states = list(
            dict.fromkeys(
                [
                    "Done",
                    "Canceled",
                    *(s for transition in transitions for s in transition),
                ]
            )
        )
        weights = np.array(
            [[len(transitions.get((a, b), ())) for b in states] for a in states]
        )
        out_weights = weights.sum(axis=1)
        transition_matrix = (weights + np.diag(out_weights == 0)) / np.maximum(
            out_weights, 1
        )[:, None]
        limit = np.linalg.matrix_power(transition_matrix, 2**15)
        expected += [
            (*group, state, int(weight), *map(float, probabilities[:2]))
            for state, weight, probabilities in zip(states, out_weights, limit)
            if weight
        ]

    outlook = collect_rows(status_outlook(spark, make_tracker(spark, **tables)))
    assert_same_rows(outlook, expected)
    assert {("TRAP", None, "Ping", 1, 0, 0), ("TRAP", None, "Start", 2, 0.5, 0)} <= set(
        outlook
    )
