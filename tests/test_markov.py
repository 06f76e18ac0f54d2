"""Tests for absorption probabilities against a dense solution, and on chains too large for one."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from leadline.operators.markov import compute_absorption_probabilities
from leadline.reports.workflow import status_outlook
from tests.building import make_change, make_issue, make_tracker
from tests.comparing import collect_rows


@pytest.mark.parametrize("moves_each", [1, 2, 3, 8, 40])
def test_random_chains_match_transition_matrix_powers(moves_each):
    rng, num_states = Random(moves_each), 120
    weights = np.zeros((num_states, num_states))
    for state in range(3, num_states):
        for target in set(rng.choices(range(num_states), k=moves_each)) - {state}:
            weights[state, target] = rng.choice([1, 2, 1000]) if target > 2 else 1
    actual = compute_absorption_probabilities(
        [(a, b, weights[a, b]) for a, b in zip(*weights.nonzero())], [0, 1]
    )

    transition_matrix = weights + np.diag(weights.sum(axis=1) == 0)
    for _ in range(80):
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        transition_matrix = transition_matrix @ transition_matrix
    assert actual.keys() == set(weights.any(axis=1).nonzero()[0])
    for state, probabilities in actual.items():
        assert probabilities == pytest.approx(transition_matrix[state, :2], abs=1e-9)
        assert not probabilities[transition_matrix[state, :2] == 0].any()


def test_absorption_probabilities_sum_to_one_on_50k_state_random_chain():
    rng, states = Random(1), range(50_000)
    transitions = {
        (a, b) for a in states[2:] for b in (a - 1, *rng.sample(states, 5)) if a != b
    }
    actual = compute_absorption_probabilities(
        [(*transition, 1) for transition in transitions], [0, 1]
    )
    assert np.abs(np.sum(list(actual.values()), axis=1) - 1).max() < 1e-8


def test_status_outlook_solves_symmetric_random_walk_over_50k_statuses(spark):
    statuses = ["Canceled", *map(str, range(1, 50_000)), "Done"]
    changes = [
        make_change(1, statuses[n], statuses[n + step], None)
        for n in range(1, 50_000)
        for step in (-1, 1)
    ]
    rows = collect_rows(
        status_outlook(
            spark, make_tracker(spark, issues=[make_issue(1)], changelog=changes)
        )
    )
    assert len(rows) == 49_999
    assert (
        max(abs(p_done - int(status) / 50_000) for _, _, status, _, p_done, _ in rows)
        < 1e-9
    )
