"""Absorption probabilities of a Markov chain, using memory that grows only with the number of transitions."""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_TRANSITIONS_PER_ELIMINATION = 16
_TOLERANCE = 1e-13

Transitions = dict[Hashable, dict[Hashable, float]]


def compute_absorption_probabilities(
    edges: Iterable[tuple], absorbing: Sequence[Hashable]
) -> dict[Hashable, np.ndarray]:
    """Return each source state's probability of ending in each absorbing state; exactly 0 if unreachable.

    `edges` are (state, target state, weight) tuples, and `absorbing` states must have no outgoing
    transitions. Low-degree states are eliminated one by one, which resolves chains of any length.
    The remaining system is solved with GMRES.
    """
    transitions: Transitions = defaultdict(dict)
    predecessors: dict[Hashable, dict] = defaultdict(dict)
    for state, target, weight in edges:
        transitions[state][target] = predecessors[target][state] = float(weight)
    reaching_sets = [_find_states_reaching(sink, predecessors) for sink in absorbing]
    zeros = np.zeros(len(absorbing))
    probs = defaultdict(lambda: zeros, zip(absorbing, np.eye(len(absorbing))))

    # Excluding states that cannot reach an absorbing state keeps the system non-singular.
    transient = {
        state: _normalise_weights(outgoing)
        for state, outgoing in transitions.items()
        if any(state in r for r in reaching_sets)
    }
    eliminated = _eliminate_simple_states(transient, predecessors)
    probs.update(_solve_transient_states(transient, absorbing))
    for state, outgoing in reversed(eliminated.items()):
        probs[state] = sum(prob * probs[target] for target, prob in outgoing.items())
    return {
        state: probs[state].clip(0, 1) * [state in r for r in reaching_sets]
        for state in transitions
    }


def _find_states_reaching(target: Hashable, predecessors: dict) -> set:
    visited, frontier = set(), [target]
    while frontier:
        unvisited = [
            state for state in predecessors[frontier.pop()] if state not in visited
        ]
        visited.update(unvisited)
        frontier += unvisited
    return visited


def _normalise_weights(weights: dict) -> dict:
    total = sum(weights.values())
    return {target: weight / total for target, weight in weights.items()}


def _eliminate_simple_states(transient: Transitions, predecessors: dict) -> Transitions:
    """Remove low-degree states in place, redirecting their incoming transitions. Return them in removal order."""
    eliminated: Transitions = {}
    queue = deque(transient)
    while queue:
        state = queue.popleft()
        if (
            state not in transient
            or len(transient[state]) * len(predecessors[state])
            > _MAX_TRANSITIONS_PER_ELIMINATION
        ):
            continue
        outgoing = eliminated[state] = _normalise_weights(transient.pop(state))
        for source in (source for source in predecessors[state] if source in transient):
            weight = transient[source].pop(state)
            # Self-loops do not affect absorption probabilities, so skip transitions back to the source.
            for target in (target for target in outgoing if target != source):
                transient[source][target] = (
                    transient[source].get(target, 0.0) + weight * outgoing[target]
                )
                predecessors[target][source] = None
        for target in outgoing:
            del predecessors[target][state]
        queue.extend([*predecessors[state], *outgoing])
    return eliminated


def _solve_transient_states(
    transient: Transitions, absorbing: Sequence[Hashable]
) -> Iterable[tuple]:
    state_index = {state: i for i, state in enumerate(transient)}
    transition_probs = [_normalise_weights(outgoing) for outgoing in transient.values()]
    entries = [
        (row, state_index[target], probs[target])
        for row, probs in enumerate(transition_probs)
        for target in probs
        if target in state_index
    ]
    rows, columns, values = np.array(entries).reshape(-1, 3).T
    rows, columns = rows.astype(int), columns.astype(int)

    def matvec(x: np.ndarray) -> np.ndarray:
        return x - np.bincount(rows, values * x[columns], len(transient))

    solutions = [
        _gmres(matvec, np.array([probs.get(sink, 0.0) for probs in transition_probs]))
        for sink in absorbing
    ]
    return zip(transient, np.transpose(solutions))


def _gmres(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve `matvec(x) = rhs` with restarted GMRES, doubling the Krylov dimension when convergence stalls."""
    solution = np.zeros(len(rhs))
    max_dim = 32
    prev_error = np.inf
    while True:
        residual = rhs - matvec(solution)
        error = np.linalg.norm(residual)
        is_stalled = np.linalg.norm(residual) > prev_error / 2
        # Stalling at full dimension, or with a residual this small, means only rounding error remains.
        if (
            not error
            or is_stalled
            and (max_dim >= len(rhs) or error < _TOLERANCE * np.linalg.norm(solution))
        ):
            return solution
        max_dim *= 2 if is_stalled else 1
        dim, prev_error = min(max_dim, len(rhs)), error
        basis = np.zeros((dim + 1, len(rhs)))
        hessenberg = np.zeros((dim + 1, dim))
        basis[0] = residual / error
        for step in range(dim):
            vector = matvec(basis[step])
            for _ in range(2):
                coeffs = basis[: step + 1] @ vector
                vector -= coeffs @ basis[: step + 1]
                hessenberg[: step + 1, step] += coeffs
            hessenberg[step + 1, step] = norm = np.linalg.norm(vector)
            if norm < _TOLERANCE:
                break
            basis[step + 1] = vector / norm
        solution += (
            np.linalg.lstsq(hessenberg, error * np.eye(1, dim + 1)[0])[0] @ basis[:dim]
        )
