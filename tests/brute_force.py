"""Slow, simple reference solvers for the planning problems, using different algorithms from the library's."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np


def transport_cost(demand: np.ndarray, costs: np.ndarray, capacity: float) -> float:
    """Compute the minimum cost of serving ``demand`` at ``costs[hub, destination]`` with the simplex method.

    Solves the dual, which is feasible at the origin: choose a price u per destination and v per hub,
    with u - v at most the lane's cost, to maximise sum(demand * u) - capacity * sum(v).
    """
    n_hubs, n_destinations = costs.shape
    destination_coeffs = np.tile(np.eye(n_destinations), (n_hubs, 1))
    hub_coeffs = -np.eye(n_hubs).repeat(n_destinations, axis=0)
    objective = np.concatenate(
        [-demand, np.full(n_hubs, capacity), np.zeros(costs.size + 1)]
    )
    tableau = np.vstack(
        [
            np.hstack(
                [
                    destination_coeffs,
                    hub_coeffs,
                    np.eye(costs.size),
                    costs.reshape(-1, 1),
                ]
            ),
            objective,
        ]
    )
    while (candidate_columns := np.flatnonzero(tableau[-1, :-1] < -1e-11)).size:
        column = candidate_columns[0]
        candidate_rows = np.flatnonzero(tableau[:-1, column] > 0.5)
        row = candidate_rows[tableau[candidate_rows, -1].argmin()]
        pivot = tableau[row].copy()
        tableau -= np.outer(tableau[:, column], pivot)
        tableau[row] = pivot
    return tableau[-1, -1]


def min_total_cost(
    demand: np.ndarray,
    costs: np.ndarray,
    fixed_costs: np.ndarray,
    capacity: float,
    max_hubs: int,
):
    """Return the minimum cost over all hub sets with enough capacity for the demand, or None if infeasible."""
    feasible_sets = (
        list(subset)
        for size in range(1, max_hubs + 1)
        if size * capacity >= demand.sum()
        for subset in combinations(range(len(costs)), size)
    )
    return min(
        (
            fixed_costs[hubs].sum() + transport_cost(demand, costs[hubs], capacity)
            for hubs in feasible_sets
        ),
        default=None,
    )


def hub_capacity(total_demand: float, max_hubs: int = 4) -> float:
    return max(5, math.ceil(total_demand / max_hubs * 1.1 * 1000) / 1000)
