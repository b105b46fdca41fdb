"""Tests that Lagrangian price updates skip redundant work without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from lanewise.operators import hub_prices
from tests import brute_force


def make_problem(costs, demand, capacity, min_hubs=1, **overrides):
    sites = [
        {"fixed_cost": 50.0, "unit_costs": list(map(float, site_costs))}
        for site_costs in costs
    ]
    constraints = {
        "capacity": float(capacity),
        "min_hubs": min_hubs,
        "max_hubs": len(sites),
        "n_open": 0,
    }
    return {
        "demand": list(map(float, demand)),
        "sites": sites,
        **constraints,
        **overrides,
    }


def make_random_problem(seed, n_sites, **overrides):
    rng = np.random.default_rng(seed)
    demand = rng.lognormal(0, 1, 7)
    return make_problem(
        rng.random((n_sites, 7)) * 100,
        demand,
        demand.sum() / 1.5,
        min_hubs=2,
        **overrides
    )


def relaxed(*problems):
    return hub_prices.relaxation.func(pa.array(problems)).to_pylist()


def compute_tightened_bounds(*problems):
    return hub_prices.tightened_bound.func(pa.array(problems)).to_pylist()


def test_pruned_branches_skip_price_updates(monkeypatch):
    initial = {"prices": [100.0] * 7, "target": 2000.0}
    pruned, active = (
        make_random_problem(1, 5, **initial, enough=cutoff)
        for cutoff in (-np.inf, np.inf)
    )
    [unbatched], batch_sizes, respond = (
        compute_tightened_bounds(active),
        [],
        hub_prices._ProblemBatch.respond,
    )
    monkeypatch.setattr(
        hub_prices._ProblemBatch,
        "respond",
        lambda self, prices: batch_sizes.append(len(prices)) or respond(self, prices),
    )
    first, second, third = compute_tightened_bounds(pruned, active, pruned)
    assert batch_sizes[0] == 3 and set(batch_sizes[1:]) == {1}
    assert (
        second == unbatched and first == third and first["prices"] == initial["prices"]
    )
    batch_sizes.clear()
    compute_tightened_bounds(pruned)
    assert batch_sizes == [1]


def test_flows_are_solved_once_for_unchanged_hub_set(monkeypatch):
    batch_sizes, solve = [], hub_prices.cheapest_flows
    monkeypatch.setattr(
        hub_prices,
        "cheapest_flows",
        lambda *args: batch_sizes.append(len(args[0])) or solve(*args),
    )
    [result] = relaxed(make_problem([[1, 9], [9, 1]], [4, 4], capacity=5, min_hubs=2))
    assert (result["first_sites"], result["first_transport"], batch_sizes) == (
        [0, 1],
        8,
        [1],
    )


def test_edge_case_bounds_are_valid_and_independent_of_batching():
    problems = [
        make_problem([[3]], [1], capacity=5),
        make_problem([[2, 2, 2]] * 3, [1, 0, 1], capacity=1, min_hubs=2),
        make_problem([[6e9, 6e9], [0, 6e9], [5, 6e9]], [2, 1], capacity=2, min_hubs=2),
        *(make_random_problem(seed, n_sites) for seed, n_sites in enumerate((2, 4, 6))),
    ]
    batched_results = relaxed(*problems)
    assert batched_results == [relaxed(problem)[0] for problem in problems]
    for problem, result in zip(problems, batched_results):
        costs = np.array([site["unit_costs"] for site in problem["sites"]])
        solver_args = (
            np.array(problem["demand"]),
            costs,
            np.full(len(costs), 50.0),
            problem["capacity"],
            len(costs),
        )
        optimum = brute_force.min_total_cost(*solver_args)
        initial_cost = result["first_transport"] + result["first_fixed"]
        assert min(result["least_bound"], optimum) == pytest.approx(
            result["least_bound"], rel=1e-11
        )
        assert max(initial_cost, optimum) == pytest.approx(initial_cost, rel=1e-11)
