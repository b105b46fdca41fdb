"""Lagrangian relaxation that yields an initial hub plan and a capacity-aware lower bound for every hub set.

Demand constraints are relaxed with one price (Lagrange multiplier) per destination, per cubic metre.
Each site then fills its capacity with its most profitable lanes, and its *net cost* is its fixed cost
minus that profit. For any prices, the total revenue plus the net costs of a hub set's sites is a lower
bound on the cost of that set. Subgradient ascent maximizes the minimum of this bound over all sets
(Cornuéjols, Sridharan and Thizy, EJOR 50, 1991).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lanewise.operators.transport import cheapest_flows

_STEP_SIZES = np.geomspace(1.0, 0.1, 60)
_MOMENTUM = 0.6
# Every _PLAN_EVERY steps, build a plan from the selected sites with up to _MOVES rounds of local search.
_PLAN_EVERY, _MOVES = 30, 2
# Pad site and destination counts to a multiple of this value so that problems of different sizes can be batched.
_PADDING = 16
_LANES_PER_SLICE = 1 << 17

_NUMBER = pa.float64()
_NUMBERS = pa.list_(pa.float64())
_BOUND_FIELDS = {
    "prices": _NUMBERS,
    "net_costs": _NUMBERS,
    "revenue": _NUMBER,
    "least_bound": _NUMBER,
}
_INITIAL_PLAN_FIELDS = {
    "first_sites": pa.list_(pa.int32()),
    "first_transport": _NUMBER,
    "first_fixed": _NUMBER,
}


class _ProblemBatch(NamedTuple):
    """A batch of problems stacked along the first axis, each with ``costs`` indexed by site and destination.

    Padding sites have an infinite fixed cost. Every hub set must include the first ``n_open`` sites.
    """

    demand: np.ndarray
    costs: np.ndarray
    fixed: np.ndarray
    capacity: np.ndarray
    min_hubs: np.ndarray
    max_hubs: np.ndarray
    n_open: np.ndarray

    def only(self, rows: np.ndarray) -> _ProblemBatch:
        return _ProblemBatch(*(field[rows] for field in self))

    def respond(self, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Solve the Lagrangian subproblem and return the net costs, the mask of selected sites and the unmet demand."""
        # Sort lanes in one row per real site to avoid spending work on padding sites.
        is_site = self.fixed < np.inf
        problem_idx = np.nonzero(is_site)[0]
        reduced_costs = self.costs[is_site] - prices[problem_idx]
        demand_idx = (
            reduced_costs.argsort(axis=1) + problem_idx[:, None] * self.demand.shape[1]
        )
        reduced_costs.sort(axis=1)
        profitable_demand = self.demand.take(demand_idx) * (reduced_costs < 0)
        shipped = (
            self.capacity[problem_idx, None]
            - profitable_demand.cumsum(axis=1)
            + profitable_demand
        ).clip(0, profitable_demand)
        net_costs = self.fixed.copy()
        net_costs[is_site] += (reduced_costs * shipped).sum(axis=1)
        sort_key = np.where(
            np.arange(self.fixed.shape[1]) < self.n_open[:, None], -np.inf, net_costs
        )
        rank = sort_key.argsort(axis=1, kind="stable").argsort(axis=1)
        selected = (rank < self.min_hubs[:, None]) | (
            (rank < self.max_hubs[:, None]) & (sort_key < 0)
        )
        unmet_demand = self.demand.flatten()
        is_open = selected[is_site]
        np.subtract.at(
            unmet_demand, demand_idx[is_open].ravel(), shipped[is_open].ravel()
        )
        return net_costs, selected, unmet_demand.reshape(self.demand.shape)

    def greedy(self) -> np.ndarray:
        """Greedily open the site with the largest savings at each step, ignoring capacity."""
        rows = np.arange(len(self.demand))
        selected = np.zeros(self.fixed.shape, bool)
        best_costs = self.costs.max(axis=1)
        for n_open in range(self.max_hubs.max()):
            savings = (
                self.demand[:, None] * (best_costs[:, None] - self.costs).clip(min=0)
            ).sum(axis=2) - self.fixed
            savings[selected] = -np.inf
            site = savings.argmax(axis=1)
            should_open = (n_open < self.min_hubs) | (
                (n_open < self.max_hubs) & (savings[rows, site] > 0)
            )
            selected[rows[should_open], site[should_open]] = True
            best_costs[should_open] = np.minimum(best_costs, self.costs[rows, site])[
                should_open
            ]
        return selected

    def flows_from(self, hubs: np.ndarray) -> np.ndarray:
        """Return the minimum-cost flows from the site indices ``hubs``. All problems must have the same hub count."""
        costs = self.costs[np.arange(len(hubs))[:, None], hubs]
        return cheapest_flows(
            self.demand, costs, self.capacity, np.full(len(hubs), np.inf)
        )

    def settle(self, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Improve each problem's hub set by local search, relocating each hub to the cheapest site for its flows.

        Returns the hub sets and the transport and fixed cost of each.
        """
        improved = np.zeros_like(selected)
        plan_costs = np.empty((len(selected), 2))
        sizes = selected.sum(axis=1)
        for size in np.unique(sizes):
            batch = self.only(sizes == size)
            rows = np.arange(len(batch.demand))[:, None]
            hubs = np.nonzero(selected[sizes == size])[1].reshape(-1, size)
            flows = batch.flows_from(hubs)
            for _ in range(_MOVES):
                site_costs = flows @ batch.costs.mT + batch.fixed[:, None]
                previous_hubs = hubs.copy()
                for hub in range(size):
                    site_costs[rows, hub, np.delete(hubs, hub, axis=1)] = np.inf
                    hubs[:, hub] = site_costs[:, hub].argmin(axis=1)
                moved = (hubs != previous_hubs).any(axis=1)
                if not moved.any():
                    break
                flows[moved] = batch.only(moved).flows_from(hubs[moved])
            improved[np.flatnonzero(sizes == size)[:, None], hubs] = True
            transport_costs = (flows * batch.costs[rows, hubs]).sum(axis=(1, 2))
            plan_costs[sizes == size] = np.column_stack(
                [transport_costs, batch.fixed[rows, hubs].sum(axis=1)]
            )
        return improved, plan_costs


class _SubgradientAscent:
    """Subgradient ascent from initial prices. ``best`` holds the ``_BOUND_FIELDS`` values at the highest bound so far.

    ``going`` holds the indices of the problems that are still active.
    """

    def __init__(self, problems: _ProblemBatch, prices: np.ndarray) -> None:
        self._problems = problems
        self._prices = prices
        self._direction = np.zeros_like(prices)
        self.going = np.arange(len(prices))
        self.best = (
            prices.copy(),
            problems.fixed.copy(),
            np.zeros(len(prices)),
            np.full(len(prices), -np.inf),
        )

    def step(self, size: float, target: np.ndarray) -> np.ndarray:
        """Step a fraction ``size`` towards the ``target`` bound and return the sites selected before the update."""
        demand, (net_costs, selected, unmet_demand) = (
            self._problems.demand,
            self._problems.respond(self._prices),
        )
        revenue = (demand * self._prices).sum(axis=1)
        bound = revenue + np.where(selected, net_costs, 0).sum(axis=1)
        is_tighter = bound > self.best[-1][self.going]
        for best_values, new_values in zip(
            self.best, (self._prices, net_costs, revenue, bound)
        ):
            best_values[self.going[is_tighter]] = new_values[is_tighter]
        self._direction = _MOMENTUM * self._direction + unmet_demand / np.where(
            demand > 0, demand, 1
        )
        norm = np.maximum(
            (demand * self._direction**2).sum(axis=1), 1e-3 * demand.sum(axis=1)
        )
        self._prices = (
            self._prices
            + self._direction
            * (size * (target - self.best[-1])[self.going] / norm)[:, None]
        )
        return selected

    def stop_above(self, limit: np.ndarray) -> None:
        """Deactivate the problems whose bound exceeds their ``limit``."""
        is_active = ~(self.best[-1] > limit)[self.going]
        if not is_active.all():
            self._problems, self.going = (
                self._problems.only(is_active),
                self.going[is_active],
            )
            self._prices, self._direction = (
                self._prices[is_active],
                self._direction[is_active],
            )


def _solve_relaxation(
    problems: _ProblemBatch, table: pa.StructArray
) -> Iterable[tuple]:
    last_tried = problems.greedy()
    plan, plan_costs = problems.settle(last_tried)
    ascent = _SubgradientAscent(
        problems, np.where(plan[..., None], problems.costs, np.inf).min(axis=1)
    )
    for step, step_size in enumerate(_STEP_SIZES, start=1):
        selected = ascent.step(step_size, plan_costs.sum(axis=1))
        if step % _PLAN_EVERY == 0:
            # Skip selections that are unchanged since the last attempt, as they would produce the same plan.
            changed = np.flatnonzero((selected != last_tried).any(axis=1))
            last_tried = selected
            candidates, costs = problems.only(changed).settle(selected[changed])
            is_cheaper = costs.sum(axis=1) < plan_costs[changed].sum(axis=1)
            plan[changed[is_cheaper]], plan_costs[changed[is_cheaper]] = (
                candidates[is_cheaper],
                costs[is_cheaper],
            )
    return zip(*ascent.best, map(np.flatnonzero, plan), *plan_costs.T)


def _tighten_bounds(problems: _ProblemBatch, table: pa.StructArray) -> Iterable[tuple]:
    prices = pc.list_slice(
        table.field("prices"), 0, problems.demand.shape[1], return_fixed_size_list=True
    )
    ascent = _SubgradientAscent(
        problems,
        prices.flatten().fill_null(0).to_numpy().reshape(problems.demand.shape),
    )
    target, stop_threshold = (
        table.field(name).to_numpy() for name in ("target", "enough")
    )
    for step_size in _STEP_SIZES:
        ascent.step(step_size, target)
        ascent.stop_above(stop_threshold)
        if not ascent.going.size:
            break
    return zip(*ascent.best)


def _build_padded_batch(
    table: pa.StructArray, n_sites: int, n_destinations: int
) -> _ProblemBatch:
    has_site, has_destination = (
        np.arange(size) < pc.list_value_length(table.field(name)).to_numpy()[:, None]
        for name, size in (("sites", n_sites), ("demand", n_destinations))
    )
    has_lane = has_site[:, :, None] & has_destination[:, None]
    sites = table.field("sites").flatten()
    demand = np.zeros(has_destination.shape)
    costs = np.zeros(has_lane.shape)
    fixed_costs = np.full(has_site.shape, np.inf)
    demand[has_destination] = table.field("demand").flatten()
    costs[has_lane], fixed_costs[has_site] = sites.field(
        "unit_costs"
    ).flatten(), sites.field("fixed_cost")
    return _ProblemBatch(
        demand,
        costs,
        fixed_costs,
        *(table.field(name).to_numpy() for name in _ProblemBatch._fields[3:]),
    )


def _solve_by_shape(
    solver: Callable[[_ProblemBatch, pa.StructArray], Iterable[tuple]],
    table: pa.StructArray,
) -> list[tuple]:
    sizes = np.column_stack(
        [pc.list_value_length(table.field(name)) for name in ("sites", "demand")]
    )
    padded_shapes = -(-sizes // _PADDING) * _PADDING
    results = [None] * len(table)
    for shape in np.unique(padded_shapes, axis=0):
        indices = np.flatnonzero((padded_shapes == shape).all(axis=1))
        for rows in np.array_split(
            indices,
            min(len(indices), 1 + len(indices) * shape.prod() // _LANES_PER_SLICE),
        ):
            batch = table.take(rows)
            for row, (prices, net_costs, *rest) in zip(
                rows, solver(_build_padded_batch(batch, *shape), batch)
            ):
                results[row] = (
                    prices[: sizes[row, 1]],
                    net_costs[: sizes[row, 0]],
                    *rest,
                )
    return results


@F.arrow_udf(from_arrow_type(pa.struct(_BOUND_FIELDS | _INITIAL_PLAN_FIELDS)))
def relaxation(problems: pa.Array) -> pa.Array:
    """Solve the Lagrangian relaxation of each feasible problem.

    Input structs hold ``demand``, ``sites``, ``capacity``, the hub limits and an ``n_open`` of 0.
    Returns the ``prices``; the ``revenue`` and per-site ``net_costs``, which sum to a hub set's bound; the
    ``least_bound`` over all sets; and the site indices and costs of the best plan found during the ascent.
    """
    return pa.array(
        _solve_by_shape(_solve_relaxation, problems),
        pa.struct(_BOUND_FIELDS | _INITIAL_PLAN_FIELDS),
    )


@F.arrow_udf(from_arrow_type(pa.struct(_BOUND_FIELDS)))
def tightened_bound(problems: pa.Array) -> pa.Array:
    """Compute the ``relaxation`` bound for any ``n_open``, warm-starting from ``prices`` towards ``target``.

    Each problem stops early once its bound exceeds ``enough``.
    """
    return pa.array(
        _solve_by_shape(_tighten_bounds, problems), pa.struct(_BOUND_FIELDS)
    )
