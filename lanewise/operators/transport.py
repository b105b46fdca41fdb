"""Minimum-cost allocation of demand to open hubs, vectorized over each Arrow batch.

Every destination is first assigned to its cheapest hub. Excess load is then pushed along the shortest
path to a hub with spare capacity. This is the successive shortest path method (Ahuja, Magnanti and
Orlin, Network Flows, 1993, section 9.7) on a graph whose only nodes are the hubs. Paths are found by
Bellman-Ford, so the running time is polynomial in the number of hubs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Excess below this fraction of capacity is treated as rounding error.
_TOLERANCE = 1e-13
# Problems are solved in slices of about this many lanes, which keeps their arrays in the CPU cache.
_LANES_PER_SLICE = 1 << 16


def cheapest_flows(
    demand: np.ndarray, costs: np.ndarray, capacity: np.ndarray, ceiling: np.ndarray
) -> np.ndarray:
    """Compute minimum-cost flows for ``costs[problem, hub, destination]``.

    Flows are NaN for problems pruned because their cost is certain to exceed ``ceiling``.
    """
    n_hubs = costs.shape[1]
    flows = np.zeros_like(costs)
    np.put_along_axis(flows, costs.argmin(axis=1)[:, None], demand[:, None], axis=1)
    if n_hubs == 1:
        return flows
    # A per-edge penalty below the precision of the costs breaks ties in favour of paths with fewer edges.
    penalty = 1e-15 * costs.max(axis=(1, 2))
    unsolved = np.arange(len(costs))
    while unsolved.size:
        flow, cost = flows[unsolved], costs[unsolved]
        excess = flow.sum(axis=2) - capacity[unsolved, None]
        excess[np.abs(excess) <= _TOLERANCE * capacity[unsolved, None]] = 0

        # For each ordered pair of hubs, find the cheapest destination to reassign from one to the other.
        cost_delta = cost[:, None] - np.where(flow > 0, cost, -np.inf)[:, :, None]
        best_dest = cost_delta.argmin(axis=3)
        edge_cost = (
            np.take_along_axis(cost_delta, best_dest[..., None], axis=3)[..., 0]
            + penalty[unsolved, None, None]
        )
        dist, predecessors = _find_shortest_paths(edge_cost, excess > 0)
        dist[excess >= 0] = np.inf

        # Later paths are never cheaper, so this distance gives a lower bound on the cost of the remaining excess.
        rows = np.flatnonzero(np.isfinite(dist.min(axis=1)))
        total_excess = excess[rows].clip(min=0).sum(axis=1)
        min_unit_cost = dist[rows].min(axis=1) - n_hubs * penalty[unsolved[rows]]
        is_pruned = (
            np.einsum("phd,phd->p", flow, cost)[rows] + total_excess * min_unit_cost
            > ceiling[unsolved[rows]]
        )
        flows[unsolved[rows[is_pruned]]] = np.nan
        rows = rows[~is_pruned]

        unsolved = unsolved[rows]
        paths = _reconstruct_paths(predecessors[rows], dist[rows].argmin(axis=1))
        from_hubs, to_hubs = paths[:, :-1], paths[:, 1:]
        destinations = best_dest[rows[:, None], from_hubs, to_hubs]
        bottleneck = np.where(
            from_hubs != to_hubs, flow[rows[:, None], from_hubs, destinations], np.inf
        ).min(axis=1)
        volume = np.minimum(
            bottleneck,
            np.minimum(excess[rows, paths[:, 0]], -excess[rows, paths[:, -1]]),
        )
        flow_delta = volume[:, None] * (from_hubs != to_hubs)
        np.subtract.at(flows, (unsolved[:, None], from_hubs, destinations), flow_delta)
        np.add.at(flows, (unsolved[:, None], to_hubs, destinations), flow_delta)
    return flows


def _find_shortest_paths(
    edge_cost: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hub's shortest distance from any source and its predecessor; a source is its own predecessor."""
    dist = np.where(is_source, 0, np.inf)
    predecessors = np.tile(np.arange(edge_cost.shape[1]), (len(edge_cost), 1))
    for _ in range(edge_cost.shape[1] - 1):
        candidates = dist[:, :, None] + edge_cost
        best_dist = candidates.min(axis=1)
        improved = (best_dist < dist) & ~is_source
        if not improved.any():
            break
        dist[improved], predecessors[improved] = (
            best_dist[improved],
            candidates.argmin(axis=1)[improved],
        )
    return dist, predecessors


def _reconstruct_paths(predecessors: np.ndarray, sinks: np.ndarray) -> np.ndarray:
    """Return the paths from their sources to ``sinks``, left-padded to equal length by repeating the source."""
    rows, nodes = np.arange(len(sinks)), [sinks]
    for _ in range(predecessors.shape[1] - 1):
        nodes.insert(0, predecessors[rows, nodes[0]])
        if (predecessors[rows, nodes[0]] == nodes[0]).all():
            break
    return np.column_stack(nodes)


def _solve_by_shape(
    demand: pa.Array, unit_costs: pa.Array, capacity: pa.Array, ceiling: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, costs and flows for slices of problems with the same hub and destination counts."""
    shapes = np.column_stack(
        [pc.list_value_length(unit_costs), pc.list_value_length(demand)]
    )
    capacities = capacity.to_numpy()
    for shape in np.unique(shapes, axis=0):
        matching_rows = np.flatnonzero((shapes == shape).all(axis=1))
        for rows in np.array_split(
            matching_rows, 1 + len(matching_rows) * shape.prod() // _LANES_PER_SLICE
        ):
            costs = (
                unit_costs.take(rows)
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(len(rows), *shape)
            )
            demands = (
                demand.take(rows).flatten().to_numpy().reshape(len(rows), shape[1])
            )
            yield rows, costs, cheapest_flows(
                demands, costs, capacities[rows], ceiling[rows]
            )


@F.arrow_udf(DoubleType())
def least_transport_cost(
    demand: pa.Array, unit_costs: pa.Array, capacity: pa.Array, ceiling: pa.Array
) -> pa.Array:
    """Return the minimum transport cost, or null as soon as it is certain to exceed ``ceiling``."""
    totals = np.empty(len(demand))
    for rows, costs, flows in _solve_by_shape(
        demand, unit_costs, capacity, ceiling.to_numpy()
    ):
        totals[rows] = (costs * flows).reshape(len(rows), -1).sum(axis=1)
    return pa.array(totals, mask=np.isnan(totals))


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def least_cost_flows(
    demand: pa.Array, unit_costs: pa.Array, capacity: pa.Array
) -> pa.Array:
    """Return the minimum-cost flows, indexed by hub and then by destination."""
    flow_matrices = [None] * len(demand)
    for rows, _, flows in _solve_by_shape(
        demand, unit_costs, capacity, np.full(len(demand), np.inf)
    ):
        for row, matrix in zip(rows, flows.tolist()):
            flow_matrices[row] = matrix
    return pa.array(flow_matrices, pa.list_(pa.list_(pa.float64())))
