"""Minimum-cost flows from a fixed set of open hubs to each destination."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lanewise.operators.hub_inputs import problem_keys
from lanewise.operators.transport import least_cost_flows
from lanewise.runtime import with_columns_evaluated_once


def with_flows(problems: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add the minimum-cost ``flows`` by hub and destination, and their ``transport_cost``.

    ``hubs`` holds an ascending array of open ``hubs`` per network or per problem. Problems whose
    demand exceeds the total hub capacity are dropped.
    """
    feasible_problems = problems.join(hubs, problem_keys(hubs)).filter(
        "array_size(hubs) * capacity >= total_demand"
    )
    solver_inputs = feasible_problems.selectExpr(
        "* EXCEPT (sites)",
        "filter(sites, site -> array_contains(hubs, site.site)).unit_costs AS unit_costs",
    )
    solutions = with_columns_evaluated_once(
        solver_inputs, flows=least_cost_flows("demand", "unit_costs", "capacity")
    )
    lane_costs_expr = (
        "zip_with(flatten(flows), flatten(unit_costs), (m3, cost) -> m3 * cost)"
    )
    return solutions.selectExpr(
        "*",
        f"aggregate({lane_costs_expr}, 0D, (so_far, cost) -> so_far + cost) AS transport_cost",
    )


def flows_by_lane(solutions: DataFrame) -> DataFrame:
    """Explode flows to one row per open hub and destination with positive demand. ``volume`` may be 0."""
    hub_rows = solutions.selectExpr("*", "posexplode(hubs) AS (hub_no, hub)")
    lanes = hub_rows.selectExpr(
        "*", "posexplode(destinations) AS (place, destination)"
    ).filter("demand[place] > 0")
    return lanes.selectExpr(
        *problem_keys(solutions),
        "hub",
        "destination",
        "unit_costs[hub_no][place] AS unit_cost",
        "flows[hub_no][place] AS volume",
        "transport_cost",
    )


def flows_by_destination(solutions: DataFrame) -> DataFrame:
    """Return one row per destination with positive ``demand``, with the ``hubs`` that serve it and their ``volumes``."""
    destination_rows = solutions.selectExpr(
        "*", "posexplode(destinations) AS (place, destination)"
    ).filter("demand[place] > 0")
    allocations_expr = "filter(zip_with(hubs, flows, (hub, flow) -> struct(hub, flow[place] AS m3)), share -> share.m3 > 0)"
    return destination_rows.selectExpr("*", f"{allocations_expr} AS shares").selectExpr(
        "* EXCEPT (hubs, demand, destinations, flows, unit_costs, shares, place)",
        "demand[place] AS demand",
        "shares.hub AS hubs",
        "shares.m3 AS volumes",
    )
