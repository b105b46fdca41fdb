"""Tests for hub planning, validated against a brute-force search that uses an independent solver."""

import math
import time
from collections import defaultdict
from itertools import combinations, pairwise, product
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from lanewise.operators import hub_frontier, hub_search
from lanewise.operators.hub_flows import flows_by_lane, with_flows
from lanewise.operators.hub_inputs import (
    PlanningConfig,
    monthly_totals,
    build_planning_problems,
    with_capacity,
)
from lanewise.operators.hub_search import HubSearch, SearchBudget
from lanewise.operators.transport import cheapest_flows
from lanewise.plans import hubs
from lanewise.plans.hubs_sql import PERIOD_DEMAND, SHIPPING_COST_MATRIX
from tests import brute_force
from tests.odd_rows import weekly_dates
from tests.support import (
    make_frame,
    read_written_csv,
    collect_sorted_rows,
    run_sql,
    count_nonempty_partitions,
    write_tables,
)

DEMAND_SCHEMA = "network_id int, month_idx int, destination string, demand double"
LANES_SCHEMA = "network_id int, site string, destination string, unit_cost double, fixed_cost double"
SCENARIO_COST_COLUMNS = (
    "scenario",
    "network_id",
    "month_idx",
    "capacity",
    "total_cost",
)


class Problem(NamedTuple):
    demand: pd.Series
    costs: pd.DataFrame

    def capacity(self, max_hubs=4):
        return brute_force.hub_capacity(self.demand.sum(), max_hubs)

    def transport(self, sites):
        return brute_force.transport_cost(
            self.demand.values, self.costs.loc[sites].values, self.capacity()
        )

    def optimum(self, max_hubs=4):
        fixed_costs = np.full(len(self.costs), 500.0)
        capacity = self.capacity(max_hubs)
        return brute_force.min_total_cost(
            self.demand.values, self.costs.values, fixed_costs, capacity, max_hubs
        )


@pytest.fixture(scope="module")
def networks(tmp_path_factory):
    """Write networks of 1 to 9 sites with high-, low- and zero-demand months. Region 10 has no centroid."""
    rng = np.random.default_rng(3)
    points = [
        (n, f"{n}000", str(rng.normal(0, 3)), str(rng.normal(0, 3)))
        for n in range(11, 24)
    ]
    paths = []
    for network_id, n_sites in enumerate((1, 3, 4, 6, 7, 9)):
        sites, destinations = (
            rng.choice(range(10, 24), count, replace=False) for count in (n_sites, 7)
        )
        for site in sites:
            for dest in rng.choice(destinations, rng.integers(1, 5), replace=False):
                weekly_demand = (
                    rng.lognormal(0, 1.2)
                    * np.repeat([1.5, 0.04, 0.0], 4)
                    * rng.random(12)
                )
                paths.append(
                    (
                        network_id,
                        f"{site}_{dest}",
                        "primary",
                        "future",
                        0,
                        weekly_demand.tolist(),
                    )
                )
    return write_tables(
        tmp_path_factory.mktemp("networks"), geolocation=points, forecast_paths=paths
    )


@pytest.fixture(scope="module")
def problems(networks):
    costs = run_sql(SHIPPING_COST_MATRIX, networks).to_pandas()
    problems_by_month = {}
    for month, rows in (
        run_sql(PERIOD_DEMAND, networks)
        .to_pandas()
        .groupby(["network_id", "month_idx"])
    ):
        demand = rows[rows.demand > 0].set_index("destination").demand
        matrix = costs[costs.network_id == month[0]].pivot(
            index="site", columns="destination", values="unit_cost"
        )
        if len(demand):
            problems_by_month[month] = Problem(demand, matrix[demand.index])
    return problems_by_month


@pytest.fixture(scope="module")
def optima(problems):
    optimal_costs = {month: problem.optimum() for month, problem in problems.items()}
    assert None in optimal_costs.values()
    return optimal_costs


def approx_cost(cost):
    return None if cost is None else pytest.approx(cost, rel=1e-11)


def group_by_month(df):
    rows_by_month = defaultdict(list)
    for row in df.collect():
        rows_by_month[row.network_id, row.month_idx].append(row)
    return rows_by_month


@pytest.mark.parametrize("n_hubs", [1, 2, 3, 4, 5, 12])
@pytest.mark.parametrize("kind", ["smooth", "tied", "unreachable", "no slack"])
def test_flows_are_feasible_and_optimal(n_hubs, kind):
    rng = np.random.default_rng(n_hubs)
    demand = rng.lognormal(0, 1.5, (40, 9)) * (rng.random((40, 9)) < 0.8)
    costs = rng.random((40, n_hubs, 9)) * 1000 + rng.random((40, n_hubs, 1)) * 1000
    if kind == "tied":
        demand, costs = demand.round() + 1, (costs / 600).round()
    if kind == "unreachable":
        costs[::2, 0] = costs[::3, :, 0] = 6e9
    capacity = demand.sum(axis=1) / n_hubs * (1 if kind == "no slack" else 1.1)
    expected = np.array(
        [
            brute_force.transport_cost(*problem)
            for problem in zip(demand, costs, capacity)
        ]
    )

    flows = cheapest_flows(demand, costs, capacity, expected * (1 + 1e-12) + 1e-9)
    assert (
        flows.min() >= 0
        and (flows.sum(axis=2).max(axis=1) <= capacity * (1 + 1e-12)).all()
    )
    np.testing.assert_allclose(flows.sum(axis=1), demand, atol=1e-12)
    np.testing.assert_allclose(
        (flows * costs).sum(axis=(1, 2)), expected, rtol=1e-10, atol=1e-9
    )


def test_plan_splits_destination_demand_across_hubs(spark):
    demand = [(1, 1, "x", 6.0), (1, 1, "y", 2.0)]
    unit_costs = {"a": (1.0, 4.0), "b": (3.0, 1.0), "c": (10.0, 10.0)}
    lanes = [
        (1, site, dest, cost, 5.0)
        for site, costs in unit_costs.items()
        for dest, cost in zip("xy", costs)
    ]
    totals = monthly_totals(make_frame(spark, DEMAND_SCHEMA, demand)).selectExpr(
        "*", "2 AS max_hubs", "5D AS capacity"
    )
    problem = build_planning_problems(totals, make_frame(spark, LANES_SCHEMA, lanes))
    assert collect_sorted_rows(HubSearch(problem).hub_sets(), "lower_bound", "hubs")[
        0
    ] == (18, ["a", "b"])
    plan = (
        HubSearch(problem)
        .optimal_plans()
        .selectExpr("network_id", "opened_hubs AS hubs", "total_cost")
    )
    assert collect_sorted_rows(plan) == [(1, ["a", "b"], 20)]
    flows = collect_sorted_rows(
        flows_by_lane(with_flows(problem, plan)), "hub", "destination", "volume"
    )
    assert flows == [("a", "x", 5), ("a", "y", 0), ("b", "x", 1), ("b", "y", 2)]


def test_plans_are_optimal(spark, networks, problems, optima, tmp_path):
    plans = group_by_month(hubs.plan_hubs(spark, networks, str(tmp_path)))
    assert plans.keys() == optima.keys()
    assert len({plan.n_hubs for [plan] in plans.values()}) > 2
    for month, [plan] in plans.items():
        assert (plan.capacity, plan.total_cost) == (
            problems[month].capacity(),
            approx_cost(optima[month]),
        )
        if optima[month] is None:
            assert (plan.status, plan.opened_hubs, plan.n_hubs, plan.fixed_cost) == (
                "infeasible",
                None,
                None,
                None,
            )
        else:
            assert (plan.status, plan.fixed_cost) == ("optimal", 500 * plan.n_hubs)
            assert (
                plan.opened_hubs == sorted(set(plan.opened_hubs))
                and len(plan.opened_hubs) == plan.n_hubs
            )
            assert plan.transport_cost == pytest.approx(
                problems[month].transport(plan.opened_hubs)
            )
    assert len(read_written_csv(tmp_path / "hub_plans.csv")) == len(problems)


def test_hub_limit_sweep_is_optimal_for_each_limit(spark, networks, problems):
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(hubs.hub_limit_sweep(spark, networks))
    }
    assert actual == {
        (*month, limit): (problem.capacity(limit), approx_cost(problem.optimum(limit)))
        for month, problem in problems.items()
        for limit in range(1, 5)
    }


@pytest.mark.parametrize(
    ("budget", "statuses"),
    [
        (SearchBudget(), {"optimal"}),
        (SearchBudget(max_rounds=3, sets_per_round=1), {"optimal"}),
        (SearchBudget(max_rounds=1), {"optimal", "feasible"}),
    ],
    ids=["ample", "tight", "one round"],
)
def test_budgeted_bounds_enclose_the_optimum(
    spark, networks, problems, optima, budget, statuses
):
    plans = group_by_month(hubs.plan_hubs_budgeted(spark, networks, budget=budget))
    assert plans.keys() == problems.keys()
    assert {plan.status for [plan] in plans.values()} == {"infeasible", *statuses}
    for month, [plan] in plans.items():
        assert plan.solvable == (optima[month] is not None)
        if not plan.solvable:
            assert {
                plan.opened_hubs,
                plan.total_cost,
                plan.n_rounds,
                plan.lower_bounds,
                plan.upper_bounds,
            } == {None}
            continue
        lower, upper = plan.lower_bounds, plan.upper_bounds
        assert len(lower) == len(upper) == plan.n_rounds <= budget.max_rounds
        assert all(a <= b for a, b in pairwise([*lower, *reversed(upper)]))
        assert (
            lower[-1] <= optima[month] * (1 + 1e-11)
            and upper[-1] <= optima[month] * 1.08
        )
        assert all(high - low > 1 for low, high in zip(lower[:-1], upper[:-1]))
        assert (plan.status == "optimal") == (upper[-1] - lower[-1] <= 1)
        assert plan.status == "optimal" or plan.n_rounds == budget.max_rounds
        expected_cost = 500 * len(plan.opened_hubs) + problems[month].transport(
            plan.opened_hubs
        )
        assert plan.total_cost == upper[-1] == pytest.approx(expected_cost, 1e-11)


def test_plan_flows_meet_demand_within_capacity(spark, networks, problems, optima):
    flows_by_month = group_by_month(hubs.hub_plan_flows(spark, networks))
    assert flows_by_month.keys() == {month for month, cost in optima.items() if cost}
    for month, rows in flows_by_month.items():
        problem = problems[month]
        hub_loads = defaultdict(float)
        transport_cost = 0.0
        assert {row.destination: sum(row.volumes) for row in rows} == pytest.approx(
            problem.demand.to_dict()
        )
        for row in rows:
            assert row.hubs == sorted(row.hubs) and min(row.volumes) > 0
            for hub, volume in zip(row.hubs, row.volumes, strict=True):
                hub_loads[hub] += volume
                transport_cost += volume * problem.costs.at[hub, row.destination]
        assert (
            len(hub_loads) <= 4 and max(hub_loads.values()) <= problem.capacity() + 1e-9
        )
        assert [
            transport_cost + 500 * len(hub_loads),
            *{row.total_cost for row in rows},
        ] == pytest.approx([optima[month]] * 2, 1e-11)


def test_demand_is_allocated_to_top_origins_by_route_count(spark, networks, problems):
    ranking_sql = """SELECT network_id, list(site ORDER BY n DESC, site)[:4] AS sites
        FROM (SELECT network_id, unique_id[:2] AS site, count(*) AS n FROM forecast_paths GROUP BY ALL) GROUP BY ALL"""
    top_sites = dict(zip(*run_sql(ranking_sql, networks).to_pydict().values()))
    allocations = group_by_month(hubs.allocate_demand(spark, networks))
    assert allocations.keys() == {
        m
        for m, p in problems.items()
        if len(top_sites[m[0]]) * p.capacity() >= p.demand.sum()
    }
    for month, rows in allocations.items():
        problem = problems[month]
        lanes = pd.DataFrame([row.asDict() for row in rows])
        assert set(lanes.hub) == set(top_sites[month[0]]) and len(
            lanes
        ) == lanes.hub.nunique() * len(problem.demand)
        assert lanes.groupby("destination").volume.sum().to_dict() == pytest.approx(
            problem.demand.to_dict()
        )
        assert (
            lanes.volume.min() >= 0
            and lanes.groupby("hub").volume.sum().max() <= problem.capacity() + 1e-9
        )
        min_cost = problem.transport(top_sites[month[0]])
        assert [
            (lanes.volume * lanes.unit_cost).sum(),
            *set(lanes.transport_cost),
        ] == pytest.approx([min_cost] * 2)


def test_compare_plans_writes_both_solvers_to_one_csv(
    spark, networks, optima, tmp_path
):
    comparisons = group_by_month(hubs.compare_plans(spark, networks, str(tmp_path)))
    assert comparisons.keys() == optima.keys()
    for month, [row] in comparisons.items():
        assert row.exact_cost == approx_cost(optima[month])
        assert 0 <= row.gap_pct <= 8 if optima[month] else set(row[2:]) == {None}
    csv_rows = read_written_csv(tmp_path / "plan_comparison.csv")
    assert sorted(record["solver"] for record in csv_rows) == ["budgeted"] * len(
        optima
    ) + ["exact"] * len(optima)
    assert {
        "status",
        "opened_hubs",
        "total_cost",
        "capacity",
        "seconds",
        "gap_pct",
    } <= csv_rows[0].keys()


def test_each_scenario_uses_its_own_config(spark, networks, problems, tmp_path):
    plans = hubs.plan_hub_scenarios(spark, networks, str(tmp_path))
    actual = {
        row[:3]: row[3:] for row in collect_sorted_rows(plans, *SCENARIO_COST_COLUMNS)
    }
    expected = {}
    for (name, config), (month, problem) in product(
        hubs.SCENARIOS.items(), problems.items()
    ):
        capacity = max(
            config.least_capacity,
            math.ceil(problem.demand.sum() / config.max_hubs * config.slack * 1000)
            / 1000,
        )
        costs = problem.costs.values / 6 * (config.rate or 6)
        fixed_costs = np.full(len(problem.costs), config.opening_cost)
        min_cost = brute_force.min_total_cost(
            problem.demand.values, costs, fixed_costs, capacity, config.max_hubs
        )
        expected[name, *month] = (capacity, approx_cost(min_cost))
    assert actual == expected
    csv_rows = read_written_csv(tmp_path / "scenario_plans.csv")
    csv_configs = {(row["scenario"], row["rate"], row["max_hubs"]) for row in csv_rows}
    assert (
        csv_configs > {("cheap_freight", "2.0", "4"), ("three_hubs", "6.0", "3")}
        and len(csv_configs) == 4
    )

    standalone = hubs.plan_hubs(
        spark, networks, planning=PlanningConfig(opening_cost=5000, least_capacity=50)
    )
    assert all(
        row[2:] == expected["large_hubs", *row[:2]]
        for row in collect_sorted_rows(standalone, *SCENARIO_COST_COLUMNS[1:])
    )
    assert hubs.plan_hubs(
        spark, networks, model_name="a model without forecasts"
    ).isEmpty()


def test_backtest_computes_regret_against_actual_demand(spark, tmp_path):
    # Two regions 100 km apart, each shipping only to itself. Hub capacity is 5 cubic metres.
    weekly_demand = {
        "actual": (0.05, 1.0),
        "mistaken": (1.0, 0.05),
        "right": (0.1, 0.9),
        "silent": (0.0, 0.0),
    }
    lanes = {
        name: list(zip(("11_11", "12_12"), volumes))
        for name, volumes in weekly_demand.items()
    }
    observed = lanes.pop("actual")
    input_dir = write_tables(
        tmp_path,
        geolocation=[
            (1, "11000", "0", "0"),
            (2, "12000", "0", str(math.degrees(100 / 6371))),
        ],
        route_panel=[
            (scale, route, day, scale * y)
            for scale in (1, 2)
            for route, y in observed
            for day in weekly_dates(32)
        ],
        forecast_paths=[
            (scale, route, name, "test", 0, [y] * 4)
            for scale, name in product((1, 2), lanes)
            for route, y in lanes[name]
        ],
    )
    results = {
        row[:2]: (row[4], row[2:4] + row[5:])
        for row in collect_sorted_rows(hubs.backtest_hub_plans(spark, input_dir))
    }
    assert results == {
        (1, "mistaken"): (["11"], pytest.approx((4.2, 4.2, 620, 620, 2900, 2280))),
        (1, "right"): (["12"], pytest.approx((4.0, 4.2, 740, 620, 620, 0))),
        (2, "mistaken"): (["11"], pytest.approx((4.2, 8.4, 620, 2800, None, None))),
        (2, "right"): (["12"], pytest.approx((4.0, 8.4, 740, 2800, None, None))),
    }


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed 24-site problem (60% of demand at one destination) and the total cost of each four-hub set."""
    rng = np.random.default_rng(4)
    points = rng.random((30, 2)) * 2000
    demand = rng.random(30) + 0.5
    demand[0] = 1.5 * demand[1:].sum()
    costs = 6 * np.linalg.norm(points[:24, None] - points, axis=2)
    demand_rows = [
        (1, 1, f"{dest:02}", volume) for dest, volume in enumerate(demand.tolist())
    ]
    lanes = [
        (1, f"{site:02}", f"{dest:02}", float(cost), 500.0)
        for (site, dest), cost in np.ndenumerate(costs)
    ]
    totals = with_capacity(
        monthly_totals(make_frame(spark, DEMAND_SCHEMA, demand_rows))
    )
    problem = build_planning_problems(totals, make_frame(spark, LANES_SCHEMA, lanes))
    set_costs = costs[list(combinations(range(24), 4))]
    limits = np.full(len(set_costs), problem.first().capacity), np.full(
        len(set_costs), np.inf
    )
    return problem, 2000 + (
        cheapest_flows(np.tile(demand, (len(set_costs), 1)), set_costs, *limits)
        * set_costs
    ).sum(axis=(1, 2))


def test_search_prunes_most_hub_sets_with_skewed_demand(lopsided, monkeypatch):
    monkeypatch.setattr(hub_search, "SETS_PER_SHARD", 100)
    monkeypatch.setattr(hub_search, "SETS_PER_TASK", 250)
    search = HubSearch(lopsided[0])
    total_costs = lopsided[1]
    plan = search.optimal_plans().first()
    hub_sets = search.hub_sets()
    assert (
        plan.total_cost == approx_cost(total_costs.min())
        and hub_sets.count() == len(total_costs)
        and count_nonempty_partitions(hub_sets) > 32
    )
    assert (
        plan.n_priced
        < hub_sets.where(hub_sets.lower_bound < plan.total_cost).count() / 10
    )


def test_tighter_budget_evaluates_fewer_hub_sets(lopsided):
    budgets = (
        SearchBudget(sets_per_round=4),
        SearchBudget(max_rounds=2, sets_per_round=4, max_excess=math.inf),
        SearchBudget(stop_gap=1e9),
    )
    full, limited, early_stop = (
        HubSearch(lopsided[0]).budgeted_plans(budget).first() for budget in budgets
    )
    assert full.n_priced > 4 >= limited.n_priced > early_stop.n_priced == 0
    assert (full.status, full.total_cost) == (
        "optimal",
        approx_cost(lopsided[1].min()),
    ) and full.n_rounds > 2
    assert (limited.status, limited.n_rounds, early_stop.n_rounds) == ("feasible", 2, 1)
    assert limited.lower_bounds[-1] <= full.total_cost <= limited.total_cost
    assert full.n_listed > limited.n_listed >= early_stop.n_listed


def test_small_round_uses_broadcast_join_and_skips_repartition(lopsided, monkeypatch):
    search = HubSearch(lopsided[0])
    original_advance = hub_frontier._advanced
    query_plans = []

    def advance_spy(*args):
        frontier = original_advance(*args)
        query_plans.append(frontier._jdf.queryExecution().executedPlan().toString())
        return frontier

    def get_result_and_plan_shape():
        result = search.budgeted_plans(
            SearchBudget(max_rounds=2, max_excess=math.inf)
        ).first()
        return result, (
            query_plans[-1].count("SortMergeJoin"),
            "REPARTITION_BY_NUM" in query_plans[-1],
        )

    monkeypatch.setattr(hub_frontier, "_advanced", advance_spy)
    broadcast_result, plan_shape = get_result_and_plan_shape()
    assert plan_shape == (1, False)
    monkeypatch.setattr(hub_frontier, "MOST_BROADCAST_BRANCHES", 0)
    monkeypatch.setattr(hub_frontier, "FEW_BRANCHES", 0)
    assert get_result_and_plan_shape() == (broadcast_result, (2, True))


def test_solves_large_transport_problem_in_under_half_a_second():
    rng = np.random.default_rng(12)
    demand = rng.lognormal(0, 1.5, (1, 40))
    costs = 1000 * (rng.random((1, 16, 40)) + rng.random((1, 16, 1)))
    capacity = demand.sum(axis=1) / 16 * 1.02
    start_time = time.process_time()
    flows = cheapest_flows(demand, costs, capacity, np.array([np.inf]))
    assert time.process_time() - start_time < 0.5
    assert (flows * costs).sum() == approx_cost(
        brute_force.transport_cost(demand[0], costs[0], capacity[0])
    )


def test_budgeted_search_timing_includes_first_round(
    spark, networks, tmp_path, monkeypatch
):
    clock = SimpleNamespace(now=0.0)
    original_search = hub_frontier._search

    def slow_search(*args):
        clock.now += 60
        return original_search(*args)

    monkeypatch.setattr(hubs, "time", SimpleNamespace(perf_counter=lambda: clock.now))
    monkeypatch.setattr(hub_frontier, "_search", slow_search)
    hubs.compare_plans(
        spark,
        networks,
        str(tmp_path),
        budget=SearchBudget(max_rounds=1, max_excess=math.inf),
    )
    csv_rows = read_written_csv(tmp_path / "plan_comparison.csv")
    assert {(record["solver"], record["seconds"]) for record in csv_rows} == {
        ("exact", "0.0"),
        ("budgeted", "60.0"),
    }


@pytest.mark.parametrize(("limit", "opening_cost"), [(None, 20.0), (5, 0.0)])
def test_network_sizing_supports_any_hub_count(
    spark, networks, problems, tmp_path, limit, opening_cost
):
    plans = group_by_month(
        hubs.size_hub_network(
            spark,
            networks,
            str(tmp_path),
            limit,
            PlanningConfig(opening_cost=opening_cost),
        )
    )
    assert (
        plans.keys() == problems.keys()
        and max(plan.n_hubs or 0 for [plan] in plans.values()) > 4
    )
    for month, [plan] in plans.items():
        demand, costs = problems[month]
        solver_args = (
            demand.values,
            costs.values,
            np.full(len(costs), opening_cost),
            problems[month].capacity(),
        )
        min_costs = [
            approx_cost(brute_force.min_total_cost(*solver_args, max_hubs))
            for max_hubs in (limit or len(costs), 4)
        ]
        assert [plan.n_sites, plan.capacity, plan.total_cost, plan.four_hub_cost] == [
            len(costs),
            solver_args[-1],
            *min_costs,
        ]
        if plan.status == "infeasible":
            assert set(plan[5:]) == {None}
            continue
        expected_cost = brute_force.transport_cost(
            demand.values, costs.loc[plan.opened_hubs].values, plan.capacity
        )
        assert (plan.status, plan.fixed_cost) == ("optimal", opening_cost * plan.n_hubs)
        assert plan.transport_cost == pytest.approx(
            expected_cost
        ) and plan.opened_hubs == sorted(set(plan.opened_hubs))
        assert (
            len(plan.hub_volumes) == plan.n_hubs
            and max(plan.hub_volumes) <= plan.capacity + 1e-9
        )
        assert sum(plan.hub_volumes) == pytest.approx(demand.sum())
    assert len(read_written_csv(tmp_path / "sized_hub_plans.csv")) == len(problems)


def test_network_sizing_handles_edge_case_forecast_paths(spark, tmp_path):
    # Synthetic forecast paths covering a duplicate, a null value, a null route and an infeasible network.
    routes = [
        (1, "11_11", [1.0]),
        (1, "11_11", [1.0]),
        (1, "12_11", [None]),
        (1, None, [9.0]),
        (2, "11_11", [90.0]),
    ]
    paths = [
        (network_id, route, "primary", "future", 0, values)
        for network_id, route, values in routes
    ]
    input_dir = write_tables(
        tmp_path, geolocation=[(1, "11000", "0", "0")], forecast_paths=paths
    )
    columns = (
        "network_id",
        "n_sites",
        "status",
        "opened_hubs",
        "hub_volumes",
        "total_cost",
        "four_hub_cost",
    )
    assert collect_sorted_rows(hubs.size_hub_network(spark, input_dir), *columns) == [
        (1, 2, "optimal", ["11"], [1.0], 500, 500),
        (2, 1, "infeasible", None, None, None, None),
    ]
    assert hubs.size_hub_network(
        spark, input_dir, model_name="a model without forecasts"
    ).isEmpty()
