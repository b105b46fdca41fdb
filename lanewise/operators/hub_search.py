"""Capacitated facility location: select at most ``max_hubs`` hubs at minimum total cost.

Each candidate hub set is a DataFrame row. ``hub_prices`` gives each problem an initial plan and a
lower bound that is additive over sites, so a partial set is pruned once it cannot beat that plan. The
remaining sets are evaluated exactly, which proves optimality.

Each problem is split into *shards* in proportion to its number of sets, which are hash-partitioned by
their first two sites. A large problem thus runs on many tasks, and each set is enumerated once and
evaluated in the same task. This takes a single pass but only suits small sets. Larger sets and
budgeted searches use the iterative branch and bound in ``hub_frontier``.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.hub_frontier import (
    RELATIVE_TOLERANCE,
    UNLIMITED_BUDGET,
    SearchBudget,
    run_branch_and_bound,
    with_initial_plan,
)
from lanewise.operators.hub_inputs import problem_keys
from lanewise.operators.transport import least_transport_cost
from lanewise.runtime import estimate_task_count, with_columns_evaluated_once

MAX_SINGLE_PASS_HUBS = 4
SETS_PER_SHARD = 5_000
SETS_PER_TASK = 2_000_000
# Summing several destinations per row avoids most lookups of the set's running total during aggregation.
_DESTINATIONS_PER_ROW = 4


class HubSearch:
    """Hub set search over the output of ``hub_inputs.build_planning_problems``.

    A hub set is stored in the columns ``site_1``, ``site_2`` and so on, as ascending indices into its
    problem's ``sites``. A set with fewer hubs than columns is padded by repeating its last index.
    """

    def __init__(self, problems: DataFrame) -> None:
        shapes = problems.groupBy(F.size("sites"), "max_hubs").count().collect()
        n_sets = sum(
            count * math.comb(n_sites, min(max_hubs, n_sites // 2))
            for n_sites, max_hubs, count in shapes
        )
        self._problems = problems
        self._keys = problem_keys(problems)
        self._sites = [
            f"site_{i + 1}"
            for i in range(max([2, *(max_hubs for _, max_hubs, _ in shapes)]))
        ]
        self._n_tasks = max(estimate_task_count(problems), n_sets // SETS_PER_TASK)
        min_hubs_expr = "int(array_position(transform(sequence(1, max_hubs), n -> n * capacity >= total_demand), true))"
        self._solvable = with_columns_evaluated_once(
            problems, min_hubs=F.expr(min_hubs_expr)
        ).filter("min_hubs BETWEEN 1 AND size(sites)")

    def hub_sets(self) -> DataFrame:
        """Return every set of ``hubs`` that can meet its problem's demand, with its uncapacitated ``lower_bound``."""

        def min_transport_expr(index: str) -> str:
            return f"if({index} < size(demand), demand[{index}] * {self._cheapest_lane(index)}, 0)"

        transport_expr = " + ".join(
            min_transport_expr(f"start + {offset}")
            for offset in range(_DESTINATIONS_PER_ROW)
        )
        site_names = [F.expr(f"sites[{site}].site AS {site}") for site in self._sites]
        return (
            self._grow_sets(self._shards(self._solvable))
            .selectExpr(
                "*",
                f"explode(sequence(0, size(demand) - 1, {_DESTINATIONS_PER_ROW})) AS start",
            )
            .groupBy(*self._keys, "shard", *site_names)
            .agg(F.expr(f"max(fixed_cost) + sum({transport_expr}) AS lower_bound"))
            .selectExpr(
                *self._keys,
                f"array_distinct(array({', '.join(self._sites)})) AS hubs",
                "lower_bound",
            )
        )

    def optimal_plans(self) -> DataFrame:
        """Return each problem's optimal plan or the status ``infeasible``; ``n_priced`` counts the sets evaluated."""
        if len(self._sites) > MAX_SINGLE_PASS_HUBS:
            return self._report(
                run_branch_and_bound(self._solvable, UNLIMITED_BUDGET), "n_priced"
            )
        evaluated = self._priced(self._contenders(self._shards(self._opened())))
        best_plans = evaluated.groupBy(*self._keys).agg(
            F.min("plan").alias("plan"), F.count("*").alias("n_priced")
        )
        return self._report(
            best_plans.withColumn("status", F.lit("optimal")), "n_priced"
        )

    def budgeted_plans(self, budget: SearchBudget = SearchBudget()) -> DataFrame:
        """Return the best plan found within ``budget``, with proven ``lower_bounds`` and ``upper_bounds`` per round.

        ``n_listed`` counts the partial sets added to a problem's frontier, and ``n_priced`` those evaluated.
        """
        results = run_branch_and_bound(self._solvable, budget)
        return self._report(
            results, "n_listed", "n_priced", "n_rounds", "lower_bounds", "upper_bounds"
        )

    def _opened(self) -> DataFrame:
        """Return the feasible problems with an initial ``plan``, ``revenue`` and ``sites`` by ascending net cost."""
        sorted_sites_expr = """sort_array(zip_with(net_costs, sites,
            (net_cost, own) -> struct(net_cost, own.site, own.fixed_cost, own.unit_costs)))"""
        initialized = with_columns_evaluated_once(
            with_initial_plan(self._solvable), sites=F.expr(sorted_sites_expr)
        )
        revenue_expr = f"revenue - {RELATIVE_TOLERANCE} * abs(revenue) AS revenue"
        return initialized.selectExpr(
            *self._keys, "demand", "sites", "capacity", "min_hubs", revenue_expr, "plan"
        )

    def _shards(self, problems: DataFrame) -> DataFrame:
        n_sets = "pow(size(sites), max_hubs) / factorial(least(max_hubs, 20))"
        n_shards = f"int(ceil(least({n_sets} / {SETS_PER_SHARD}, pow(size(sites), 2))))"
        with_shard_counts = problems.selectExpr("*", f"{n_shards} AS n_shards")
        shards = with_shard_counts.selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS shard"
        )
        return shards.repartition(self._n_tasks, *self._keys, "shard")

    def _grow_sets(self, shards: DataFrame, predicate: str = "true") -> DataFrame:
        """Enumerate each shard's sets with enough capacity site by site, pruning partial sets that fail ``predicate``.

        In ``predicate``, ``{last}`` is a placeholder for the set's last site. Every cost field of
        ``sites`` is summed over the set into a column of the same name.
        """
        cost_fields = [
            name
            for name in shards.schema["sites"].dataType.elementType.names
            if name.endswith("_cost")
        ]
        singletons = shards.selectExpr(
            "*", "explode(sequence(0, size(sites) - 1)) AS site_1"
        )
        sets = singletons.selectExpr(
            "*",
            "1 AS n_hubs",
            *(f"sites[site_1].{cost} AS {cost}" for cost in cost_fields),
        )
        for size, (last_site, next_site) in enumerate(pairwise(self._sites), start=1):
            max_index = f"if(n_hubs = {size} AND n_hubs < max_hubs, size(sites) - 1, {last_site})"
            candidates = sets.filter(predicate.format(last=last_site))
            expanded = candidates.selectExpr(
                "*", f"explode(sequence({last_site}, {max_index})) AS {next_site}"
            )
            sets = expanded.filter(
                "pmod(hash(site_1, site_2), n_shards) = shard" if size == 1 else "true"
            ).selectExpr(
                f"* EXCEPT (n_hubs, {', '.join(cost_fields)})",
                f"n_hubs + int({next_site} > {last_site}) AS n_hubs",
                *(
                    f"{cost} + if({next_site} > {last_site}, sites[{next_site}].{cost}, 0) AS {cost}"
                    for cost in cost_fields
                ),
            )
        lane_costs = (
            f"sites[{site}].unit_costs AS costs_of_{site}" for site in self._sites
        )
        return sets.filter("n_hubs >= min_hubs").selectExpr("*", *lane_costs)

    def _cheapest_lane(self, index: str) -> str:
        return (
            f"least({', '.join(f'costs_of_{site}[{index}]' for site in self._sites)})"
        )

    def _contenders(self, shards: DataFrame) -> DataFrame:
        """Return the sets whose ``lower_bound`` does not exceed the initial plan's cost, including that plan's set.

        Sites are sorted by ascending net cost, so any site added later has at least the net cost of the last one.
        """
        upper_bound = f"plan.total_cost * (1 + {RELATIVE_TOLERANCE})"
        n_remaining = "if(sites[{last}].net_cost < 0, max_hubs, greatest(min_hubs, n_hubs)) - n_hubs"
        sets = self._grow_sets(
            shards,
            f"revenue + net_cost + ({n_remaining}) * sites[{{last}}].net_cost <= {upper_bound}",
        )
        transport_costs = (
            f"transform(demand, (volume, n) -> volume * {self._cheapest_lane('n')})"
        )
        uncapacitated_cost = (
            f"aggregate({transport_costs}, fixed_cost, (so_far, cost) -> so_far + cost)"
        )
        lower_bound = F.expr(f"greatest(revenue + net_cost, {uncapacitated_cost})")
        with_bounds = with_columns_evaluated_once(
            sets.filter(f"revenue + net_cost <= {upper_bound}"), lower_bound=lower_bound
        )
        return with_bounds.filter(f"lower_bound <= {upper_bound}")

    def _priced(self, sets: DataFrame) -> DataFrame:
        """Evaluate each set and replace ``plan``, a struct ordered by total cost, if the set improves on it."""
        site_names, lane_costs = (
            ", ".join(f"sites[{site}].{field}" for site in self._sites)
            for field in ("site", "unit_costs")
        )
        hubs = F.expr(f"sort_array(array_distinct(array({site_names})))")
        solver_inputs = with_columns_evaluated_once(
            sets,
            hubs=hubs,
            unit_costs=F.slice(F.expr(f"array({lane_costs})"), 1, F.size(hubs)),
        )
        transport_cost = least_transport_cost(
            "demand", "unit_costs", "capacity", F.expr("plan.total_cost - fixed_cost")
        )
        candidate_plan = "struct(fixed_cost + transport_cost AS total_cost, hubs, transport_cost, fixed_cost)"
        evaluated = solver_inputs.withColumn("transport_cost", transport_cost)
        return evaluated.withColumn(
            "plan",
            F.expr(f"if(transport_cost IS NULL, plan, least(plan, {candidate_plan}))"),
        )

    def _report(self, found: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one row per problem, marking those without a result in ``found`` as ``infeasible``."""
        return self._problems.join(found, self._keys, "left").selectExpr(
            *self._keys,
            "coalesce(status, 'infeasible') AS status",
            "total_demand",
            "capacity",
            "plan.hubs AS opened_hubs",
            "array_size(plan.hubs) AS n_hubs",
            "plan.transport_cost",
            "plan.fixed_cost",
            "plan.total_cost",
            *extra_columns,
        )


def _bound_cutoff_expr(target_count: float) -> str:
    """Build SQL for the bound cutoff that selects about ``target_count`` queued sets, or infinity if all fit."""
    if not target_count:
        return "level"
    n_halvings = f"int(least(ceil(log2(n_sets / {target_count}D)), size(ladder)))"
    return (
        f"if(n_sets > {target_count}D, element_at(ladder, {n_halvings}), double('inf'))"
    )
