"""Best-first branch and bound over a table of partial hub sets, for any limit on the number of hubs.

A *branch* lists site indices in ``places``: the first ``n_open`` are open, the rest are undecided,
and all unlisted sites are closed. The *frontier* holds the branches that could still improve on
their problem's incumbent (best known) plan. Each round reoptimises the dual prices of the branches
with the lowest bounds, which tightens each bound and yields a candidate hub set. The candidate is
evaluated exactly, and the branch's remaining sets are partitioned by the first site on which they
differ from it (Lawler, Management Science 18, 1972). Sites whose net cost is furthest from the
selection threshold are branched on first, so most child branches are pruned immediately.

Work is distributed per branch, so a hard problem is spread across all tasks.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.functions.arrays import total
from lanewise.operators.hub_inputs import problem_keys
from lanewise.operators.hub_prices import relaxation, tightened_bound
from lanewise.operators.transport import least_transport_cost
from lanewise.runtime import (
    materialize,
    materialize_result,
    estimate_task_count,
    with_columns_evaluated_once,
)

# Bounds and costs are summed in different orders, so a bound may exceed a cost by this relative error.
RELATIVE_TOLERANCE = 1e-12
BRANCHES_PER_TASK = 10_000
# Maximum branch counts for broadcasting branch keys, and for skipping the repartition
# (a small frontier does not justify starting a Python worker on every core).
MOST_BROADCAST_BRANCHES = 10_000
FEW_BRANCHES = 256
# Quantiles of a problem's frontier (1/2, 1/4, ...) that can serve as a round's cutoff.
_FRONTIER_SHARES = [2.0**-exponent for exponent in range(1, 25)]
_BRANCH_COLUMNS = ("lower_bound", "places", "n_open", "prices")
_PRUNING_BOUND_EXPR = f"plan.total_cost * (1 - {RELATIVE_TOLERANCE})"


@dataclass(frozen=True)
class SearchBudget:
    """Stopping criteria and per-round limits for the search.

    The first round builds the initial plan. The second expands about ``sets_per_round`` partial sets
    per problem, and each later round ``growth`` times as many. If the relative gap exceeds ``max_excess``
    after the last round, that round continues with the sets that could reduce it to ``max_excess``.
    Set ``max_excess`` to infinity to make the budget a hard limit.
    """

    max_rounds: int = 100
    stop_gap: float = 1.0
    sets_per_round: int = 32
    growth: float = 8.0
    max_excess: float = 0.08

    def __post_init__(self) -> None:
        if (
            min(self.max_rounds, self.sets_per_round, self.growth) < 1
            or min(self.stop_gap, self.max_excess) < 0
        ):
            raise ValueError(f"Not a usable budget: {self}")


UNLIMITED_BUDGET = SearchBudget(max_rounds=sys.maxsize, stop_gap=0.0)


def with_initial_plan(problems: DataFrame) -> DataFrame:
    """Add the ``relaxation`` fields and an initial ``plan`` (a struct that sorts by total cost) to feasible problems."""
    inputs = F.expr("struct(demand, sites, capacity, min_hubs, max_hubs, 0 AS n_open)")
    repartitioned_df = problems.repartition(
        estimate_task_count(problems), *problem_keys(problems)
    )
    return (
        with_columns_evaluated_once(repartitioned_df, relaxed=relaxation(inputs))
        .select("*", "relaxed.*")
        .selectExpr(
            "* EXCEPT (relaxed, first_sites, first_transport, first_fixed)",
            """struct(first_fixed + first_transport AS total_cost, transform(first_sites, n -> sites[n].site) AS hubs,
            first_transport AS transport_cost, first_fixed AS fixed_cost) AS plan""",
        )
    )


def run_branch_and_bound(problems: DataFrame, budget: SearchBudget) -> DataFrame:
    """Return each feasible problem's best ``plan``, ``status``, per-round bounds and counts of sets explored."""
    return materialize_result(partial(_search, problems, budget))


def _search(problems: DataFrame, budget: SearchBudget) -> DataFrame:
    keys = problem_keys(problems)
    problems = materialize(with_initial_plan(problems))
    root_exprs = (
        "sequence(0, size(sites) - 1) AS places",
        "0 AS n_open",
        "0D AS lower_bound",
    )
    frontier = _split_branches(problems.selectExpr("*", *root_exprs), keys)
    summaries = []
    excess_cutoff_expr = f"plan.total_cost / (1 + double('{budget.max_excess}'))"
    round_no = 1
    branch_limit = float(budget.sets_per_round)
    while True:
        frontier = materialize(frontier)
        observation = Observation()
        cutoff_expr = _bound_cutoff_expr(branch_limit)
        continue_expr = f"plan.total_cost - least > {budget.stop_gap}D"
        if round_no == budget.max_rounds:
            cutoff_expr = excess_cutoff_expr
            continue_expr = f"{continue_expr} AND least < {excess_cutoff_expr}"
        summary = (
            _summarize_frontier(frontier, keys)
            .selectExpr("*", f"if({continue_expr}, {cutoff_expr}, NULL) AS level")
            .drop("ladder")
        )
        summary = materialize(
            summary.observe(
                observation, F.expr("sum(nvl2(level, n_waiting, 0)) AS n_waiting")
            )
        )
        summaries.append(summary.withColumn("round_no", F.lit(round_no)))
        if not observation.get["n_waiting"]:
            return _summarize_rounds(
                reduce(DataFrame.union, summaries), keys, budget.stop_gap
            )
        frontier = _advanced(
            frontier, summary, problems, keys, observation.get["n_waiting"]
        )
        round_no = min(round_no + 1, budget.max_rounds)
        branch_limit = min(branch_limit * budget.growth, 1e18)


def _summarize_frontier(frontier: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each problem's incumbent ``plan``, global lower bound (``least``) and frontier size."""
    return (
        frontier.groupBy(*keys)
        .agg(
            F.expr("min(plan) AS plan"),
            F.expr("min(lower_bound) AS least"),
            F.expr("count(plan) AS n_priced"),
            F.expr("count(lower_bound) FILTER (WHERE is_new) AS n_listed"),
            F.expr("count(lower_bound) AS n_waiting"),
            F.percentile_approx("lower_bound", _FRONTIER_SHARES).alias("ladder"),
        )
        .withColumn(
            "least",
            F.expr(f"if(least < {_PRUNING_BOUND_EXPR}, least, plan.total_cost)"),
        )
    )


def _bound_cutoff_expr(branch_limit: float) -> str:
    """Return SQL for the bound cutoff that selects about ``branch_limit`` branches per problem, or infinity if all fit."""
    quantile_index_expr = (
        f"int(least(ceil(log2(n_waiting / {branch_limit}D)), size(ladder)))"
    )
    return f"if(n_waiting > {branch_limit}D, element_at(ladder, {quantile_index_expr}), double('inf'))"


def _advanced(
    frontier: DataFrame,
    standing: DataFrame,
    problems: DataFrame,
    keys: list[str],
    n_waiting: int,
) -> DataFrame:
    """Build the next frontier: prune branches that cannot beat the incumbent and split those with bounds up to ``level``."""
    n_tasks = max(estimate_task_count(problems), n_waiting // BRANCHES_PER_TASK)
    active_problems = standing.filter("level IS NOT NULL").select(
        *keys, "plan", "level"
    )
    active_branches = (
        frontier.select(*keys, *_BRANCH_COLUMNS)
        .join(active_problems, keys)
        .filter(f"lower_bound < {_PRUNING_BOUND_EXPR}")
    )
    # Replicate each problem once per task that holds its branches. File sizes underestimate the problems' in-memory size.
    selected_branches = active_branches.filter("lower_bound <= level").selectExpr(
        "*", f"pmod(hash(*), {n_tasks}) AS task"
    )
    task_keys = (
        selected_branches.select(*keys, "task")
        .distinct()
        .hint("broadcast" if n_waiting <= MOST_BROADCAST_BRANCHES else "merge")
    )
    task_problems = task_keys.join(
        problems.select(*keys, "demand", "sites", "capacity", "min_hubs"), keys
    )
    if n_waiting > FEW_BRANCHES:
        selected_branches, task_problems = (
            df.repartition(n_tasks, *keys, "task")
            for df in (selected_branches, task_problems)
        )
    solver_inputs = selected_branches.join(task_problems.hint("merge"), [*keys, "task"])
    # Set the target to the incumbent cost plus the current gap, so the bound can step past that cost and prune the branch.
    branch_expr = f"""struct(demand, transform(places, place -> sites[place]) AS sites, capacity, min_hubs, max_hubs, n_open,
        prices, 2 * plan.total_cost - lower_bound AS target, plan.total_cost * (1 + {RELATIVE_TOLERANCE}) AS enough)"""
    bounded_branches = (
        with_columns_evaluated_once(
            solver_inputs, bound=tightened_bound(F.expr(branch_expr))
        )
        .drop("prices")
        .select("*", "bound.*")
    )
    deferred_branches = active_branches.filter("lower_bound > level").select(
        *keys, *_BRANCH_COLUMNS
    )
    return _split_branches(bounded_branches, keys).unionByName(
        deferred_branches, allowMissingColumns=True
    )


def _split_branches(branches: DataFrame, keys: list[str]) -> DataFrame:
    """Expand each bounded branch into one row per unpruned child, plus one row with the best ``plan``.

    The best plan is the cheaper of the incumbent and the branch's candidate.
    """
    # Sort undecided sites by ascending net cost and flag those in the candidate set.
    undecided_expr = f"""transform(
        sort_array(slice(zip_with(net_costs, places, (net, place) -> struct(net, place)), n_open + 1, size(places))),
        (site, n) -> struct(site.net, site.place, {_site_selected_expr('n_open + n')} AS is_taken))"""
    flagged_df = with_columns_evaluated_once(branches, undecided=F.expr(undecided_expr))
    # The further a site's net cost is from the selection threshold, the more certain its open/closed decision.
    threshold_expr = """least(greatest(0, array_max(filter(undecided, site -> site.is_taken).net)),
        array_min(filter(undecided, site -> NOT site.is_taken).net))"""
    candidates = with_columns_evaluated_once(
        flagged_df,
        line=F.expr(threshold_expr),
        favoured=F.expr(
            "slice(places, 1, n_open) || filter(undecided, site -> site.is_taken).place"
        ),
        base=F.expr(
            "aggregate(slice(net_costs, 1, n_open), revenue, (so_far, net) -> so_far + net)"
        ),
    )
    branching_order_expr = """transform(undecided,
        site -> struct(site.net, site.place, site.is_taken, struct(-abs(site.net - line), site.place) AS turn))"""
    evaluated_branches = with_columns_evaluated_once(
        _priced(candidates),
        undecided=F.expr(
            f"if(least_bound < {_PRUNING_BOUND_EXPR}, {branching_order_expr}, array())"
        ),
    )
    exploded_df = evaluated_branches.selectExpr(
        "*", "explode(array_append(undecided, NULL)) AS odd"
    )
    children = with_columns_evaluated_once(
        exploded_df,
        taken=F.expr(
            "filter(undecided, site -> if(site.is_taken, site.turn < odd.turn, site.turn = odd.turn))"
        ),
        later=F.expr("filter(undecided, site -> site.turn > odd.turn)"),
    ).filter(
        "odd IS NULL OR n_open + size(taken) BETWEEN min_hubs - size(later) AND max_hubs"
    )
    selected_sites_expr = f"taken || filter(later, (site, n) -> {_site_selected_expr('n_open + size(taken) + n')})"
    bound_expr = f"greatest(lower_bound, least_bound, aggregate({selected_sites_expr}, base, (so_far, site) -> so_far + site.net))"
    bounded_children = with_columns_evaluated_once(
        children, lower_bound=F.expr(f"nvl2(odd, {bound_expr}, NULL)")
    )
    return bounded_children.filter(
        f"odd IS NULL OR lower_bound < {_PRUNING_BOUND_EXPR}"
    ).selectExpr(
        *keys,
        "nvl2(odd, NULL, plan) AS plan",
        "lower_bound",
        "slice(places, 1, n_open) || taken.place || later.place AS places",
        "n_open + size(taken) AS n_open",
        "nvl2(odd, prices, NULL) AS prices",
        "true AS is_new",
    )


def _site_selected_expr(rank_expr: str) -> str:
    """Return a SQL predicate for whether the ``site`` at zero-based rank ``rank_expr`` is in the minimum-bound set."""
    return f"{rank_expr} < if(site.net < 0, max_hubs, min_hubs)"


def _priced(branches: DataFrame) -> DataFrame:
    """Evaluate each branch's candidate set (``favoured``) and update ``plan`` if the candidate is better."""
    candidates = with_columns_evaluated_once(
        branches,
        favoured=F.expr("transform(sort_array(favoured), place -> sites[place])"),
    )
    solver_inputs = with_columns_evaluated_once(
        candidates, fixed_cost=total(F.col("favoured.fixed_cost"))
    )
    max_transport_cost = F.expr(
        f"if(least_bound < {_PRUNING_BOUND_EXPR}, plan.total_cost - fixed_cost, 0)"
    )
    solutions = with_columns_evaluated_once(
        solver_inputs,
        transport=least_transport_cost(
            "demand", "favoured.unit_costs", "capacity", max_transport_cost
        ),
    )
    candidate_plan_expr = """struct(fixed_cost + transport AS total_cost, favoured.site AS hubs,
        transport AS transport_cost, fixed_cost)"""
    return with_columns_evaluated_once(
        solutions,
        plan=F.expr(f"if(transport IS NULL, plan, least(plan, {candidate_plan_expr}))"),
    )


def _summarize_rounds(
    summaries: DataFrame, keys: list[str], stop_gap: float
) -> DataFrame:
    """Aggregate the round summaries into one row per problem. The last round may have several summaries."""
    agg_exprs = (
        "min(plan) AS plan",
        "max(least) AS least",
        "sum(n_listed) AS n_listed",
        "sum(n_priced) AS n_priced",
    )
    rounds = (
        summaries.repartition(*keys)
        .groupBy(*keys, "round_no")
        .agg(*map(F.expr, agg_exprs))
    )
    trace_expr = (
        "sort_array(collect_list(struct(round_no, least, plan.total_cost))) AS trace"
    )
    return (
        rounds.groupBy(*keys)
        .agg(*map(F.expr, (*agg_exprs, trace_expr)))
        .selectExpr(
            *keys,
            "plan",
            f"if(plan.total_cost - least > {stop_gap}D, 'feasible', 'optimal') AS status",
            "n_listed",
            # Exclude the root branch evaluated in the first round, since it is not a partial set.
            "n_priced - 1 AS n_priced",
            "size(trace) AS n_rounds",
            "transform(trace.least, bound -> least(bound, plan.total_cost)) AS lower_bounds",
            "trace.total_cost AS upper_bounds",
        )
    )
