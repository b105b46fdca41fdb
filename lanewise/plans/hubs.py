"""Jobs that build monthly hub plans for each network from route volume forecasts."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.forecasting import Forecaster
from lanewise.forecasting.training import learned_forecast
from lanewise.functions.arrays import total
from lanewise.functions.calendar import WEEKS_PER_MONTH
from lanewise.functions.numbers import percent_difference
from lanewise.operators.hub_flows import flows_by_destination, flows_by_lane, with_flows
from lanewise.operators.hub_inputs import (
    PlanningConfig,
    Scenarios,
    top_sites_by_route_count,
    monthly_demand,
    monthly_totals,
    network_keys,
    build_planning_problems,
    problem_keys,
    shipping_costs,
    with_capacity,
)
from lanewise.operators.hub_search import HubSearch, SearchBudget
from lanewise.operators.paths import point_forecasts
from lanewise.operators.windows import route_steps
from lanewise.plans.orders import read_region_centres
from lanewise.plans.routes import FUTURE_WEEKS, backtest_external_models, read_windows
from lanewise.runtime import materialize, resolve_output_folder, run_concurrently
from lanewise.sources.sinks import write_csv
from lanewise.sources.tables import read_table

__all__ = [
    "allocate_demand",
    "backtest_hub_plans",
    "compare_plans",
    "hub_capacity",
    "hub_limit_sweep",
    "hub_plan_flows",
    "hub_set_bounds",
    "panel_to_hub_plan",
    "period_demand",
    "plan_hub_scenarios",
    "plan_hubs",
    "plan_hubs_budgeted",
    "shipping_cost_matrix",
    "size_hub_network",
]

PLANNING_MODEL = "primary"
SCENARIOS = MappingProxyType(
    {
        "base": PlanningConfig(),
        "cheap_freight": PlanningConfig(rate=2),
        "large_hubs": PlanningConfig(opening_cost=5000, least_capacity=50),
        "three_hubs": PlanningConfig(max_hubs=3, slack=1.6),
    }
)
_MONTH_KEYS = ["network_id", "month_idx"]
_PLAN_COLUMNS = [
    "status",
    "capacity",
    "opened_hubs",
    "n_hubs",
    "transport_cost",
    "fixed_cost",
    "total_cost",
]


def _read_future_sample_paths(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    paths = read_table(spark, data_dir, "forecast_paths")
    return paths.filter(
        (paths.model_name == model_name) & (paths.split_name == "future")
    )


def period_demand(
    spark: SparkSession, data_dir: str, model_name: str = PLANNING_MODEL
) -> DataFrame:
    """Aggregate a model's route forecasts into demand per destination and four-week month."""
    return monthly_demand(
        point_forecasts(_read_future_sample_paths(spark, data_dir, model_name))
    )


def shipping_cost_matrix(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Return the shipping cost from each candidate site to each destination, per network."""
    return shipping_costs(
        _read_future_sample_paths(spark, data_dir, model_name),
        read_region_centres(spark, data_dir),
        planning,
    )


def hub_capacity(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Compute the per-hub capacity needed to cover each month's total demand, including slack."""
    months = with_capacity(
        monthly_totals(period_demand(spark, data_dir, model_name)), planning
    )
    return months.select(*_MONTH_KEYS, "total_demand", "capacity")


def read_planning_problems(
    spark: SparkSession,
    data_dir: str,
    planning: Scenarios = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Build one planning problem per network, month and scenario from the tables in ``data_dir``."""
    costs = shipping_costs(
        _read_future_sample_paths(spark, data_dir, model_name),
        read_region_centres(spark, data_dir),
        planning,
    )
    return build_planning_problems(
        with_capacity(
            monthly_totals(period_demand(spark, data_dir, model_name)), planning
        ),
        costs,
    )


def hub_set_bounds(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """List every hub set with enough capacity for a month's demand, with a lower bound on its cost."""
    hub_sets = HubSearch(
        read_planning_problems(spark, data_dir, planning, model_name)
    ).hub_sets()
    return hub_sets.selectExpr(
        *_MONTH_KEYS,
        "array_join(hubs, ',') AS hub_set",
        "size(hubs) AS n_hubs",
        "lower_bound",
    )


def allocate_demand(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Allocate monthly demand to each network's top origins by route count, minimising cost subject to capacity."""
    hubs = top_sites_by_route_count(
        _read_future_sample_paths(spark, data_dir, model_name), planning.max_hubs
    )
    return flows_by_lane(
        with_flows(read_planning_problems(spark, data_dir, planning, model_name), hubs)
    ).drop("max_hubs")


def plan_hubs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Compute and write the exact minimum-cost hub plan for each network and month."""
    solutions = HubSearch(
        read_planning_problems(spark, data_dir, planning, model_name)
    ).optimal_plans()
    plans = materialize(solutions.select(*_MONTH_KEYS, *_PLAN_COLUMNS))
    write_csv(plans, resolve_output_folder(spark, output_dir), "hub_plans")
    return plans


def plan_hub_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Mapping[str, PlanningConfig] = SCENARIOS,
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Solve every network, month and scenario in one search, and write the plans with their scenario settings."""
    solutions = HubSearch(
        read_planning_problems(spark, data_dir, scenarios, model_name)
    ).optimal_plans()
    plans = materialize(solutions.select("scenario", *_MONTH_KEYS, *_PLAN_COLUMNS))
    scenario_cases = (
        F.when(plans.scenario == name, F.struct(*config.columns()))
        for name, config in scenarios.items()
    )
    settings = F.coalesce(*scenario_cases)
    write_csv(
        plans.select("*", F.inline(F.array(settings))),
        resolve_output_folder(spark, output_dir),
        "scenario_plans",
    )
    return plans


def plan_hubs_budgeted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
    budget: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Run a budgeted hub search and write the plans with the proven cost bounds from each round."""
    solutions = HubSearch(
        read_planning_problems(spark, data_dir, planning, model_name)
    ).budgeted_plans(budget)
    columns = [
        "capacity",
        "status",
        "opened_hubs",
        "total_cost",
        "n_rounds",
        "lower_bounds",
        "upper_bounds",
    ]
    plans = solutions.selectExpr(
        *_MONTH_KEYS, "total_cost IS NOT NULL AS solvable", *columns
    )
    write_csv(plans, resolve_output_folder(spark, output_dir), "budgeted_hub_plans")
    return plans


def hub_plan_flows(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Return the hubs serving each destination and the volumes they ship, for every optimal plan."""
    problems = read_planning_problems(spark, data_dir, planning, model_name)
    plans = (
        HubSearch(problems)
        .optimal_plans()
        .selectExpr(*problem_keys(problems), "opened_hubs AS hubs", "total_cost")
    )
    flows = flows_by_destination(with_flows(problems, plans))
    return flows.select(
        *_MONTH_KEYS, "destination", "demand", "hubs", "volumes", "total_cost"
    )


def backtest_hub_plans(
    spark: SparkSession, data_dir: str, planning: PlanningConfig = PlanningConfig()
) -> DataFrame:
    """Compute each model's regret on the test weeks: the realised cost of its hub plan minus the hindsight optimum.

    Forecast and actual demand are encoded as months 1 and 2, so both are solved in a single search.
    """
    backtest = materialize(
        backtest_external_models(spark, data_dir)[0].withColumnRenamed(
            "model_name", "forecast_by"
        )
    )
    keys = network_keys(backtest)
    stacked = backtest.selectExpr(
        *keys,
        "unique_id",
        f"stack(2, 1, yhat, {WEEKS_PER_MONTH + 1}, y_true) AS (step, yhat)",
    )
    months = with_capacity(
        monthly_totals(monthly_demand(stacked)), planning, decimals=6
    )
    problems = build_planning_problems(
        months, shipping_costs(backtest, read_region_centres(spark, data_dir), planning)
    )
    plans = materialize(HubSearch(problems).optimal_plans())
    forecast_plans = plans.filter("month_idx = 1").selectExpr(
        *keys,
        "total_demand AS forecast_total",
        "opened_hubs AS hubs",
        "total_cost AS planned_cost",
        "fixed_cost",
    )
    hindsight_costs = plans.filter("month_idx = 2").selectExpr(
        *keys, "total_demand AS actual_total", "total_cost AS hindsight_cost"
    )
    actual_flows = with_flows(problems.filter("month_idx = 2"), forecast_plans)
    realised_costs = actual_flows.selectExpr(
        *keys, "fixed_cost + transport_cost AS realised_cost"
    )
    cost_exprs = (
        "planned_cost",
        "hindsight_cost",
        "realised_cost",
        "realised_cost - hindsight_cost AS regret",
    )
    comparison = forecast_plans.join(hindsight_costs, keys).join(
        realised_costs, keys, "left"
    )
    return comparison.selectExpr(
        "network_id",
        "forecast_by AS model_name",
        "forecast_total",
        "actual_total",
        "hubs AS opened_hubs",
        *cost_exprs,
    )


def compare_plans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
    budget: SearchBudget = SearchBudget(),
) -> DataFrame:
    """Compare the exact and budgeted plans, and write both with their optimality gap.

    The solvers run sequentially; ``seconds`` is each solver's total runtime across all problems.
    """
    search = HubSearch(read_planning_problems(spark, data_dir, planning, model_name))

    def run_timed(solver: str, solve: Callable[[], DataFrame]) -> DataFrame:
        start_time = time.perf_counter()
        plans = materialize(
            solve().select(*_MONTH_KEYS, F.lit(solver).alias("solver"), *_PLAN_COLUMNS)
        )
        return plans.withColumn("seconds", F.lit(time.perf_counter() - start_time))

    exact = run_timed("exact", search.optimal_plans)
    budgeted = run_timed("budgeted", partial(search.budgeted_plans, budget))
    optimum = exact.selectExpr(
        *_MONTH_KEYS, "n_hubs AS exact_hubs", "total_cost AS exact_cost"
    )
    comparison = exact.unionByName(budgeted).join(optimum, _MONTH_KEYS)
    comparison = comparison.withColumn(
        "gap_pct", percent_difference(F.col("total_cost"), F.col("exact_cost"))
    )
    decimals = {
        "transport_cost": 2,
        "fixed_cost": 2,
        "total_cost": 2,
        "seconds": 1,
        "gap_pct": 4,
    }
    folder = resolve_output_folder(spark, output_dir)
    write_csv(
        comparison.drop("exact_hubs", "exact_cost"),
        folder,
        "plan_comparison",
        decimals=decimals,
    )
    return comparison.filter("solver = 'budgeted'").selectExpr(
        *optimum.columns,
        "n_hubs AS budgeted_hubs",
        "total_cost AS budgeted_cost",
        "gap_pct",
    )


def hub_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Compute the minimum monthly cost for each hub limit from 1 to ``planning.max_hubs`` in a single search."""
    scenarios = {
        str(limit): replace(planning, max_hubs=limit)
        for limit in range(1, planning.max_hubs + 1)
    }
    plans = HubSearch(
        read_planning_problems(spark, data_dir, scenarios, model_name)
    ).optimal_plans()
    return plans.select(*_MONTH_KEYS, "max_hubs", "capacity", "total_cost")


def size_hub_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hub_limit: int | None = None,
    planning: PlanningConfig = PlanningConfig(),
    model_name: str = PLANNING_MODEL,
) -> DataFrame:
    """Find the optimal hub count per network and month, optionally capped at ``hub_limit``, and write the plans.

    Hub capacity is still derived from ``planning``, and ``hub_volumes`` holds the volume shipped by each hub.
    ``four_hub_cost`` is the minimum cost under ``planning.max_hubs``, which defaults to four.
    """
    if hub_limit is not None and hub_limit < 1:
        raise ValueError("A plan needs at least one hub")
    baseline_problems = read_planning_problems(spark, data_dir, planning, model_name)
    problems = baseline_problems.withColumn(
        "max_hubs", F.least(F.size("sites"), F.lit(hub_limit)).cast("int")
    )
    solutions, baseline_solutions = run_concurrently(
        spark,
        *(
            lambda df=df: materialize(HubSearch(df).optimal_plans())
            for df in (problems, baseline_problems)
        ),
    )
    flows = with_flows(
        problems, solutions.selectExpr(*_MONTH_KEYS, "opened_hubs AS hubs")
    )
    joined = (
        solutions.join(
            problems.selectExpr(*_MONTH_KEYS, "size(sites) AS n_sites"), _MONTH_KEYS
        )
        .join(
            flows.select(
                *_MONTH_KEYS, F.transform("flows", total).alias("hub_volumes")
            ),
            _MONTH_KEYS,
            "left",
        )
        .join(
            baseline_solutions.selectExpr(*_MONTH_KEYS, "total_cost AS four_hub_cost"),
            _MONTH_KEYS,
        )
    )
    hub_columns = ("opened_hubs", "hub_volumes", "n_hubs")
    cost_columns = ("transport_cost", "fixed_cost", "total_cost")
    plans = materialize(
        joined.select(
            *_MONTH_KEYS,
            "n_sites",
            "capacity",
            "status",
            *hub_columns,
            *cost_columns,
            "four_hub_cost",
        )
    )
    write_csv(plans, resolve_output_folder(spark, output_dir), "sized_hub_plans")
    return plans


def panel_to_hub_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecaster: Forecaster = learned_forecast,
    planning: PlanningConfig = PlanningConfig(),
) -> DataFrame:
    """Plan each network's hubs by forecasting its dense routes instead of reading external sample paths."""
    weekly_forecasts = route_steps(
        forecaster(materialize(read_windows(spark, data_dir, FUTURE_WEEKS)))
    )
    forecasts = materialize(
        weekly_forecasts.select("network_id", "unique_id", "step", "yhat")
    )
    plans = materialize(
        solve_hub_plans(
            forecasts, read_region_centres(spark, data_dir), planning
        ).select(*_MONTH_KEYS, *_PLAN_COLUMNS)
    )
    write_csv(plans, resolve_output_folder(spark, output_dir), "hub_plans")
    return plans


def solve_hub_plans(
    forecasts: DataFrame,
    centres: DataFrame,
    planning: PlanningConfig = PlanningConfig(),
) -> DataFrame:
    """Return optimal hub plans for ``yhat`` forecasts keyed by ``network_id``, ``unique_id`` and weekly ``step``."""
    months = with_capacity(monthly_totals(monthly_demand(forecasts)), planning)
    return HubSearch(
        build_planning_problems(months, shipping_costs(forecasts, centres, planning))
    ).optimal_plans()
