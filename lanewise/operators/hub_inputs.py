"""Hub planning inputs: monthly demand, shipping costs and hub capacity per network.

Sites and destinations are two-digit regions, so a network has at most 100 of each. This bounds
the size of every array and cost matrix here, regardless of the number of routes, paths or orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.calendar import month_index
from lanewise.functions.geo import destination_of, is_route_key, origin_of
from lanewise.operators.freight import DEFAULT_RATE
from lanewise.operators.regions import with_distance
from lanewise.runtime import materialize

# Penalty distance for regions without a centroid, so plans use those lanes only as a last resort.
UNKNOWN_DISTANCE_KM = 1e9


@dataclass(frozen=True)
class PlanningConfig:
    """Cost parameters and limits on hub count and capacity.

    Hubs are sized so that ``max_hubs`` of them cover the demand times ``slack``, with a minimum of
    ``least_capacity`` each. ``rate`` is per kilometre and cubic metre. If it is unset, jobs that read
    orders estimate it from their freight charges, and other jobs use the default.
    """

    rate: float | None = None
    opening_cost: float = 500.0
    max_hubs: int = 4
    least_capacity: float = 5.0
    slack: float = 1.1

    def __post_init__(self) -> None:
        if (
            self.max_hubs < 1
            or min(self.rate or 0, self.opening_cost, self.least_capacity, self.slack)
            < 0
        ):
            raise ValueError(
                f"A plan needs at least one hub, and no setting may be negative: {self}"
            )

    def columns(self) -> list[Column]:
        values = asdict(self) | {
            "rate": DEFAULT_RATE if self.rate is None else self.rate
        }
        return [
            F.lit(value if name == "max_hubs" else float(value)).alias(name)
            for name, value in values.items()
        ]


# A single config, or a mapping from scenario name to config.
Scenarios = PlanningConfig | Mapping[str, PlanningConfig]


def network_keys(df: DataFrame) -> list[str]:
    """Return the key columns of a network, which may be planned once per forecast model and scenario."""
    return [
        name for name in ("scenario", "network_id", "forecast_by") if name in df.columns
    ]


def problem_keys(df: DataFrame) -> list[str]:
    return [
        *network_keys(df),
        *(name for name in ("month_idx", "max_hubs") if name in df.columns),
    ]


def _with_settings(df: DataFrame, scenarios: Scenarios) -> DataFrame:
    if isinstance(scenarios, PlanningConfig):
        return df.select("*", *scenarios.columns())
    if not scenarios:
        raise ValueError("There is no scenario to plan")
    scenario_structs = (
        F.struct(F.lit(name).alias("scenario"), *config.columns())
        for name, config in scenarios.items()
    )
    return df.select("*", F.inline(F.array(*scenario_structs)))


def filter_region_routes(routes: DataFrame) -> DataFrame:
    """Keep the rows whose ``unique_id`` encodes an origin and a destination region."""
    return routes.filter(is_route_key(F.col("unique_id")))


def monthly_demand(forecasts: DataFrame) -> DataFrame:
    """Sum route forecasts over origins and steps to get monthly ``demand`` per destination."""
    month = month_index(F.col("step")).alias("month_idx")
    destination = destination_of(F.col("unique_id")).alias("destination")
    grouped_forecasts = filter_region_routes(forecasts).groupBy(
        *network_keys(forecasts), month, destination
    )
    return grouped_forecasts.agg(F.sum("yhat").alias("demand"))


def network_nodes(routes: DataFrame) -> DataFrame:
    """Collect each network's candidate ``sites`` (its route origins) and ``destinations``."""
    route_key = F.col("unique_id")
    node_aggs = (
        F.collect_set(origin_of(route_key)).alias("sites"),
        F.collect_set(destination_of(route_key)).alias("destinations"),
    )
    return filter_region_routes(routes).groupBy(*network_keys(routes)).agg(*node_aggs)


def shipping_costs(
    routes: DataFrame, centroids: DataFrame, scenarios: Scenarios = PlanningConfig()
) -> DataFrame:
    """Compute the ``unit_cost`` per cubic metre for every site-destination pair in each network."""
    keys = network_keys(routes)
    sites = network_nodes(routes).selectExpr(
        *keys, "explode(sites) AS site", "destinations"
    )
    lanes = sites.selectExpr(*keys, "site", "explode(destinations) AS destination")
    lanes_with_distance = with_distance(lanes, centroids, "site", "destination").fillna(
        {"distance_km": UNKNOWN_DISTANCE_KM}
    )
    scenario_lanes = _with_settings(lanes_with_distance, scenarios)
    cost_exprs = ("rate * distance_km AS unit_cost", "opening_cost AS fixed_cost")
    return scenario_lanes.selectExpr(
        *network_keys(scenario_lanes), "site", "destination", "distance_km", *cost_exprs
    )


def monthly_totals(demand: DataFrame) -> DataFrame:
    """Compute ``total_demand`` and a ``by_destination`` demand map for each month with any positive demand.

    The total is summed in destination order, because rounding the capacity up amplifies floating-point differences.
    """
    monthly_df = demand.groupBy(*problem_keys(demand)).agg(
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(destination, demand)))) AS by_destination"
        ),
        F.expr("max(demand) AS largest"),
    )
    return monthly_df.filter("largest > 0").selectExpr(
        "* EXCEPT (largest)",
        "aggregate(map_values(by_destination), 0D, (so_far, demand) -> so_far + demand) AS total_demand",
    )


def with_capacity(
    totals: DataFrame,
    scenarios: Scenarios = PlanningConfig(),
    decimals: int | None = None,
) -> DataFrame:
    """Add each month's ``max_hubs`` limit and per-hub ``capacity``, rounded up to whole litres.

    If ``decimals`` is set, litres are first rounded to that precision so floating-point error does not add a litre.
    """
    litres_expr = "total_demand / max_hubs * slack * 1000"
    required_litres_expr = (
        litres_expr if decimals is None else f"round({litres_expr}, {decimals})"
    )
    capacity_expr = (
        f"greatest(least_capacity, ceil({required_litres_expr}) / 1000) AS capacity"
    )
    return _with_settings(totals, scenarios).selectExpr("*", capacity_expr)


def build_planning_problems(monthly_df: DataFrame, costs: DataFrame) -> DataFrame:
    """Build a self-contained planning problem from each ``with_capacity`` row and materialize the result.

    ``demand`` and the ``unit_costs`` of each entry in ``sites`` are index-aligned with ``destinations``.
    ``costs`` must contain every site-destination pair of each network.
    """
    keys = network_keys(costs)
    sites = costs.groupBy(*keys, "site").agg(
        F.expr("max(fixed_cost) AS fixed_cost"),
        F.expr("sort_array(collect_list(struct(destination, unit_cost))) AS lanes"),
    )
    networks = sites.groupBy(*keys).agg(
        F.expr("first(lanes.destination) AS destinations"),
        F.expr(
            "sort_array(collect_list(struct(site, fixed_cost, lanes.unit_cost AS unit_costs))) AS sites"
        ),
    )
    problems = monthly_df.join(networks, keys).selectExpr(
        *problem_keys(monthly_df),
        "total_demand",
        "capacity",
        "destinations",
        "transform(destinations, destination -> coalesce(by_destination[destination], 0D)) AS demand",
        "sites",
    )
    return materialize(problems)


def top_sites_by_route_count(routes: DataFrame, top_n: int) -> DataFrame:
    """Select the ``top_n`` sites with the most distinct outbound routes as each network's ``hubs``."""
    route_counts = (
        filter_region_routes(routes)
        .groupBy("network_id", origin_of(F.col("unique_id")).alias("site"))
        .agg(F.expr("size(collect_set(unique_id)) AS n_routes"))
    )
    site_rank = F.row_number().over(
        Window.partitionBy("network_id").orderBy(F.desc("n_routes"), "site")
    )
    top_sites = route_counts.withColumn("place", site_rank).filter(f"place <= {top_n}")
    return top_sites.groupBy("network_id").agg(
        F.expr("sort_array(collect_list(site)) AS hubs")
    )
