"""Independent DuckDB reference queries for testing the hub jobs' inputs and cost bounds."""

from __future__ import annotations

from lanewise.plans.orders_sql import REGION_NODES, great_circle_km
from lanewise.plans.routes_sql import SAMPLE_MEDIAN_FORECAST

_PLANNING_FORECAST_FILTER = r"model_name = 'primary' AND split_name = 'future' AND regexp_full_match(unique_id, '\d\d_\d\d')"

PERIOD_DEMAND = f"""
SELECT network_id, (step - 1) // 4 + 1 AS month_idx, unique_id[4:5] AS destination, sum(yhat) AS demand
FROM ({SAMPLE_MEDIAN_FORECAST}) WHERE {_PLANNING_FORECAST_FILTER} GROUP BY ALL"""

SHIPPING_COST_MATRIX = f"""
WITH centres AS ({REGION_NODES})
SELECT network_id, site, destination, coalesce({great_circle_km("a", "b")}, 1e9) AS distance_km,
    6 * distance_km AS unit_cost, 500::DOUBLE AS fixed_cost
FROM (SELECT DISTINCT network_id, unique_id[1:2] AS site FROM forecast_paths WHERE {_PLANNING_FORECAST_FILTER})
JOIN (SELECT DISTINCT network_id, unique_id[4:5] AS destination FROM forecast_paths WHERE {_PLANNING_FORECAST_FILTER}) USING (network_id)
LEFT JOIN centres AS a ON a.region_id = site
LEFT JOIN centres AS b ON b.region_id = destination"""

HUB_CAPACITY = f"""
SELECT network_id, month_idx, sum(demand) AS total_demand,
    greatest(5, ceil(total_demand / 4 * 1.1 * 1000) / 1000) AS capacity
FROM ({PERIOD_DEMAND}) GROUP BY network_id, month_idx HAVING total_demand > 0"""

HUB_SET_BOUNDS = f"""
WITH RECURSIVE costs AS MATERIALIZED ({SHIPPING_COST_MATRIX}), sites AS (SELECT DISTINCT network_id, site FROM costs),
hub_sets AS (
    SELECT network_id, [site] AS hubs FROM sites
    UNION ALL
    SELECT network_id, list_append(hubs, site) FROM hub_sets JOIN sites USING (network_id)
    WHERE site > hubs[-1] AND len(hubs) < 4
), nearest AS (
    SELECT network_id, hubs, destination, min(unit_cost) AS unit_cost
    FROM (SELECT *, unnest(hubs) AS site FROM hub_sets) JOIN costs USING (network_id, site) GROUP BY ALL
)
SELECT network_id, month_idx, array_to_string(hubs, ',') AS hub_set, len(hubs)::INT AS n_hubs,
    500 * len(hubs) + sum(demand * unit_cost) AS lower_bound
FROM nearest JOIN ({PERIOD_DEMAND}) USING (network_id, destination) JOIN ({HUB_CAPACITY}) USING (network_id, month_idx)
WHERE len(hubs) * capacity >= total_demand GROUP BY network_id, month_idx, hubs"""
