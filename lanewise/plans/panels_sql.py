"""Independent DuckDB reference queries for testing the panel jobs."""

from __future__ import annotations

WEEKLY_TOTALS = """
SELECT network_id, unique_id, ds, sum(y) AS y, count(*) AS n_rows FROM route_panel
WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND isfinite(y) AND y >= 0 GROUP BY ALL"""

_ROUTE_STATS_SELECT = """
SELECT network_id, unique_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS active_weeks,
    sum(y) AS total_volume_m3, (last_ds - first_ds) // 7 + 1 AS span_weeks, active_weeks / span_weeks AS density,
    count(*) FILTER (ds >= (SELECT max(ds) FROM weeks) - 77) AS recent_nonzero,
    active_weeks >= 32 AND density >= 0.5 AND recent_nonzero >= 4 AS is_dense
FROM weeks GROUP BY network_id, unique_id"""


def dense_splits_sql(weekly_totals_sql: str) -> str:
    return f"""
        WITH weeks AS MATERIALIZED ({weekly_totals_sql}), dense AS (
            SELECT *, (SELECT max(ds) FROM weeks) AS latest FROM ({_ROUTE_STATS_SELECT}) WHERE is_dense
        ), grid AS (
            SELECT network_id, unique_id, latest, unnest(generate_series(first_ds, latest, INTERVAL 7 DAY))::DATE AS ds
            FROM dense
        ), labelled AS (
            SELECT network_id, unique_id, ds, coalesce(y, 0) AS y,
                if(ds >= latest - 21, 'test', if(ds >= latest - 49, 'val', 'train')) AS split_name
            FROM grid LEFT JOIN weeks USING (network_id, unique_id, ds)
        )
        SELECT * FROM labelled SEMI JOIN (
            SELECT network_id, unique_id FROM labelled GROUP BY ALL HAVING count(DISTINCT split_name) = 3
        ) USING (network_id, unique_id)"""


ROUTE_STATS = f"WITH weeks AS ({WEEKLY_TOTALS}) {_ROUTE_STATS_SELECT}"
DENSE_SPLITS = dense_splits_sql(WEEKLY_TOTALS)

SPLIT_STATS = f"""
SELECT split_name, count(*) AS n_rows, count(DISTINCT (network_id, unique_id)) AS n_series,
    avg((y = 0)::INT) AS zero_ratio
FROM ({DENSE_SPLITS}) GROUP BY split_name"""

MULTIVARIATE_WINDOWS = """
SELECT network_id, unique_id, list(ds ORDER BY ds)[:-5] AS context_ds, list(y ORDER BY ds)[:-5] AS context_y,
    list(items ORDER BY ds)[:-5] AS context_total_items,
    list(ds ORDER BY ds)[-4:] AS holdout_ds, list(y ORDER BY ds)[-4:] AS holdout_y
FROM (
    SELECT network_id, unique_id, ds, sum(y) AS y, sum(total_items)::BIGINT AS items FROM route_panel
    WHERE unique_id IS NOT NULL AND ds IS NOT NULL AND isfinite(y) AND y >= 0 GROUP BY ALL
)
GROUP BY network_id, unique_id HAVING count(*) > 4"""

SPARSE_SPLITS = f"""
SELECT network_id, unique_id, ds, y,
    if(ds >= max(ds) OVER () - 21, 'test', if(ds >= max(ds) OVER () - 49, 'val', 'train')) AS split_name
FROM ({WEEKLY_TOTALS})"""
