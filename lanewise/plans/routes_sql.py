"""Independent DuckDB reference queries that the tests compare with the route jobs' output."""

from __future__ import annotations

from lanewise.plans.panels_sql import DENSE_SPLITS, SPARSE_SPLITS

_HISTORY = f"SELECT * FROM ({DENSE_SPLITS}) WHERE split_name != 'test'"
_ACTUALS = f"""
SELECT *, row_number() OVER (PARTITION BY network_id, unique_id ORDER BY ds)::INT AS step
FROM ({DENSE_SPLITS}) WHERE split_name = 'test'"""


def _last_season_sql(history_sql: str) -> str:
    return f"""SELECT network_id, unique_id, max(ds) AS last_ds,
        list(y ORDER BY ds)[if(count(*) < 4, -1, -4):] AS last_weeks FROM ({history_sql}) GROUP BY network_id, unique_id"""


SEASONAL_NAIVE_BACKTEST = f"""
SELECT network_id, unique_id, ds, y AS y_true, last_weeks[(step - 1) % len(last_weeks) + 1] AS yhat
FROM ({_ACTUALS}) JOIN ({_last_season_sql(_HISTORY)}) USING (network_id, unique_id)"""

SEASONAL_NAIVE_FUTURE = f"""
SELECT network_id, unique_id, week_idx, last_ds + 7 * week_idx AS ds, (week_idx - 1) // 4 + 1 AS month_idx,
    last_weeks[(week_idx - 1) % len(last_weeks) + 1] AS yhat
FROM (SELECT *, unnest(range(1, 25))::INT AS week_idx FROM ({_last_season_sql(DENSE_SPLITS)}))"""

SAMPLE_MEDIAN_FORECAST = """
SELECT network_id, unique_id, model_name, split_name, step, count(*) AS n_paths, greatest(median(value), 0) AS yhat
FROM (SELECT *, unnest(path_values) AS value, generate_subscripts(path_values, 1)::INT AS step FROM forecast_paths)
WHERE isfinite(value) GROUP BY ALL"""

SAMPLED_FORECAST_BACKTEST = f"""
SELECT network_id, unique_id, model_name, step, ds, y AS y_true, yhat
FROM ({SAMPLE_MEDIAN_FORECAST}) AS forecast JOIN ({_ACTUALS}) USING (network_id, unique_id, step)
WHERE forecast.split_name = 'test'"""

FOUR_WEEK_BLOCKS = f"""
SELECT network_id, unique_id, rank() OVER (PARTITION BY network_id, unique_id ORDER BY age DESC)::INT AS block_no,
    min(ds) AS first_ds, max(ds) AS last_ds, sum(y) AS y
FROM (
    SELECT *, (row_number() OVER (PARTITION BY network_id, unique_id ORDER BY ds DESC) - 1) // 4 AS age
    FROM ({_HISTORY})
)
GROUP BY network_id, unique_id, age HAVING count(*) = 4"""

ROUTE_MASE = f"""
WITH totals AS (
    SELECT network_id, unique_id, model_name, sum(y_true) AS y_total, sum(yhat) AS yhat_total
    FROM (
        FROM ({SAMPLED_FORECAST_BACKTEST})
        UNION ALL BY NAME SELECT *, 'seasonal_naive' AS model_name FROM ({SEASONAL_NAIVE_BACKTEST})
    ) GROUP BY ALL
), scales AS (
    SELECT network_id, unique_id, avg(change) AS naive_scale
    FROM (
        SELECT *, abs(y - lag(y) OVER (PARTITION BY network_id, unique_id ORDER BY block_no)) AS change
        FROM ({FOUR_WEEK_BLOCKS})
    ) GROUP BY ALL
)
SELECT *, if(naive_scale >= 1e-10, abs(y_total - yhat_total) / naive_scale, NULL) AS mase
FROM totals LEFT JOIN scales USING (network_id, unique_id)"""

FORECAST_KPIS = f"""
SELECT network_id, model_name, count(*) AS n, count(*) FILTER (a > 0) AS n_nonzero,
    100 * (1 - n_nonzero / n) AS zero_pct,
    100 * avg(e) / if(avg(a) = 0, 1e-5, avg(a)) AS mae_pct,
    100 * sqrt(avg(e * e)) / if(avg(a) = 0, 1e-5, avg(a)) AS rmse_pct,
    avg(term) AS smape, avg(term) FILTER (a > 0) AS smape_nonzero, avg(mase) AS mase
FROM (
    SELECT *, y_total AS a, abs(a - yhat_total) AS e, if(e = 0, 0, 200 * e / (abs(a) + abs(yhat_total))) AS term
    FROM ({ROUTE_MASE})
)
GROUP BY network_id, model_name"""

TOP_ORIGIN_ERRORS = f"""
SELECT model_name, origin,
    row_number() OVER (PARTITION BY model_name ORDER BY sum(y_true) DESC, origin)::INT AS place,
    sum(y_true) AS total_y_true, sum(yhat) AS total_yhat, count(*) AS n_rows, count(*) FILTER (y_true > 0) AS n_nonzero,
    100 * (total_yhat - total_y_true) / nullif(total_y_true, 0) AS demand_error_pct
FROM (SELECT *, split_part(unique_id, '_', 1) AS origin FROM ({SAMPLED_FORECAST_BACKTEST}))
GROUP BY model_name, origin QUALIFY place <= 20"""

POOLED_METRICS = f"""
SELECT model_name, count(*) AS n_points, avg((y_true - yhat) ** 2) AS mse,
    avg(abs(y_true - yhat) / greatest(abs(y_true), 1.17e-6)) AS mape,
    200 * avg(abs(y_true - yhat) / greatest(y_true + yhat, 1e-7)) AS smape
FROM ({SAMPLED_FORECAST_BACKTEST}) GROUP BY model_name"""

STITCHED_FORECAST = f"""
WITH backtest AS (SELECT * FROM ({SAMPLED_FORECAST_BACKTEST}) WHERE model_name = 'primary')
SELECT network_id, unique_id, ds, y, y AS pred, false AS is_forecast
FROM ({_HISTORY}) SEMI JOIN backtest USING (network_id, unique_id)
UNION ALL SELECT network_id, unique_id, ds, y_true, yhat, true FROM backtest"""


def linear_trend_sql(history_sql: str, *extra_keys: str) -> str:
    """Build SQL that fits a least-squares line per series, giving its last-date ``level`` and weekly ``slope``."""
    week_expr = "epoch(ds) / 604800"
    return f"""SELECT {", ".join(["network_id", "unique_id", *extra_keys])}, max(ds) AS last_ds,
        if(count(*) > 1, regr_slope(y, {week_expr}), 0) AS slope, avg(y) + slope * (max({week_expr}) - avg({week_expr})) AS level,
        list(y ORDER BY ds)[-4:] AS last_weeks FROM ({history_sql}) GROUP BY ALL"""


TREND_LINE_ROUTES = f"""
SELECT network_id, unique_id, split_name, week_idx, last_ds + 7 * week_idx AS ds, (week_idx - 1) // 4 + 1 AS month_idx,
    y_true, greatest(level + slope * week_idx, 0) AS yhat
FROM (
    SELECT *, step AS week_idx, y AS y_true
    FROM ({_ACTUALS}) JOIN ({linear_trend_sql(_HISTORY)}) USING (network_id, unique_id)
    UNION ALL BY NAME
    SELECT *, 'future' AS split_name, unnest(range(1, 25))::INT AS week_idx FROM ({linear_trend_sql(DENSE_SPLITS)})
)"""

ROLLING_BACKTEST = f"""
WITH weeks AS MATERIALIZED ({DENSE_SPLITS}), cut_offs AS (
    SELECT network_id, unique_id, ds AS cut_off FROM weeks WINDOW series AS (PARTITION BY network_id, unique_id)
    QUALIFY (max(ds) OVER series - ds) % 28 = 0 AND ds BETWEEN min(ds) OVER series + 21 AND max(ds) OVER series - 28
), paired AS (
    FROM weeks JOIN cut_offs USING (network_id, unique_id)
), steps AS (
    SELECT *, (ds - cut_off) // 7 AS step, unnest(['line', 'seasonal_naive']) AS model_name
    FROM paired JOIN ({linear_trend_sql("FROM paired WHERE ds <= cut_off", "cut_off")})
        USING (network_id, unique_id, cut_off)
    WHERE ds - cut_off BETWEEN 7 AND 168
), blocks AS (
    SELECT network_id, model_name, ((step - 1) // 4 + 1)::INT AS month_idx, sum(y) AS a,
        sum(if(model_name = 'line', greatest(level + slope * step, 0), last_weeks[(step - 1) % 4 + 1])) AS f
    FROM steps GROUP BY network_id, unique_id, cut_off, model_name, month_idx
)
SELECT network_id, model_name, month_idx, count(*) AS n, sum(a) AS total_y_true, sum(f) AS total_yhat,
    100 * avg(abs(a - f)) / if(avg(a) = 0, 1e-5, avg(a)) AS mae_pct,
    100 * sqrt(avg((a - f) ** 2)) / if(avg(a) = 0, 1e-5, avg(a)) AS rmse_pct
FROM blocks GROUP BY network_id, model_name, month_idx"""

SPARSE_ROUTE_BACKTEST = f"""
WITH weeks AS MATERIALIZED (SELECT *, ds - DATE '2018-01-01' AS day FROM ({SPARSE_SPLITS})), lines AS (
    SELECT network_id, unique_id, avg(y) AS level, avg(day) AS middle, if(count(*) > 1, regr_slope(y, day), 0) AS slope
    FROM weeks WHERE split_name != 'test' GROUP BY ALL
)
SELECT network_id, unique_id, ds, row_number() OVER (PARTITION BY network_id, unique_id ORDER BY ds)::INT AS step,
    y AS y_true, greatest(level + slope * (day - middle), 0) AS yhat
FROM weeks JOIN lines USING (network_id, unique_id) WHERE split_name = 'test'"""
