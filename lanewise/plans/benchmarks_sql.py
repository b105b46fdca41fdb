"""DuckDB reference queries used to test the benchmark jobs with their default models."""

from __future__ import annotations

from lanewise.plans.features_sql import WINDOW_POINTS

_TARGETS = f"""
SELECT series_id, dataset, (pos - n + horizon + 1)::INT AS step, pos, ts, y AS y_true
FROM ({WINDOW_POINTS}) WHERE is_target"""
_CONTEXTS = f"""
SELECT series_id, list(y ORDER BY pos) AS seen,
    CASE freq WHEN 'hourly' THEN 24 WHEN 'daily' THEN 7 WHEN 'monthly' THEN 12 WHEN 'quarterly' THEN 4 ELSE 1 END AS m
FROM ({WINDOW_POINTS}) WHERE NOT is_target GROUP BY series_id, freq"""
_MASE_SCALE = (
    "list_avg([abs(seen[i] - seen[i - m]) FOR i IN range(m + 1, len(seen) + 1)])"
)
_SMAPE_TERM = "if(abs(y_true) + abs(yhat) < 1e-9, 0, abs(y_true - yhat) / (abs(y_true) + abs(yhat)))"
_MEAN_METRIC_AGGS = "count(*) AS n_series, avg(mase) AS mase, avg(mae) AS mae, avg(rmse) AS rmse, avg(smape) AS smape"

DRIFT_FORECAST = f"""
SELECT series_id, step, ts, y_true, seen[-1] + step * (seen[-1] - seen[1]) / greatest(len(seen) - 1, 1) AS yhat
FROM ({_TARGETS}) JOIN ({_CONTEXTS}) USING (series_id)"""

TREND_LINE_FORECAST = f"""
SELECT series_id, step, ts, y_true, level + slope * (pos - middle) AS yhat
FROM ({_TARGETS}) JOIN (
    SELECT series_id, avg(y) AS level, avg(pos) AS middle, if(count(*) > 1, regr_slope(y, pos), 0) AS slope
    FROM ({WINDOW_POINTS}) WHERE NOT is_target GROUP BY series_id
) USING (series_id)"""

RECURSIVE_MEAN_FORECAST = f"""
WITH RECURSIVE targets AS MATERIALIZED ({_TARGETS}), rolled AS (
    SELECT series_id, 1 AS step, seen[-4:] AS recent FROM ({_CONTEXTS})
    UNION ALL
    SELECT series_id, step + 1, list_append(recent, list_avg(recent))[-4:]
    FROM rolled JOIN targets USING (series_id, step)
)
SELECT series_id, step, ts, y_true, list_avg(recent) AS yhat FROM targets JOIN rolled USING (series_id, step)"""

SERIES_METRICS = f"""
WITH steps AS (
    SELECT *, if(len(seen) < m, seen[-1], seen[(step - 1) % m - m]) AS yhat
    FROM ({_TARGETS}) JOIN (SELECT *, {_MASE_SCALE} AS scale FROM ({_CONTEXTS})) USING (series_id)
)
SELECT series_id, dataset, if(scale >= 1e-10, avg(abs(y_true - yhat)) / scale, NULL) AS mase,
    avg(abs(y_true - yhat)) AS mae, sqrt(avg((y_true - yhat) ** 2)) AS rmse, avg({_SMAPE_TERM}) AS smape
FROM steps GROUP BY series_id, dataset, scale"""

DATASET_BENCHMARK = (
    f"SELECT dataset, {_MEAN_METRIC_AGGS} FROM ({SERIES_METRICS}) GROUP BY dataset"
)

CONTEXT_HORIZON_SWEEP = f"""
WITH cuts AS (
    SELECT series_id, m, context_len, seen[-context_len:] AS seen
    FROM (SELECT *, (4 + 508 * unnest(range(50)) // 49)::INT AS context_len FROM ({_CONTEXTS}))
    WHERE len(seen) >= context_len
), steps AS (
    SELECT *, newest + step * (newest - oldest) / (context_len - 1) AS yhat
    FROM (SELECT series_id, context_len, seen[1] AS oldest, seen[-1] AS newest, {_MASE_SCALE} AS scale FROM cuts)
    JOIN ({_TARGETS}) USING (series_id)
), scores AS (
    SELECT dataset, context_len, step AS horizon, avg(abs(y_true - yhat)) OVER so_far AS mae,
        sqrt(avg((y_true - yhat) ** 2) OVER so_far) AS rmse, avg({_SMAPE_TERM}) OVER so_far AS smape,
        if(scale >= 1e-10, mae / scale, NULL) AS mase
    FROM steps WINDOW so_far AS (PARTITION BY series_id, context_len ORDER BY step)
)
SELECT dataset, context_len, horizon, {_MEAN_METRIC_AGGS} FROM scores GROUP BY dataset, context_len, horizon"""

REFORECAST_HORIZONS = f"""
WITH cuts AS (
    SELECT series_id, context_len, {_MASE_SCALE} AS scale
    FROM (
        SELECT series_id, m, context_len, seen[-context_len:] AS seen
        FROM (SELECT *, (4 + 508 * unnest(range(50)) // 49)::INT AS context_len FROM ({_CONTEXTS}))
        WHERE len(seen) >= context_len
    )
), targets AS MATERIALIZED ({_TARGETS}), steps AS (
    SELECT cuts.*, asked.step AS horizon, own.dataset, own.y_true, least(asked.step, context_len) AS stretch,
        own.pos - own.step + 1 - stretch + (own.step - 1) % stretch AS pos
    FROM cuts JOIN targets AS asked USING (series_id) JOIN targets AS own USING (series_id)
    WHERE own.step <= asked.step
), scores AS (
    SELECT dataset, context_len, horizon, avg(abs(y_true - yhat)) AS mae, sqrt(avg((y_true - yhat) ** 2)) AS rmse,
        avg({_SMAPE_TERM}) AS smape, if(scale >= 1e-10, mae / scale, NULL) AS mase
    FROM steps JOIN (SELECT series_id, pos, y AS yhat FROM ({WINDOW_POINTS})) USING (series_id, pos)
    GROUP BY series_id, dataset, context_len, horizon, scale
)
SELECT dataset, context_len, horizon, {_MEAN_METRIC_AGGS} FROM scores GROUP BY dataset, context_len, horizon"""
