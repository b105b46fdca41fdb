"""Independent DuckDB reference queries used to test the feature jobs."""

from __future__ import annotations


def timestamp_at_sql(position: str) -> str:
    return f"""start_ts + ({position})::INT * CASE freq
        WHEN 'minute' THEN INTERVAL 1 MINUTE WHEN 'hourly' THEN INTERVAL 1 HOUR WHEN 'daily' THEN INTERVAL 1 DAY
        WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH WHEN 'quarterly' THEN INTERVAL 3 MONTH
        WHEN 'yearly' THEN INTERVAL 1 YEAR END"""


_POINTS = f"""
SELECT * EXCLUDE (value), {timestamp_at_sql("pos")} AS ts, if(isfinite(value), value, NULL) AS y
FROM (
    SELECT * EXCLUDE (target_values), len(target_values) AS n, unnest(target_values) AS value,
        generate_subscripts(target_values, 1)::INT - 1 AS pos
    FROM series_records
)"""
_RECENT_POINTS = f"""
SELECT *, pos >= n - horizon AS is_target, (pos - greatest(n - horizon - 512, 0))::INT AS window_pos
FROM ({_POINTS}) WHERE window_pos >= 0"""

WINDOW_POINTS = f"""
SELECT * FROM ({_RECENT_POINTS}) WHERE n > horizon QUALIFY bool_and(y IS NOT NULL) OVER (PARTITION BY series_id)"""

RECORDS_AS_PANEL = f"SELECT series_id, dataset, item_id, pos, ts, y FROM ({_POINTS})"
STORED_BENCHMARK_SERIES = (
    f"SELECT series_id, dataset, window_pos AS pos, ts, y FROM ({_RECENT_POINTS})"
)

LEFT_PADDED_SERIES = f"""
WITH widths AS (
    SELECT series_id, len(target_values) AS n,
        least(512::BIGINT + horizon, max(n) OVER (PARTITION BY dataset)) AS width
    FROM series_records
), slots AS (SELECT *, unnest(range(width))::INT AS slot FROM widths)
SELECT slots.series_id, slot, ts, if(pos IS NULL, 0, y) AS y, pos IS NULL AS is_pad
FROM slots LEFT JOIN ({_POINTS}) AS points ON points.series_id = slots.series_id AND pos = slot + slots.n - width"""

HOLDOUT_WINDOWS = f"""
SELECT series_id, dataset, min(ts) AS context_start, min(ts) FILTER (is_target) AS holdout_start,
    list(y ORDER BY pos) FILTER (NOT is_target) AS context_values,
    list(y ORDER BY pos) FILTER (is_target) AS holdout_values
FROM ({WINDOW_POINTS}) GROUP BY ALL"""

MIN_MAX_SCALED = f"""
SELECT series_id, pos, is_target, center, spread, (y - center) / spread AS scaled, y AS restored
FROM ({WINDOW_POINTS}) JOIN (
    SELECT series_id, min(y) - 0.001 AS center, max(y) - min(y) + 0.002 AS spread
    FROM ({WINDOW_POINTS}) WHERE NOT is_target GROUP BY ALL
) USING (series_id)"""

ROBUST_SCALED = f"""
SELECT series_id, pos, is_target, center, spread, coalesce((y - center) / spread, 0) AS scaled
FROM ({_RECENT_POINTS}) JOIN (
    SELECT series_id, list(y ORDER BY y)[(count(*) + 1) // 2] AS center,
        quantile_cont(y, 0.75) - quantile_cont(y, 0.25) + 0.001 AS spread
    FROM ({_RECENT_POINTS}) WHERE NOT is_target AND y IS NOT NULL GROUP BY series_id
) USING (series_id)"""

MEAN_TO_DATE_LABELS = f"""
SELECT series_id, (row_number() OVER so_far)::INT AS step, y AS point_label, avg(y) OVER so_far AS mean_label
FROM ({WINDOW_POINTS}) WHERE is_target WINDOW so_far AS (PARTITION BY series_id ORDER BY pos)"""

CALENDAR_FEATURES = f"""
SELECT series_id, pos, ts, year(ts)::INT AS cal_year, month(ts)::INT AS cal_month, day(ts)::INT AS cal_day,
    isodow(ts)::INT AS day_of_week, dayofyear(ts)::INT AS day_of_year, hour(ts)::INT AS cal_hour,
    minute(ts)::INT AS cal_minute
FROM ({_POINTS})"""

_CYCLIC_FEATURE_SPECS = (
    ("minute(ts)", 60, 4),
    ("hour(ts)", 24, 6),
    ("least(greatest(latest_year - year(ts), 0), 10)", 10, 4),
    ("month(ts)", 12, 4),
    ("day(ts)", 31, 6),
    ("isodow(ts)", 7, 4),
)
_CYCLIC_FEATURE_EXPRS = ", ".join(
    f"{trig_func}(pi() / {period} * {2**exponent} * ({field_expr} - 1))"
    for field_expr, period, n_frequencies in _CYCLIC_FEATURE_SPECS
    for trig_func in ("sin", "cos")
    for exponent in range(n_frequencies)
)

CYCLIC_FEATURES = f"""
SELECT series_id, pos, [{_CYCLIC_FEATURE_EXPRS}] AS features
FROM (
    SELECT *, max(year(ts)) FILTER (NOT is_target) OVER (PARTITION BY series_id) AS latest_year FROM ({WINDOW_POINTS})
)"""

POSITION_FEATURES = f"""
SELECT series_id, pos, window_pos,
    flatten([[sin(angle), cos(angle)] FOR angle IN [window_pos * 10000 ** (-i / 18) FOR i IN range(18)]]) AS features
FROM ({WINDOW_POINTS})"""
