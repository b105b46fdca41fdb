"""DuckDB reference queries for testing the recipe jobs' output, excluding random noise."""

from __future__ import annotations

from lanewise.plans.features_sql import timestamp_at_sql

_SEASONAL_COMPONENTS = (
    ("minute", "minute(ts)", 60),
    ("h", "hour(ts)", 24),
    ("a", "month(ts)", 12),
    ("m", "day(ts)", 30.5),
    ("w", "(isodow(ts) - 1)", 7),
)
_SEASONALITY_EXPR = " * ".join(
    f"""(1 + coalesce(scale_config.{name} * list_sum([
        wave.sin_coef * sin(2 * pi() * wave.n * {time_expr} / {period})
            + wave.cos_coef * cos(2 * pi() * wave.n * {time_expr} / {period})
        FOR wave IN harmonics IF wave.component = '{name}']), 0))"""
    for name, time_expr, period in _SEASONAL_COMPONENTS
)

RECIPE_COMPONENTS = f"""
WITH grid AS (
    SELECT *, {timestamp_at_sql("pos")} AS ts, date_diff('minute', start_ts, ts) // 1440 AS d
    FROM (SELECT *, unnest(range(n_points))::INT AS pos FROM series_recipes)
), spanned AS (SELECT *, max(d) OVER (PARTITION BY recipe_id) AS span FROM grid)
SELECT recipe_id, pos, ts,
    (scale_config.base + coalesce(scale_config.linear, 0) * (d - coalesce(offset_config.linear, 0) * span))
        * coalesce(scale_config.exp, 1) ** (d - coalesce(offset_config.exp, 0) * span) AS trend,
    {_SEASONALITY_EXPR} AS season
FROM spanned"""

NOISELESS_CORPUS = f"""
WITH own AS (
    SELECT *, CASE form WHEN 'product' THEN trend * season WHEN 'sum' THEN trend + season ELSE season END AS value,
        1 / (1 + 9 ** (-(pos + 1 - n_points / 2) / (0.3 * n_points))) AS share
    FROM ({RECIPE_COMPONENTS}) JOIN series_recipes USING (recipe_id)
)
SELECT own.recipe_id, own.pos, own.freq, own.ts,
    coalesce(own.share * own.value + (1 - own.share) * other.value, own.value) AS y
FROM own LEFT JOIN own AS other
    ON other.recipe_id = own.blend_id AND other.n_points = own.n_points AND other.pos = own.pos"""
