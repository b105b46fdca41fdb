"""Synthetic training series generated from recipes: trend, seasonal harmonics, optional blending and noise."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.calendar import time_at
from lanewise.functions.draws import DEFAULT_SEED, Draws
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.ordering import expand_chunks, split_into_chunks
from lanewise.runtime import estimate_task_count


class Season(NamedTuple):
    """A seasonal component's calendar field, maximum field value and period."""

    field: str
    greatest: int
    period: float


SEASONS = {
    "minute": Season("minute", 59, 60),
    "h": Season("hour", 23, 24),
    "a": Season("month", 12, 12),
    "m": Season("dayofmonth", 31, 30.5),
    "w": Season("weekday", 6, 7),
}
# SQL expressions for the recipe settings, with defaults for nulls where applicable.
_SETTING_EXPRS = {
    "freq": "freq",
    "start": "start_ts",
    "form": "form",
    "base": "coalesce(scale_config.base, 0)",
    "slope": "coalesce(scale_config.linear, 0)",
    "growth": "coalesce(scale_config.exp, 1)",
    "slope_shift": "coalesce(offset_config.linear, 0)",
    "growth_shift": "coalesce(offset_config.exp, 0)",
    "amplitudes": f"array({', '.join(f'scale_config.{name}' for name in SEASONS)})",
    "harmonics": "harmonics",
}


def _aliased_settings(role: str) -> list[str]:
    """Alias each setting as ``<role>_<setting>`` to avoid column name collisions when joining two recipes."""
    return [f"{expr} AS {role}_{name}" for name, expr in _SETTING_EXPRS.items()]


def _season_tables(role: str) -> str:
    """Build SQL for a lookup table of seasonal factors per component, null for components with no effect.

    Tables are indexed by calendar field value, so harmonics are summed once per value rather than once
    per point. Each sine and cosine pair is first combined into a single phase-shifted sine.
    """
    components = ", ".join(
        f"""struct({role}_amplitudes[{index}] AS amplitude, {season.greatest} AS greatest,
            transform(filter({role}_harmonics, wave -> wave.component = '{name}'), wave -> struct(
                hypot(wave.sin_coef, wave.cos_coef) AS height,
                2 * pi() * wave.n / {season.period}D AS pace,
                atan2(wave.cos_coef, wave.sin_coef) AS shift)) AS waves)"""
        for index, (name, season) in enumerate(SEASONS.items())
    )
    return f"""transform(array({components}), part -> if(part.amplitude != 0 AND size(part.waves) > 0,
        transform(sequence(0, part.greatest), x -> 1 + part.amplitude * aggregate(part.waves, 0D,
            (so_far, wave) -> so_far + wave.height * sin(wave.pace * x + wave.shift))), NULL))"""


def _recipe_timestamp(role: str, position: str) -> Column:
    return time_at(F.col(f"{role}_start"), F.col(f"{role}_freq"), F.expr(position))


def _with_constants(recipes: DataFrame, role: str) -> DataFrame:
    """Add per-recipe constants: the end timestamp, span in whole days and seasonal lookup tables."""
    return recipes.withColumn(
        f"{role}_end", _recipe_timestamp(role, "n_points - 1")
    ).selectExpr(
        "*",
        f"extract(DAY FROM {role}_end - {role}_start) AS {role}_span",
        f"{_season_tables(role)} AS {role}_tables",
    )


def _with_components(points: DataFrame, role: str) -> DataFrame:
    linear_trend = (
        f"{role}_base + {role}_slope * ({role}_day - {role}_slope_shift * {role}_span)"
    )
    growth = f"pow({role}_growth, {role}_day - {role}_growth_shift * {role}_span)"
    factors = (
        f"coalesce({role}_tables[{index}][{season.field}({role}_ts)], 1)"
        for index, season in enumerate(SEASONS.values())
    )
    return points.withColumn(f"{role}_ts", _recipe_timestamp(role, "pos")).selectExpr(
        "*",
        f"extract(DAY FROM {role}_ts - {role}_start) AS {role}_day",
        f"({linear_trend}) * {growth} AS {role}_trend",
        f"{' * '.join(factors)} AS {role}_season",
    )


def _explode_recipes(recipes: DataFrame, *roles: str, whole: bool = False) -> DataFrame:
    """Explode recipes to one row per ``pos``, with ``<role>_ts``, ``<role>_trend`` and ``<role>_season`` per role.

    Very long recipes are split across tasks. Set ``whole`` to keep each recipe in a single partition.
    """
    if whole:
        chunks = split_into_chunks(
            recipes.repartition(estimate_task_count(recipes), "recipe_id"), "n_points"
        )
    else:
        chunks = split_into_chunks(recipes, "n_points", spread_by=["recipe_id"])
    return reduce(
        _with_components,
        roles,
        expand_chunks(reduce(_with_constants, roles, chunks), "n_points", "pos"),
    )


def trend_and_season(recipes: DataFrame) -> DataFrame:
    """Compute each recipe's ``trend`` and seasonal factor at every point of its date grid."""
    points = _explode_recipes(
        recipes.selectExpr("recipe_id", "n_points", *_aliased_settings("own")), "own"
    )
    return points.selectExpr(
        "recipe_id", "pos", "own_ts AS ts", "own_trend AS trend", "own_season AS season"
    )


def _value(role: str) -> str:
    return f"""CASE {role}_form WHEN 'product' THEN {role}_trend * {role}_season
        WHEN 'sum' THEN {role}_trend + {role}_season WHEN 'season_only' THEN {role}_season END"""


def recipe_points(
    recipes: DataFrame, seed: int = DEFAULT_SEED, whole: bool = False
) -> DataFrame:
    """Generate each recipe's value ``y`` and a separate ``noise`` factor at every ``pos`` and timestamp ``ts``.

    A recipe with a blend partner of the same length transitions from the partner's values to its own.
    Its weight follows a logistic curve, reaching 10% at a fifth of its length and 90% at four fifths.
    Partners are joined before exploding to avoid shuffling points.
    """
    # Recipes without a partner use their own id and length 0 as a join key that matches nothing.
    # A null key would not match either, but would skew all such recipes into one partition.
    keyed_recipes = recipes.selectExpr(
        "recipe_id",
        "n_points",
        "noise_config.*",
        *_aliased_settings("own"),
        "coalesce(blend_id, recipe_id) AS partner_id",
        "if(blend_id IS NULL, 0, n_points) AS partner_len",
    )
    partners = recipes.selectExpr(
        "recipe_id AS partner_id",
        "n_points AS partner_len",
        *_aliased_settings("other"),
    )
    joined = join_lookups(
        keyed_recipes, Lookup(partners, ["partner_id", "partner_len"], "left")
    )
    points = _explode_recipes(joined, "own", "other", whole=whole)
    noise_sample = Draws(seed, "recipe_id", "pos").weibull("noise", F.col("k"))
    return points.withColumn("draw", noise_sample).selectExpr(
        "recipe_id",
        "pos",
        "own_freq AS freq",
        "own_start AS start_ts",
        "own_ts AS ts",
        f"{_value('own')} AS own_value",
        "1 / (1 + pow(9, -(pos + 1 - n_points / 2) / (0.3D * n_points))) AS own_share",
        f"if(other_form IS NULL, own_value, own_share * own_value + (1 - own_share) * {_value('other')}) AS y",
        "if(own_form = 'season_only', 1D, 1 + scale * median * (draw - 1)) AS noise",
    )


def recipe_records(
    recipes: DataFrame, seed: int = DEFAULT_SEED, noisy: bool = True
) -> DataFrame:
    """Generate each recipe's series and collect it into ``target_values`` without shuffling its points."""
    series = recipe_points(recipes, seed, whole=True).groupBy(
        "recipe_id", "freq", "start_ts"
    )
    point = f"struct(pos, {'y * noise' if noisy else 'y'} AS value)"
    return series.agg(
        F.expr(f"sort_array(collect_list({point})).value AS target_values")
    )
