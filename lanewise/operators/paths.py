"""Point forecasts from sample paths produced by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arrays import positions, quantile_of_sorted, sorted_finite
from lanewise.functions.numbers import is_finite, non_negative
from lanewise.operators.joins import Lookup, join_lookups
from lanewise.operators.panel import series_keys
from lanewise.operators.quantiles import grouped_quantile
from lanewise.runtime import materialize

PATH_KEYS = ["network_id", "unique_id", "model_name", "split_name"]
MAX_PATHS_PER_ROW = 5_000


def point_forecasts(
    paths: DataFrame, quantile: float = 0.5, most_in_a_row: int = MAX_PATHS_PER_ROW
) -> DataFrame:
    """Aggregate sample paths into one row per forecast and ``step``.

    ``yhat`` is the given quantile of the step's ``n_paths`` finite values, floored at 0.
    Paths are shuffled as arrays and collected into one row per forecast. Forecasts with more than
    ``most_in_a_row`` paths use a distributed aggregation instead, which gives the same exact result.
    """
    skewed_keys = (
        paths.groupBy(*PATH_KEYS)
        .count()
        .filter(F.col("count") > most_in_a_row)
        .drop("count")
    )
    if skewed_keys.isEmpty():
        steps = _reduce_in_rows(paths, quantile)
    else:
        skewed_keys = materialize(skewed_keys)
        regular, skewed = (
            join_lookups(paths, Lookup(skewed_keys, PATH_KEYS, how))
            for how in ("left_anti", "left_semi")
        )
        steps = _reduce_in_rows(regular, quantile).unionByName(
            _reduce_across_tasks(skewed, quantile)
        )
    return steps.select(
        *PATH_KEYS,
        F.expr("place + 1 AS step"),
        F.expr("n_values AS n_paths"),
        non_negative(F.col("quantile")).alias("yhat"),
    )


def _reduce_across_tasks(paths: DataFrame, quantile: float) -> DataFrame:
    values = paths.selectExpr(
        *PATH_KEYS, "path_no", "posexplode(path_values) AS (place, value)"
    )
    return grouped_quantile(
        values.filter(is_finite(F.col("value"))),
        [*PATH_KEYS, "place"],
        "value",
        quantile,
    )


def _reduce_in_rows(paths: DataFrame, quantile: float) -> DataFrame:
    grouped_paths = paths.groupBy(*PATH_KEYS).agg(
        F.expr("collect_list(path_values) AS bundle"),
        F.expr("max(size(path_values)) AS n_steps"),
    )
    values_by_step = F.transform(
        positions(F.col("n_steps")),
        lambda index: sorted_finite(
            F.transform("bundle", lambda path: F.get(path, index))
        ),
    )
    return (
        grouped_paths.select(
            *PATH_KEYS, F.posexplode(values_by_step).alias("place", "ordered")
        )
        .filter("size(ordered) > 0")
        .select(
            *PATH_KEYS,
            "place",
            F.expr("bigint(size(ordered)) AS n_values"),
            quantile_of_sorted(F.col("ordered"), quantile).alias("quantile"),
        )
    )


def join_actuals(forecasts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``ds`` and ``y_true`` to each forecast step by joining the route's holdout values on position."""
    keys = series_keys(windows)
    actuals = windows.selectExpr(
        *keys,
        "start_ts",
        "context_len",
        "posexplode_outer(holdout_values) AS (place, y_true)",
    ).selectExpr(
        *keys,
        "place + 1 AS step",
        "date(start_ts) + 7 * (context_len + place) AS ds",
        "y_true",
    )
    return forecasts.join(actuals, [*keys, "step"])
