"""Window scaling fitted on the context only, to avoid data leakage from the holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.arrays import quantile_of_sorted, sorted_finite
from lanewise.functions.draws import Draws
from lanewise.functions.numbers import clamp, finite
from lanewise.operators.windows import explode_windows
from lanewise.runtime import with_columns_evaluated_once

SCALERS = ("min_max", "robust", "none")
# Added to the spread to avoid division by zero when the context is constant.
EPSILON = 1e-3


def with_scale(windows: DataFrame, scaler: str) -> DataFrame:
    """Add the ``center`` and ``spread`` of each context.

    ``min_max`` requires contexts with no missing values. ``robust`` uses the lower median and the
    interquartile range of the finite values, and drops windows that have none.
    """
    if scaler == "min_max":
        return windows.selectExpr(
            "*",
            f"array_min(context_values) - {EPSILON}D AS center",
            f"array_max(context_values) - array_min(context_values) + {2 * EPSILON}D AS spread",
        )
    if scaler == "robust":
        finite_values = F.col("present")
        iqr = quantile_of_sorted(finite_values, 0.75) - quantile_of_sorted(
            finite_values, 0.25
        )
        return (
            with_columns_evaluated_once(
                windows, present=sorted_finite(F.col("context_values"))
            )
            .filter("size(present) > 0")
            .withColumns(
                {
                    "center": F.expr("present[(size(present) - 1) DIV 2]"),
                    "spread": iqr + EPSILON,
                }
            )
            .drop("present")
        )
    if scaler == "none":
        return windows.selectExpr("*", "0D AS center", "1D AS spread")
    raise ValueError(f"Unknown scaler {scaler!r}; choose from {', '.join(SCALERS)}")


def scaled_points(
    windows: DataFrame, scaler: str, limit: float | None = None
) -> DataFrame:
    """Return each window point with its ``scaled`` value (0 if missing) and its inverse transform, ``restored``.

    If ``limit`` is given, scaled values are clamped to ``[-limit, limit]``.
    """
    scaled = F.coalesce(
        (finite(F.col("y")) - F.col("center")) / F.col("spread"), F.lit(0.0)
    )
    return (
        explode_windows(with_scale(windows, scaler))
        .withColumn("scaled", scaled if limit is None else clamp(scaled, -limit, limit))
        .selectExpr("*", "scaled * spread + center AS restored")
    )


def perturb_constant_series(
    windows: DataFrame, rng: Draws, column: str = "context_values"
) -> DataFrame:
    """Copy ``column`` to ``guarded_values``, adding random jitter (``bump``) to a constant series' first value."""
    return (
        windows.selectExpr(
            "*", f"array_min({column}) = array_max({column}) AS is_constant"
        )
        .withColumn(
            "bump",
            F.when(F.col("is_constant"), rng.uniform("bump", 0.1, 1.0)).otherwise(0.0),
        )
        .selectExpr(
            "*",
            f"concat(array({column}[0] + bump), slice({column}, 2, size({column}))) AS guarded_values",
        )
    )
