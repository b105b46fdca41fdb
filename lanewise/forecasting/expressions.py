"""Models implemented as Spark column expressions, so forecasting runs entirely in the JVM.

A direct forecast predicts every step from a single summary of the history. A recursive forecast
folds over the steps, appending each prediction to the history. Both run within the window's row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.arrays import mean, quantile_of_sorted, tail, total
from lanewise.operators.scaling import EPSILON


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once no matter how often ``fn`` references it."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def _compute_scale(history: Column, scaler: str) -> Column:
    """Compute ``center`` and ``spread`` as in ``operators.scaling.with_scale``, for a history that changes within a row."""

    def make_scale(center: Column, spread: Column) -> Column:
        return F.struct(center.alias("center"), spread.alias("spread"))

    def compute_robust_scale(sorted_history: Column) -> Column:
        iqr = quantile_of_sorted(sorted_history, 0.75) - quantile_of_sorted(
            sorted_history, 0.25
        )
        return make_scale(
            F.get(sorted_history, F.shiftright(F.size(sorted_history) - 1, 1)),
            iqr + EPSILON,
        )

    if scaler == "min_max":
        return _bind_once(
            F.array_min(history),
            lambda low: make_scale(
                low - EPSILON, F.array_max(history) - low + 2 * EPSILON
            ),
        )
    return (
        _bind_once(F.sort_array(history), compute_robust_scale)
        if scaler == "robust"
        else make_scale(F.lit(0.0), F.lit(1.0))
    )


@dataclass(frozen=True)
class ColumnModel:
    """A model for histories with no missing values. ``predict(summary, step, time)`` returns one scaled value.

    ``summarise`` computes the summary from the scaled history, an array with the latest value
    last. Step 1 immediately follows that value. Set ``memory`` to limit the lookback to that many
    recent values; scaling is still based on the full history.
    """

    predict: Callable[[Column, Column, Column], Column]
    summarise: Callable[[Column], Column] = lambda history: history
    memory: int | None = None

    def direct(self, history: Column, times: Column, scaler: str) -> Column:
        """Forecast each timestamp in ``times`` from the same history."""

        def forecast_with_scale(scale: Column) -> Column:
            context = tail(history, self.memory) if self.memory else history
            summary = _bind_once(
                F.transform(
                    context, lambda value: (value - scale.center) / scale.spread
                ),
                self.summarise,
            )
            scaled_forecast = _bind_once(
                summary,
                lambda stats: F.transform(
                    times, lambda time, i: self.predict(stats, i + 1, time)
                ),
            )
            return F.transform(
                scaled_forecast, lambda value: value * scale.spread + scale.center
            )

        return _bind_once(_compute_scale(history, scaler), forecast_with_scale)

    def recursive(self, history: Column, times: Column, scaler: str) -> Column:
        """Forecast ``times`` one step at a time, appending each prediction to the history and rescaling."""

        def append_prediction(acc: Column, time: Column) -> Column:
            return F.concat(acc, self.direct(acc, F.array(time), scaler))

        return F.aggregate(
            times,
            history.cast("array<double>"),
            append_prediction,
            lambda acc: tail(acc, F.size(times)),
        )


def _fit_linear_trend(history: Column) -> Column:
    """Fit a least-squares line and return its ``slope``, its ``level`` at the midpoint and the midpoint's ``age`` in steps."""
    count = F.size(history).cast("double")
    midpoint = (count - 1) / 2
    moment = total(F.transform(history, lambda value, i: value * (i - midpoint)))
    slope = F.coalesce(
        F.try_divide(12 * moment, count * (count * count - 1)), F.lit(0.0)
    )
    return F.struct(
        mean(history).alias("level"), slope.alias("slope"), midpoint.alias("age")
    )


# Built-in models: a least-squares linear trend (flat for a single value) and the mean of the last four values.
TREND_LINE = ColumnModel(
    lambda trend, step, time: trend.level + trend.slope * (trend.age + step),
    _fit_linear_trend,
)
RECENT_MEAN = ColumnModel(lambda level, step, time: level, mean, memory=4)
