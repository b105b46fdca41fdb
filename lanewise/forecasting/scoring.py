"""Run any model on every window, in parallel and without a shuffle.

Only contexts are sent to Python, as Arrow batches. The model is shipped once per task, so lazily loaded
weights are also loaded once per task. A ``ColumnModel`` runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lanewise.forecasting import Forecaster
from lanewise.forecasting.batch import (
    WINDOW_FIELDS,
    Batch,
    Model,
    map_batches,
    compute_scale,
    window_fields,
)
from lanewise.forecasting.expressions import ColumnModel
from lanewise.operators.scaling import SCALERS
from lanewise.operators.windows import step_time
from lanewise.runtime import with_columns_evaluated_once


def make_model_forecaster(
    model: Model | ColumnModel, style: str = "multipoint", scaler: str = "min_max"
) -> Forecaster:
    """Build a forecaster from ``model``. See ``wrap_model`` for how ``style`` and ``scaler`` are applied."""
    _validate_style_and_scaler(style, scaler)

    def forecast_in_python(windows: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            windows,
            forecast=forecast_column(
                wrap_model(model, style, scaler), fields=window_fields(windows)
            ),
        )

    def forecast_in_jvm(windows: DataFrame) -> DataFrame:
        timestamps = F.transform(
            F.sequence(F.lit(1), "horizon"), lambda step: step_time(windows, step)
        )
        predict = model.recursive if style == "auto_regressive" else model.direct
        return with_columns_evaluated_once(
            windows, forecast=predict(F.col("context_values"), timestamps, scaler)
        )

    return forecast_in_jvm if isinstance(model, ColumnModel) else forecast_in_python


def forecast_column(
    predict: Model, context: Column | None = None, fields: Sequence[str] = WINDOW_FIELDS
) -> Column:
    """Build the forecast column for a model from ``wrap_model``. If given, ``context`` overrides ``context_values``."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def forecast(windows: pa.Array) -> pa.Array:
        return map_batches(windows, lambda batch, rows: predict(batch))

    values = F.col("context_values") if context is None else context
    return forecast(F.struct(values.alias("context_values"), *fields))


def wrap_model(
    model: Model, style: str = "multipoint", scaler: str = "min_max"
) -> Model:
    """Wrap ``model`` to scale its input histories and convert its predictions back to the original scale.

    ``multipoint`` predicts the whole horizon in one call. ``direct`` predicts one step at a time from the
    same history. ``auto_regressive`` predicts the next step, appends it to the history and rescales.
    """
    _validate_style_and_scaler(style, scaler)
    return partial(STYLES[style], _wrap_with_scaling(model, scaler))


def _validate_style_and_scaler(style: str, scaler: str) -> None:
    if style not in STYLES:
        raise ValueError(f"Unknown style {style!r}; choose from {', '.join(STYLES)}")
    if scaler not in SCALERS:
        raise ValueError(f"Unknown scaler {scaler!r}; choose from {', '.join(SCALERS)}")


def _wrap_with_scaling(model: Model, scaler: str) -> Model:
    def predict_with_scaling(batch: Batch) -> np.ndarray:
        center, spread = compute_scale(batch.history, scaler)
        scaled_forecast = np.asarray(
            model(batch._replace(history=(batch.history - center) / spread)),
            dtype=float,
        )
        if scaled_forecast.shape != (
            expected_shape := (len(batch.history), len(batch.steps))
        ):
            raise ValueError(
                f"The model returned {scaled_forecast.shape} values where {expected_shape} were asked for"
            )
        return scaled_forecast * spread + center

    return predict_with_scaling


def _predict_multipoint(model: Model, batch: Batch) -> np.ndarray:
    return model(batch)


def _predict_direct(model: Model, batch: Batch) -> np.ndarray:
    return np.hstack(
        [model(batch._replace(steps=step)) for step in batch.steps[:, None]]
    )


def _predict_autoregressive(model: Model, batch: Batch) -> np.ndarray:
    context_len = batch.history.shape[1]
    history = np.pad(batch.history, ((0, 0), (0, len(batch.steps))))
    for step_index in range(len(batch.steps)):
        step_batch = batch._replace(
            history=history[:, : context_len + step_index],
            steps=batch.steps[:1],
            last_position=batch.last_position + step_index,
        )
        history[:, context_len + step_index] = model(step_batch)[:, 0]
    return history[:, context_len:]


STYLES = {
    "multipoint": _predict_multipoint,
    "direct": _predict_direct,
    "auto_regressive": _predict_autoregressive,
}
