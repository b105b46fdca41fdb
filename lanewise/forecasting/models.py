"""Simple forecasting models and an adapter for functions that forecast one series at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

from lanewise.forecasting.batch import Batch, Model


def make_per_series_model(
    forecast_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], ArrayLike],
    pad_to: int = 0,
) -> Model:
    """Wrap ``forecast_fn(history, history_dates, target_dates)`` as a model, passing it only observed values.

    For functions that need fixed-length input, ``pad_to`` left-pads shorter histories with their
    minimum value and earliest date.
    """

    def model(batch: Batch) -> np.ndarray:
        forecasts = []
        for values, dates, target_dates in zip(
            batch.history, batch.history_dates, batch.target_dates
        ):
            observed = ~np.isnan(values)
            pad_width = (max(pad_to - observed.sum(), 0), 0)
            history = (
                np.pad(values[observed], pad_width, "minimum")
                if pad_width[0]
                else values[observed]
            )
            history_dates = (
                np.pad(dates[observed], pad_width, "edge")
                if pad_width[0]
                else dates[observed]
            )
            forecasts.append(
                np.reshape(forecast_fn(history, history_dates, target_dates), -1)
            )
        return np.array(forecasts, dtype=float)

    return model


def drift(batch: Batch) -> np.ndarray:
    """Extrapolate the line through the first and last observed values."""
    observed = ~np.isnan(batch.history)
    first_idx = observed.argmax(axis=1, keepdims=True)
    last_idx = observed.shape[1] - 1 - observed[:, ::-1].argmax(axis=1, keepdims=True)
    first_value, last_value = (
        np.take_along_axis(batch.history, idx, axis=1) for idx in (first_idx, last_idx)
    )
    return last_value + (batch.steps - batch.ages[last_idx]) * (
        last_value - first_value
    ) / np.maximum(last_idx - first_idx, 1)


def trend_line(batch: Batch) -> np.ndarray:
    """Extrapolate a least-squares linear trend from the observed values. A single value gives a flat forecast."""
    return _predict_linear_trend(batch.history, batch.ages, batch.steps)


def dated_line(batch: Batch) -> np.ndarray:
    """Extrapolate a linear trend fitted against timestamps. Differs from ``trend_line`` when they are unevenly spaced."""
    last_date = batch.history_dates[:, -1:]
    one_day = np.timedelta64(1, "D")
    return _predict_linear_trend(
        batch.history,
        (batch.history_dates - last_date) / one_day,
        (batch.target_dates - last_date) / one_day,
    )


def _predict_linear_trend(
    history: np.ndarray, x_history: np.ndarray, x_target: np.ndarray
) -> np.ndarray:
    observed = ~np.isnan(history)
    count = observed.sum(axis=1, keepdims=True)
    values = np.where(observed, history, 0.0)
    y_mean = values.sum(axis=1, keepdims=True) / count
    x_mean = (observed * x_history).sum(axis=1, keepdims=True) / count
    x_centered = observed * (x_history - x_mean)
    sum_squares = (x_centered * x_centered).sum(axis=1, keepdims=True)
    slope = (x_centered * (values - y_mean)).sum(axis=1, keepdims=True) / np.where(
        sum_squares > 0, sum_squares, 1
    )
    return y_mean + slope * (x_target - x_mean)


def recent_mean(batch: Batch, length: int = 4) -> np.ndarray:
    """Forecast every step as the mean of the last ``length`` observed values."""
    recent_values = batch.history[:, -length:]
    if np.isnan(recent_values).any():
        nans_first_order = np.argsort(~np.isnan(batch.history), axis=1, kind="stable")
        recent_values = np.take_along_axis(
            batch.history, nans_first_order[:, -length:], axis=1
        )
    return np.nanmean(recent_values, axis=1, keepdims=True).repeat(
        len(batch.steps), axis=1
    )


def last_season(batch: Batch) -> np.ndarray:
    """Repeat the last season, falling back to the last observation for missing values or histories shorter than a season."""
    naive_forecast = recent_mean(batch, length=1)
    if batch.history.shape[1] < batch.season:
        return naive_forecast
    history_prefix = batch.history[:, : batch.history.shape[1] - batch.season + 1]
    too_short = np.isnan(history_prefix).all(axis=1, keepdims=True)
    seasonal_forecast = batch.history[
        :, (batch.steps - 1) % batch.season - batch.season
    ]
    return np.where(
        too_short | np.isnan(seasonal_forecast), naive_forecast, seasonal_forecast
    )


def last_stretch(batch: Batch) -> np.ndarray:
    """Repeat the last ``len(batch.steps)`` values, so every prediction depends on the horizon."""
    lengths = np.minimum(
        (~np.isnan(batch.history)).sum(axis=1, keepdims=True), len(batch.steps)
    )
    return np.take_along_axis(
        batch.history, (batch.steps - 1) % lengths - lengths, axis=1
    )


def nanmean_or_zero(values: np.ndarray) -> np.ndarray:
    """Return the row means as a column vector, ignoring NaN. Rows with no observed values give 0."""
    count = (~np.isnan(values)).sum(axis=1, keepdims=True)
    return np.nansum(values, axis=1, keepdims=True) / count.clip(min=1)


def compute_seasonal_profile(batch: Batch) -> np.ndarray:
    """Compute each series' mean detrended value per seasonal phase. Columns are indexed by ``step % season``."""
    residuals = batch.history - trend_line(batch._replace(steps=batch.ages))
    phase_offsets = (np.arange(batch.season) - batch.ages[0]) % batch.season
    return np.hstack(
        [
            nanmean_or_zero(residuals[:, offset :: batch.season])
            for offset in phase_offsets
        ]
    )
