"""Per-step history features for tree models: lags, drifts and each series' calendar profile.

Trees cannot compute differences between features, so inputs are deviations from the step's ``anchor``
(the seasonal naive forecast), divided by ``unit`` (that baseline's in-sample MAE on the series). This
lets one model handle both stable and volatile series.
"""

from __future__ import annotations

import numpy as np

from lanewise.forecasting.batch import Batch
from lanewise.forecasting.models import (
    nanmean_or_zero,
    last_season,
    recent_mean,
    trend_line,
)

LAGS = (1, 2, 3)
DEVIATION_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    "recent_mean",
    "mean",
    "last_drift",
    "usual_drift",
    "trend",
    "profile",
    "profile_change",
    "profile_forecast",
)
HISTORY_FEATURES = (
    "anchor",
    "unit",
    "step",
    "season",
    "n_known",
    "misfit",
    *DEVIATION_FEATURES,
)
_MIN_UNIT = 1e-3
_BACKFIT_ITERATIONS = 3


def compute_history_features(batch: Batch) -> np.ndarray:
    """Compute ``HISTORY_FEATURES`` from scaled histories, as an array of shape (series, steps, features)."""
    history = batch.history
    season = batch.season
    anchor = last_season(batch)
    seasonal_diffs = history[:, season:] - history[:, :-season]
    n_seasons = -(-batch.steps // season)
    unit = nanmean_or_zero(np.abs(seasonal_diffs)) + _MIN_UNIT
    trend, seasonality = _fit_trend_and_seasonality(batch)
    width = history.shape[1]
    fitted = trend + seasonality
    residuals = history - fitted[:, :width]
    anchor_columns = (width - 1 + batch.steps - season * n_seasons).clip(min=0)
    levels = {
        **{f"lag_{lag}": history[:, [max(width - lag, 0)]] for lag in LAGS},
        "recent_mean": recent_mean(batch, 8),
        "mean": nanmean_or_zero(history),
        "last_drift": anchor
        + n_seasons * (anchor - history[:, (anchor_columns - season).clip(min=0)]),
        "usual_drift": anchor
        + n_seasons * nanmean_or_zero(seasonal_diffs[:, -max(season, 8) :]),
        "trend": anchor + trend[:, width:] - trend[:, anchor_columns],
        "profile": anchor + seasonality[:, width:],
        "profile_change": anchor + fitted[:, width:] - fitted[:, anchor_columns],
        "profile_forecast": fitted[:, width:]
        + nanmean_or_zero(residuals[:, -max(season, 8) :]),
    }
    base_features = (
        anchor,
        unit,
        batch.steps,
        season,
        (~np.isnan(history)).sum(axis=1, keepdims=True),
    )
    deviations = (
        np.nan_to_num((levels[name] - anchor) / unit) for name in DEVIATION_FEATURES
    )
    return np.stack(
        np.broadcast_arrays(
            *base_features, nanmean_or_zero(np.abs(residuals)) / unit, *deviations
        ),
        axis=2,
    )


def _fit_trend_and_seasonality(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' linear trend and summed calendar effects over the history and forecast steps.

    Uses backfitting: each component is fitted to the residuals of the others, so no effect is counted twice.
    """
    width = batch.history.shape[1]
    observed = ~np.isnan(batch.history)
    full_range_batch = batch._replace(steps=np.concatenate([batch.ages, batch.steps]))
    group_ids = 64 * np.arange(len(observed))[:, None] + _calendar_fields(
        full_range_batch.target_dates
    )
    effects = np.zeros(group_ids.shape)
    for _ in range(_BACKFIT_ITERATIONS):
        residuals = batch.history - effects.sum(axis=0)[:, :width]
        trend = trend_line(full_range_batch._replace(history=residuals))
        residuals = (residuals - trend[:, :width])[observed]
        for effect, field_group_ids in zip(effects, group_ids):
            observed_group_ids = field_group_ids[:, :width][observed]
            sums, counts = (
                np.bincount(observed_group_ids, weights, 64 * len(observed))
                for weights in (residuals, None)
            )
            delta = sums / (counts + 0.5)
            effect += delta[field_group_ids]
            residuals -= delta[observed_group_ids]
    return trend, effects.sum(axis=0)


def _calendar_fields(times: np.ndarray) -> np.ndarray:
    """Extract the zero-based minute, hour, day of week, month and day of month from each timestamp."""
    minutes, hours, days, months = (
        times.astype(f"datetime64[{unit}]") for unit in "mhDM"
    )
    cycles = ((minutes, 60), (hours, 24), (days, 7), (months, 12), (days - months, 31))
    return np.stack([elapsed.astype(np.int64) % period for elapsed, period in cycles])
