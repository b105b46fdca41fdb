"""Exponential smoothing, with a model selected and fitted independently for each series.

The candidates are additive models with an optional damped trend and optional seasonality. The one
with the lowest information criterion is selected (Hyndman et al., Forecasting with Exponential
Smoothing, 2008). Each time step is vectorized across all candidates and series in a batch.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from lanewise.forecasting.batch import Batch
from lanewise.forecasting.models import compute_seasonal_profile, trend_line

LEVEL_GAINS = (0.03, 0.1, 0.25, 0.5, 0.75, 0.98)
TREND_GAIN = 0.03
SEASON_GAIN = 0.05
DAMPING = 0.99


def exponential_smoothing(batch: Batch) -> np.ndarray:
    """Forecast each series with the candidate model that has the lowest information criterion on its history."""
    history, period = batch.history, batch.season
    is_observed = ~np.isnan(history)
    n_observed = is_observed.sum(axis=1, keepdims=True)
    level_gain, has_trend, has_season = np.array(
        list(product(LEVEL_GAINS, (0, 1), range(1 + (period > 1))))
    ).T

    season = compute_seasonal_profile(batch).T[:, :, None] * has_season
    trend = np.diff(trend_line(batch._replace(steps=np.arange(2)))) * has_trend
    rows = np.arange(len(history))
    first_observed = is_observed.argmax(axis=1)
    level = (
        history[rows, first_observed, None]
        - season[batch.ages[first_observed] % period, rows]
    )

    squared_errors = np.zeros_like(level)
    for t in range(first_observed.min() + 1, history.shape[1]):
        has_started = (first_observed < t)[:, None]
        phase = batch.ages[t] % period
        level += has_started * trend
        error = np.where(
            is_observed[:, t, None], history[:, t, None] - level - season[phase], 0.0
        )
        squared_errors += error * error
        level += level_gain * error
        trend += TREND_GAIN * level_gain * has_trend * error
        season[phase] += SEASON_GAIN * (1 - level_gain) * has_season * error

    n_parameters = 2 + 2 * has_trend + (period - 1) * has_season
    criterion = n_observed * np.log(
        squared_errors / n_observed + 1e-12
    ) + n_parameters * np.log(n_observed + 1)
    criterion[(n_parameters > 2) & (n_observed < 2 * n_parameters)] = np.inf
    best = criterion.argmin(axis=1)
    damped_steps = DAMPING * (1 - DAMPING**batch.steps) / (1 - DAMPING)
    return (
        level[rows, best, None]
        + trend[rows, best, None] * damped_steps
        + season[:, rows, best][batch.steps % period].T
    )
