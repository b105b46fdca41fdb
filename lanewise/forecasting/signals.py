"""Features for learned models: the recent level of a series and signals that predict deviations from it."""

from __future__ import annotations

import numpy as np

from lanewise.forecasting.batch import Batch
from lanewise.forecasting.models import (
    nanmean_or_zero,
    recent_mean,
    compute_seasonal_profile,
    trend_line,
)

SIGNALS = (
    "last_move",
    "recent_move",
    "smooth_recent_move",
    "fading_recent_move",
    "excursion",
    "fading_excursion",
    "trend",
    "clear_trend",
    "season",
    "clear_season",
)
SEASONS_IN_PROFILE = 8
_EPSILON = 1e-12


def compute_level_and_signals(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Return the recent level of each scaled series and the ``SIGNALS``, with shape (series, step, signal).

    Each signal is damped according to how much of the history it explains, so that the same weights
    work for both smooth seasonal series and noisy ones.
    """
    n_observed = (~np.isnan(batch.history)).sum(axis=1, keepdims=True)
    n_seasons = np.minimum(n_observed // batch.season, SEASONS_IN_PROFILE)
    profile = compute_seasonal_profile(
        batch.cut(slice(None), SEASONS_IN_PROFILE * batch.season)
    ) * (n_seasons >= 2)
    deseasonalized = batch._replace(
        history=batch.history - profile.take(batch.ages % batch.season, axis=1),
        steps=np.arange(2),
    )

    overall_mean = nanmean_or_zero(deseasonalized.history)
    mean_last_1, mean_last_4, mean_last_16 = (
        recent_mean(deseasonalized, length)[:, :1] for length in (1, 4, 16)
    )
    variance = nanmean_or_zero((deseasonalized.history - overall_mean) ** 2) + _EPSILON
    noise_variance = nanmean_or_zero(np.diff(deseasonalized.history) ** 2) / 2
    linear_fit = trend_line(deseasonalized)
    slope = np.diff(linear_fit)
    linearity = (
        1
        - nanmean_or_zero(
            (deseasonalized.history - linear_fit[:, :1] - slope * batch.ages) ** 2
        )
        / variance
    )
    persistence = (1 - noise_variance / variance).clip(min=0)
    seasonal_strength = (
        1
        - noise_variance
        / (n_seasons - 1).clip(min=1)
        / (nanmean_or_zero(profile**2) + _EPSILON)
    ).clip(min=0)

    decay = 1 / (1 + batch.steps / 8)
    recent_move = (mean_last_4 - mean_last_16) * persistence
    excursion = (mean_last_16 - overall_mean) * (1 - linearity)
    trend = slope * linearity * batch.steps / (1 + batch.steps / n_observed)
    season = profile.take(batch.steps % batch.season, axis=1)
    signals = {
        "last_move": (mean_last_1 - mean_last_4) * persistence**4,
        "recent_move": recent_move,
        "smooth_recent_move": recent_move * persistence**3,
        "fading_recent_move": recent_move * decay,
        "excursion": excursion,
        "fading_excursion": excursion * decay,
        "trend": trend,
        "clear_trend": trend * linearity**3,
        "season": season,
        "clear_season": season * seasonal_strength,
    }
    return mean_last_16, np.stack(
        np.broadcast_arrays(*(signals[name] for name in SIGNALS)), axis=2
    )
