"""Range distribution of standard normal samples, used in all-pairs multiple comparison tests."""

from __future__ import annotations

from statistics import NormalDist

_NORMAL = NormalDist()
# The normal density is smooth and decays quickly, so a Riemann sum over this grid is accurate to rounding error.
_GRID_STEP = 1 / 16
_GRID = [i * _GRID_STEP for i in range(-160, 161)]


def normal_range_cdf(width: float, n_samples: int) -> float:
    """Return the probability that the range of ``n_samples`` standard normal values is at most ``width``.

    Integrates over the sample minimum, with all other values at most ``width`` above it.
    """
    integrand = (
        _NORMAL.pdf(x) * (_NORMAL.cdf(x + width) - _NORMAL.cdf(x)) ** (n_samples - 1)
        for x in _GRID
    )
    return n_samples * _GRID_STEP * sum(integrand)


def studentised_range_quantile(probability: float, n_samples: int) -> float:
    """Find a quantile of the studentised range distribution with infinite degrees of freedom by bisection."""
    if n_samples < 2 or not 0 < probability < 1:
        raise ValueError(
            "A range needs at least two values and a probability between 0 and 1"
        )
    low, high = 0.0, 32.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if normal_range_cdf(mid, n_samples) < probability
            else (low, mid)
        )
    return (low + high) / 2
