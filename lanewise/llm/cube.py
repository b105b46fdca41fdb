"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to the units of one block.

The inclusion probabilities form a point in the unit cube. The flight phase is a random walk that
preserves both the expected number of units and their expected total size, and stops on an edge of
the cube. The walk is a martingale, so each unit's inclusion probability is preserved.
"""

from __future__ import annotations

from itertools import product

import numpy as np

N_CONSTRAINTS = 2
_TOLERANCE = 1e-9


def find_undecided(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forwards or backwards along its direction until one of its units reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    steps = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def run_fast_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Update batches of disjoint triples until at most ``leave`` units are undecided. Requires ``leave >= 2``.

    The null space of two constraints on three units is spanned by the cross product of the constraints.
    """
    probs = probs.copy()
    while len(undecided := find_undecided(probs)) > leave:
        n_triples = min(len(undecided) // 3, len(undecided) - leave)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        directions = np.cross(sizes[triples], (1.0, 1.0, 1.0))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def run_final_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most two units, targeting the largest first so small ones remain for the landing phase."""
    probs = probs.copy()
    while len(undecided := find_undecided(probs)) > N_CONSTRAINTS:
        std = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        constraints = np.array([std, std * sizes[undecided]])
        null_space = np.linalg.svd(constraints).Vh[N_CONSTRAINTS:]
        coeffs = null_space[:, sizes[undecided].argmax()]
        direction = std * (
            coeffs @ null_space if np.abs(coeffs).max() > _TOLERANCE else null_space[0]
        )
        probs[undecided] = _take_random_step(
            probs[None, undecided], direction[None], rng
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided units to minimise the error in total size, then in unit count, breaking ties randomly."""
    probs, undecided = probs.copy(), find_undecided(probs)
    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = roundings - probs[undecided]
    # An exponential race weights each rounding by its probability under independent Bernoulli draws.
    tie_breakers = rng.exponential(size=len(errors)) / (1 - np.abs(errors)).prod(axis=1)
    costs = (
        np.abs(total).round(6)
        for total in (errors.sum(axis=1), errors @ sizes[undecided])
    )
    probs[undecided] = roundings[np.lexsort((tie_breakers, *costs))[0]]
    return probs


def run_size_only_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Drop the unit count constraint to decide one of the last two units while keeping the total size exact."""
    probs, undecided = probs.copy(), find_undecided(probs)
    if len(undecided) == N_CONSTRAINTS:
        probs[undecided] = _take_random_step(
            probs[None, undecided], sizes[None, undecided[::-1]] * (1.0, -1.0), rng
        )
    return probs
