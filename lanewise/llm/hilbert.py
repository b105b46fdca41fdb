"""Hilbert curve sort keys that cluster similar texts together."""

from __future__ import annotations

import numpy as np

from lanewise.llm.texts import TextBatch, group_sums, mix64

DIMENSIONS = 6
_BITS = 10
_FEATURE_BITS = 40


def hilbert_index(coords: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``n_bits``-bit coordinates (Skilling, 2004).

    Starting at the most significant bit, the lower bits are inverted or swapped to follow the curve's
    orientation. The interleaved bits then form the Gray code of the index.
    """
    axes = coords.T.astype(np.int64)
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(coords), np.int64)
    for level in range(n_bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def project_texts(texts: TextBatch) -> np.ndarray:
    """Return a random projection of each text's unit vector of hashed words, weighted by square-root counts.

    A word's hash gives its sign in each dimension, so no vocabulary or projection matrix is stored.
    The coordinates are approximately standard normal, and zero for a text without words.
    """
    words = texts.words()
    features = texts.hashes(words.starts, words.ends) >> 64 - _FEATURE_BITS
    entries, counts = np.unique_counts(
        words.rows << _FEATURE_BITS | features.view(np.int64)
    )
    offsets = np.searchsorted(entries >> _FEATURE_BITS, np.arange(len(texts) + 1))
    sign_bits = mix64(entries % (1 << _FEATURE_BITS))
    weights = np.sqrt(counts)
    signed_weights = (
        np.where(sign_bits >> axis & 1, weights, -weights) for axis in range(DIMENSIONS)
    )
    sums = [
        group_sums(axis_weights, offsets, np.float64) for axis_weights in signed_weights
    ]
    return np.column_stack(sums) / np.sqrt(np.maximum(words.counts, 1))[:, None]


def compute_hilbert_keys(texts: TextBatch) -> np.ndarray:
    """Return the Hilbert index of each text's projection, using a sigmoid to spread values evenly over the grid."""
    unit_coords = (1 + np.tanh(0.85 * project_texts(texts))) / 2
    return hilbert_index(
        np.minimum(unit_coords * (1 << _BITS), (1 << _BITS) - 1), _BITS
    )
