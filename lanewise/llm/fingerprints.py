"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, "Improved consistent sampling", 2010).

Each text is treated as a bag of terms weighted by their counts. Two fingerprints match in each sample
with probability ``sum(min(a, b)) / sum(max(a, b))``, the generalised Jaccard similarity of the bags.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.draws import DEFAULT_SEED
from lanewise.llm.texts import TextBatch, apply_text_udf, mix64

# Samples are stored as 16-bit hashes, so the collision probability is 1 in 65,536.
_SAMPLE_DTYPE = np.dtype("<u2")
_POOL_BITS = 18
_TERMS_PER_BATCH = 512


@dataclass(frozen=True)
class WeightedSampler:
    """Computes fingerprints of ``n_samples`` samples over word n-grams of length ``term_words``.

    A fingerprint depends only on its text and these settings, so identical texts and duplicate rows
    get the same fingerprint on any cluster. All texts without words, including nulls, share one fingerprint.
    """

    n_samples: int = 128
    term_words: int = 1
    seed: int = DEFAULT_SEED

    def fingerprint(self, text: str | Column) -> Column:
        """Return the binary fingerprint of each full text."""
        return apply_text_udf(self._fingerprints, text, "binary")

    def similarity(self, left: str | Column, right: str | Column) -> Column:
        """Return the fraction of samples that match between two fingerprints."""
        width = _SAMPLE_DTYPE.itemsize
        starts = F.sequence(F.lit(1), F.lit(width * self.n_samples), F.lit(width))
        matches = F.filter(
            starts,
            lambda start: F.substring(left, start, width)
            == F.substring(right, start, width),
        )
        return F.size(matches) / self.n_samples

    @cached_property
    def _pools(self) -> list[np.ndarray]:
        """Precomputed pools of Gamma(2, 1) steps, logarithms of Gamma(2, 1) scales, and uniform phases.

        Separate bits of a term's hash select its row in each pool, which is much cheaper than drawing new values.
        """
        size = (1 << _POOL_BITS) + self.n_samples
        random_bits = mix64(
            np.arange(5 * size, dtype=np.uint64) ^ mix64(np.array([self.seed]))
        )
        uniform = ((random_bits >> 12).reshape(5, size) + 0.5) / (1 << 52)
        pools = (
            -np.log(uniform[0] * uniform[1]),
            np.log(-np.log(uniform[2] * uniform[3])),
            uniform[4],
        )
        return [
            sliding_window_view(pool.astype(np.float32), self.n_samples)
            for pool in pools
        ]

    def _fingerprints(self, texts: TextBatch) -> pa.Array:
        terms, offsets = texts.ngrams(self.term_words)
        bags = (
            np.unique(text_terms, return_counts=True)
            for text_terms in np.split(terms, offsets[1:-1])
        )
        return pa.array([self._sample(*bag).tobytes() for bag in bags], pa.binary())

    def _sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each sample, hash the term with the minimum key together with its quantised weight level."""
        sample_ids = np.arange(self.n_samples)
        min_log_key = np.full(self.n_samples, np.inf, np.float32)
        selected = np.zeros(self.n_samples, np.uint64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(terms), _TERMS_PER_BATCH):
            batch = terms[start : start + _TERMS_PER_BATCH]
            step, log_scale, phase = (
                pool[(batch >> _POOL_BITS * index) % (1 << _POOL_BITS)]
                for index, pool in enumerate(self._pools)
            )
            level = np.floor(
                log_weights[start : start + _TERMS_PER_BATCH] / step + phase
            )
            log_key = log_scale - step * (level - phase + 1)
            argmins = log_key.argmin(axis=0)
            is_new_min = log_key[argmins, sample_ids] < min_log_key
            min_log_key = np.where(
                is_new_min, log_key[argmins, sample_ids], min_log_key
            )
            selected = np.where(
                is_new_min,
                batch[argmins] + level[argmins, sample_ids].astype(np.uint64),
                selected,
            )
        return mix64(selected).astype(_SAMPLE_DTYPE)
